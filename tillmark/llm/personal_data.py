"""Detect and redact personal data (PII), entirely in Spark SQL.

Matches of four strict base rules are always reported. Looser patterns generate additional, possibly
overlapping candidates: obfuscated email addresses, national phone numbers, IPv6 addresses, short card
numbers, SSNs and IBANs. Boosted trees score each candidate's format and context, and the calibrated
probability is compared with a threshold for its PII type.

Patterns use possessive or bounded quantifiers and start only where a match can begin, which avoids regex
stack overflows and quadratic runtime on long character runs.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    flatten,
    forall,
    format_string,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillmark.errors import InsufficientTrainingDataError
from tillmark.llm.boosting import BoostedTrees, fit_boosted_trees
from tillmark.llm.expressions import (
    bind,
    nested_literal,
    indexes,
    pack_columns,
    text_or_empty,
    unpack_columns,
    words,
)
from tillmark.llm.training import (
    Calibration,
    bounded_sample,
    has_majority_overlap,
    compute_recall_threshold,
)
from tillmark.runtime import materialize

MAX_TRAINING_ROWS = 50_000
PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")

_BASE_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_CANDIDATE_PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++ ?(?:@|[\[(]at[\])]) ?"
    r"[\p{L}\d-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\d-]++)++",
    "ip": r"(?<![\w:])(?:\d{1,4}(?:\.\d{1,4}){3}(?!\d)|(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:]))",
    "card": r"\d(?<!\d\d)\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})(?!\d)",
    "phone": r"[+(\d](?<![\w+].)(?:[ ()./-]{0,2}\d){6,15}(?!\d)",
    "ssn": r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)",
    "iban": r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
}
# Every pattern for a PII type requires one of these characters, so texts without any skip that search.
_PREFILTER_CHARS = {"email": "@[(", "ip": ":0123456789"} | dict.fromkeys(
    PII_TYPES[2:], "0123456789"
)

_CONTEXT_LENGTH = 32
# Keywords that indicate a candidate's type when they appear shortly before it.
_CONTEXT_PATTERNS = (
    r"call|phone|t[eé]l|mobil|fax|contact",
    r"card|visa|paid|karte|carte|tarjeta",
    r"ssn|social security",
    r"iban|account|bank|konto|compte|cuenta",
    r"ip\b|host|client|address|mail",
    r"version|release|build|section|firmware",
    r"order|invoice|ref\b|serial|tracking|sku|isbn|item|id\b|total",
)
# Formats matched against the candidate value itself.
_FORMAT_PATTERNS = (
    r"^\+",
    r"^0",
    r"^[3-6]",
    r"\(\d+\)",
    r"^\d{3}\D\d{3}\D\d{4}$",
    r"^\d{3}-\d\d-\d{4}$",
    r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$",
    r"^\d{1,3}(?:[ .]\d{3})++$",
    r"\.(?:png|jpg|gif|svg|js|css)$",
)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array (e.g. a running sum or maximum) in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return bind(
        values,
        lambda initial: aggregate(
            indexes(length(F.bin(size(initial)))), initial, scan_step
        ),
    )


def _locate_matches(search: Column) -> Column:
    """Return the matches of one regex search with offsets and context derived from the gaps between them."""
    matches, gaps = search["found"], search["gaps"]

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return _scan(
            transform(matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            add,
        )

    def build_match(end: Column, i: Column) -> Column:
        fields = {
            "kind": search["kind"],
            "base": search["base"],
            "value": matches[i],
            "start": end["0"] - length(matches[i]),
            "end": end["0"],
            "byte_start": end["1"] - octet_length(matches[i]),
            "byte_end": end["1"],
            "before": right(gaps[i], lit(_CONTEXT_LENGTH)),
            "after": left(gaps[i + 1], lit(_CONTEXT_LENGTH)),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return transform(
        arrays_zip(compute_end_offsets(length), compute_end_offsets(octet_length)),
        build_match,
    )


def _find_matches(text: Column) -> Column:
    """Find the leftmost non-overlapping matches of each base rule and candidate pattern in ``text``."""

    def run_searches(present_chars: Column) -> Column:
        def search(kind: str, pattern: str, is_base_rule: bool) -> Column:
            results = words(text, pattern).alias("found"), split(text, pattern).alias(
                "gaps"
            )
            passes_prefilter = present_chars.rlike(rf"[\Q{_PREFILTER_CHARS[kind]}\E]")
            return when(
                passes_prefilter,
                struct(
                    lit(kind).alias("kind"), lit(is_base_rule).alias("base"), *results
                ),
            )

        base_results = [
            search(kind, pattern, True) for kind, pattern in _BASE_RULES.items()
        ]
        return array(
            *base_results,
            *[
                search(kind, pattern, False)
                for kind, pattern in _CANDIDATE_PATTERNS.items()
            ],
        )

    all_prefilter_chars = "".join(sorted(set("".join(_PREFILTER_CHARS.values()))))
    search_results = bind(
        regexp_replace(text, rf"[^\Q{all_prefilter_chars}\E]+", ""), run_searches
    )
    return flatten(transform(array_compact(search_results), _locate_matches))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = words(reverse(value), "[0-9]").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: digit + i % 2 * (digit - 9 * (digit > 4).cast("int")),
    )
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_base_rule(match: Column) -> Column:
    kind, value = match["kind"], match["value"]
    return (
        when(kind == "ip", _has_valid_octets(value))
        .when(
            kind == "card",
            length(_extract_digits(value)).between(16, 19) & _passes_luhn(value),
        )
        .when(kind == "phone", length(_extract_digits(value)).between(8, 15))
        .otherwise(True)
    )


def _extract_features(match: Column) -> Column:
    """Encode a candidate span's format and context as a numeric feature vector."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    features = [
        *[match["kind"] == kind for kind in PII_TYPES],
        length(value),
        *[
            length(regexp_replace(value, f"[^{char_class}]+", ""))
            for char_class in ("0-9", r"\p{L}", " ", ".", ":", "/-")
        ],
        size(words(value, "[0-9]+")),
        _passes_luhn(value),
        _has_valid_octets(value),
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        *[
            before.rlike(rf"(?iu)\b(?:{pattern})\S*+(?: \S++)?\s*$")
            for pattern in _CONTEXT_PATTERNS
        ],
        *[
            before.rlike(pattern)
            for pattern in (r"\p{L}\z", r"\d[ .-]\z", r"[#=$€£/] ?\z")
        ],
        *[
            after.rlike(pattern)
            for pattern in (r"^\p{L}", r"^[ .:-]\d", r"^ ?(?:%|EUR|USD|km|kg)")
        ],
    ]
    return array(*[feature.cast("double") for feature in features])


class PersonalDataModel(NamedTuple):
    """A PII classifier: boosted ``trees``, their ``calibration`` and redaction ``thresholds`` by PII type."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def probability(self, match: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII."""
        slope, intercept = self.calibration
        return 1 / (
            1
            + exp(
                -slope * self.trees.margin_column(_extract_features(match)) - intercept
            )
        )


def fit_personal_data_model(
    labelled: DataFrame, recall: float = 0.98, max_rows: int = MAX_TRAINING_ROWS
) -> PersonalDataModel:
    """Train on up to ``max_rows`` candidates from texts with :data:`~tillmark.llm.examples.LABELLED_SCHEMA`.

    A quarter of the texts is held out from tree training. This split calibrates the probabilities and
    sets each PII type's threshold low enough to reach the target ``recall`` on its positive candidates.
    """
    match = col("match")
    matches = labelled.select(
        "text", "spans", explode(_find_matches(text_or_empty())).alias("match")
    )
    examples = matches.filter(~match["base"]).select(
        _extract_features(match).alias("features"),
        has_majority_overlap(
            match, F.filter("spans", lambda span: span["kind"] == match["kind"])
        ).alias("personal"),
        match["kind"].alias("kind"),
        xxhash64("text").alias("origin"),
    )
    rows = bounded_sample(materialize(examples), max_rows).collect()
    if len({(row.personal, row.origin % 4 == 0) for row in rows}) < 4:
        raise InsufficientTrainingDataError(
            "The labelled texts need more candidates, both personal and harmless ones"
        )
    features, labels, kinds, text_hashes = map(np.array, zip(*rows))
    is_held_out = text_hashes % 4 == 0
    trees = fit_boosted_trees(
        features[~is_held_out], labels[~is_held_out], depth=5, rate=0.3
    )
    margins, labels, kinds = (
        trees.margins(features[is_held_out]),
        labels[is_held_out],
        kinds[is_held_out],
    )
    calibration = Calibration.fit(margins, labels)
    probabilities = calibration.probability(margins)
    thresholds = {
        kind: compute_recall_threshold(probabilities[labels & (kinds == kind)], recall)
        for kind in PII_TYPES
    }
    return PersonalDataModel(trees, calibration, thresholds)


def _select_redaction_spans(text: Column, model: PersonalDataModel) -> Column:
    """Return the spans to redact, sorted by start. ``covered`` is the maximum ``byte_end`` of the preceding spans."""
    thresholds = nested_literal(model.thresholds, "map<string, double>")

    def add_probability(match: Column) -> Column:
        return match.withField(
            "probability", when(~match["base"], model.probability(match))
        )

    def should_redact(match: Column) -> Column:
        meets_threshold = match["probability"] >= thresholds[match["kind"]]
        return when(match["base"], _passes_base_rule(match)).otherwise(meets_threshold)

    def add_sort_key(match: Column) -> Column:
        return struct(
            match["start"],
            -match["end"],
            ~match["base"],
            -match["probability"],
            match.alias("match"),
        )

    def add_covered_offsets(spans: Column) -> Column:
        covered_offsets = array_prepend(_scan(spans["byte_end"], greatest), 0)
        return bind(
            covered_offsets,
            lambda ends: transform(
                spans, lambda span, i: span.withField("covered", ends[i])
            ),
        )

    sorted_spans = sort_array(
        transform(
            F.filter(transform(_find_matches(text), add_probability), should_redact),
            add_sort_key,
        )
    )["match"]
    return F.filter(
        bind(sorted_spans, add_covered_offsets),
        lambda span: span["base"] | (span["byte_end"] > span["covered"]),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping ``spans`` with one tag. Slicing by byte offset avoids rescanning ``text``."""

    def replace_spans(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def render_segment(span: Column) -> Column:
            segment = format_string(
                "%s[%S]", slice_text(span["covered"], span["byte_start"]), span["kind"]
            )
            return when(span["byte_start"] >= span["covered"], segment)

        return concat_ws(
            "",
            transform(spans, render_segment),
            slice_text(array_max(spans["byte_end"]), length(text_bytes)),
        )

    return when(
        size(spans) > 0, bind(make_valid_utf8(text).cast("binary"), replace_spans)
    ).otherwise(text)


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Scan each document's full text, adding its ``personal_data`` findings and the ``redacted`` text.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``base`` flag for
    base rule matches, and a ``probability`` for other matches. All base matches are reported, even if they
    overlap; a candidate is reported only if it extends past the preceding findings. Null and empty texts
    have no findings and are returned unchanged. Rows are processed independently, without a shuffle.
    """
    spans = col("spans")
    output_fields = ("kind", "start", "end", "base", "probability")
    return unpack_columns(
        pack_columns(docs, spans=_select_redaction_spans(text_or_empty(), model)),
        personal_data=transform(
            spans,
            lambda span: struct(*[span[name].alias(name) for name in output_fields]),
        ),
        redacted=_redact_spans(col("row.text"), spans),
    )
