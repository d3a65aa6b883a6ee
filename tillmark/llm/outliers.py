"""Quality filtering: flag documents that are statistical outliers for their language and source.

Fixed thresholds do not generalize across languages and site types. Instead, each language and source
gets its own robust baseline, which low-quality documents cannot skew, and each document is scored by its
Mahalanobis distance from that baseline. Two fixed base rules, on length and repetition, are applied first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillmark.llm.expressions import (
    WORD_PATTERN,
    bind,
    ngram_hashes,
    indexes,
    pack_columns,
    text_or_empty,
    unpack_columns,
    words,
)
from tillmark.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariances,
    squared_distance,
)
from tillmark.operators.joins import join_lookup
from tillmark.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each feature expression to its scale: the smallest difference that is meaningful for quality.
_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def _count_repeated_words(tokens: Column) -> Column:
    """Count the ``tokens`` covered by a repeated trigram. Sorting by hash makes duplicates adjacent."""

    def count_covered_tokens(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["hash"] == get(trigrams, i - 1)["hash"]) | (
                trigram["hash"] == get(trigrams, i + 1)["hash"]
            )

        positions = transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = arrays_zip(hashes, indexes(size(hashes))).cast(
            "array<struct<hash: long, at: int>>"
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            bind(sort_array(trigrams), count_covered_tokens),
        ).otherwise(0)

    return bind(ngram_hashes(tokens, 3), count_from_hashes)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts computed over each document's full text. All counts are 0 for null or empty text.

    - ``n_words``, ``word_chars``: the number of words and their total length.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: character counts within those words.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and how many of them repeat an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text = text_or_empty()

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def compute_word_stats(tokens: Column) -> Column:
        return array(
            size(tokens), length(concat_ws("", tokens)), _count_repeated_words(tokens)
        )

    def compute_line_stats(lines: Column) -> Column:
        return array(size(lines), size(lines) - size(array_distinct(lines)))

    packed = pack_columns(
        docs,
        words=bind(words(text), compute_word_stats),
        lines=bind(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ),
        symbols=count_chars_excluding(r"[^#*$%&|<>]+"),
        capitals=count_chars_excluding(r"\P{Lu}+"),
        non_letters=count_chars_excluding(r"[a-z\x20\p{L}\p{M}\x09-\x0D]+"),
    )
    count_exprs = {
        "n_words": "words[0]",
        "word_chars": "words[1]",
        "n_symbols": "symbols",
        "n_dup_lines": "lines[1]",
        "n_repeat_words": "words[2]",
        "n_lines": "lines[0]",
        "n_capitals": "capitals",
        "n_non_letters": "non_letters",
    }
    return unpack_columns(
        packed,
        **{name: F.expr(expr).cast("long") for name, expr in count_exprs.items()},
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _feature_vector() -> Column:
    """Return the scaled feature vector, or null if the document fails the base rules."""
    return when(
        ~_fails_base_rules(),
        array(*[F.expr(expr) / scale for expr, scale in _FEATURE_SCALES.items()]),
    )


def _peer_group_keys() -> dict[str, Column]:
    """Return the join key for each peer group level, from most to least specific."""
    columns_by_level = {
        "source": ["lang", "source"],
        "language": ["lang"],
        "corpus": [],
    }
    return {
        level: xxhash64(to_json(struct(lit(level), *keys)))
        for level, keys in columns_by_level.items()
    }


def fit_outlier_baselines(
    statistics: DataFrame, min_group_size: int = 40, support_fraction: float = 0.5
) -> DataFrame:
    """Fit robust baselines for :func:`flag_outliers` from materialized :func:`text_statistics` output.

    Uses all documents that pass the base rules, counting duplicates once. A language or source needs at
    least ``min_group_size`` such documents to get a baseline; the corpus-level baseline has no minimum.
    """
    distinct_points = (
        statistics.filter(~_fails_base_rules())
        .select("lang", "source", _feature_vector().alias("point"))
        .distinct()
    )
    group_keys = _peer_group_keys()
    points = materialize(distinct_points).select(
        explode(array(*group_keys.values())).alias("group"), "point"
    )
    eligible_groups = (
        points.groupBy("group")
        .count()
        .filter(
            (col("count") >= min_group_size) | (col("group") == group_keys["corpus"])
        )
    )
    eligible_points = materialize(
        join_lookup(
            points, materialize(eligible_groups.select("group")), "group", "point"
        )
    )
    return fit_robust_covariances(
        eligible_points, len(_FEATURE_SCALES), support_fraction
    )


def flag_outliers(
    statistics: DataFrame, baselines: DataFrame, false_positive_rate: float = 1e-4
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``distance`` and ``peers`` to every row of ``statistics``.

    A document fails the base rules, and gets a null distance, if it has fewer than 50 words (including
    null and empty texts) or more than half of its words are repeated. Other documents are compared with
    the baseline for their language and source, falling back to the language and then the corpus. A null
    language or source is treated as a regular value. The distance threshold is the one exceeded by a
    fraction ``false_positive_rate`` of normally distributed points.
    """
    n_features = len(_FEATURE_SCALES)
    group_keys = _peer_group_keys()
    scored = pack_columns(
        statistics,
        point=_feature_vector(),
        base_failed=_fails_base_rules(),
        squared=lit(None).cast("double"),
        peers=lit(None).cast("string"),
        **group_keys,
    )
    for level in group_keys:
        use_baseline = (
            col("peers").isNull() & col("center").isNotNull() & ~col("base_failed")
        )
        score_columns = {
            "squared": when(use_baseline, squared_distance(n_features)).otherwise(
                col("squared")
            ),
            "peers": when(use_baseline, level).otherwise(col("peers")),
        }
        if level == "corpus":
            corpus_baseline = baselines.filter(col("group") == group_keys[level])
            with_baseline = scored.withColumns(
                {
                    name: corpus_baseline.select(name).scalar()
                    for name in ("center", "precision")
                }
            )
        else:
            with_baseline = join_lookup(
                scored.withColumnRenamed(level, "group"),
                baselines,
                "group",
                "row.doc_id",
                how="left",
            )
        scored = with_baseline.withColumns(score_columns).drop(*baselines.columns)
    is_inlier = coalesce(
        col("squared") <= chi_square_quantile(1 - false_positive_rate, n_features),
        lit(True),
    )
    return unpack_columns(
        scored,
        base_failed=col("base_failed"),
        kept=~col("base_failed") & is_inlier,
        distance=sqrt("squared"),
        peers=col("peers"),
    )
