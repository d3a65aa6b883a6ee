"""Detect credentials in text with three fixed regex rules and a character-level CNN over a broad candidate set.

Base rule matches are always reported. The network detects what they miss, such as provider tokens, bearer
headers and passwords in URLs, and filters out false positives such as identifiers, paths and placeholders.
"""

import re
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, xxhash64

from tillmark.errors import InsufficientTrainingDataError
from tillmark.llm.characters import apply_text_udf
from tillmark.llm.convnet import ConvNet, fit_convnet, window
from tillmark.llm.expressions import pack_columns, unpack_columns
from tillmark.llm.training import (
    Calibration,
    bounded_sample,
    fit_on_executor,
    has_majority_overlap,
    compute_recall_threshold,
)
from tillmark.runtime import materialize

MAX_TRAINING_ROWS = 50_000
# Finding types, in the order used to break ties between findings with the same start offset.
SECRET_TYPES = ("assign", "access", "hex", "learned")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

# Candidates are long tokens that are not plain words, and values that appear in a credential context.
_TOKEN_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VALUE_PATTERN = re.compile(r"""[:=]>? {0,3}["']?([^\s"',;:=@]{6,}={0,2})""")
_CREDENTIAL_CONTEXT_PATTERN = re.compile(
    r"""(?:(?:pass|pwd|secret|token|key|auth|credential)\w*["']? *|://[^\s:/@]+)\Z""",
    re.I,
)
_CREDENTIAL_LOOKBACK_CHARS = 48
# Longer candidates are scored in chunks of this size, and the highest chunk score is used.
_CHUNK_CHARS = 128


def _match_base_rules(
    text: str, tokens: list[re.Match]
) -> Iterator[tuple[str, int, int]]:
    """Yield base rule matches. Access keys and hexadecimal strings can only occur within long ``tokens``."""
    if ":" in text or "=" in text:
        yield from (
            ("assign", *match.span())
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from (
            (kind, *match.span())
            for token in tokens
            for match in pattern.finditer(text, *token.span())
        )


def _find_candidate_spans(text: str, tokens: list[re.Match]) -> list[tuple[int, int]]:
    spans = {
        token.span() for token in tokens if not _PLAIN_WORD_PATTERN.fullmatch(token[0])
    }
    for match in _VALUE_PATTERN.finditer(text):
        if _CREDENTIAL_CONTEXT_PATTERN.search(
            text, max(match.start() - _CREDENTIAL_LOOKBACK_CHARS, 0), match.start()
        ):
            spans.add(match.span(1))
    return sorted(spans)


def _extract_windows(text: str, start: int, end: int) -> list[np.ndarray]:
    return [
        window(text, offset, min(offset + _CHUNK_CHARS, end))
        for offset in range(start, end, _CHUNK_CHARS)
    ]


class SecretModel(NamedTuple):
    """A trained ``network``, its ``calibration``, and the probability ``threshold`` for reporting a candidate."""

    network: ConvNet
    calibration: Calibration
    threshold: float

    def _scan(self, text: str) -> list[tuple[str, int, int, float | None]]:
        tokens = list(_TOKEN_PATTERN.finditer(text))
        findings = [(*finding, None) for finding in _match_base_rules(text, tokens)]
        if candidates := _find_candidate_spans(text, tokens):
            candidate_windows = [_extract_windows(text, *span) for span in candidates]
            margins = self.network.margins(
                [
                    char_window
                    for windows in candidate_windows
                    for char_window in windows
                ]
            )
            window_offsets = np.cumsum([0, *map(len, candidate_windows[:-1])])
            probabilities = self.calibration.probability(
                np.maximum.reduceat(margins, window_offsets)
            )
            is_covered = np.zeros(len(text), bool)
            for _, start, end, _ in findings:
                is_covered[start:end] = True
            for (start, end), probability in sorted(
                zip(candidates, probabilities), key=lambda pair: pair[0][0] - pair[0][1]
            ):
                if probability >= self.threshold and not is_covered[start:end].all():
                    findings.append(("learned", start, end, probability))
                    is_covered[start:end] = True
        return sorted(
            findings, key=lambda finding: (finding[1], SECRET_TYPES.index(finding[0]))
        )

    def findings(self, text: Column | str = "text") -> Column:
        """Return the ``secrets`` column described in :func:`scan_secrets`."""
        return apply_text_udf(
            self._scan,
            "array<struct<kind: string, start: int, end: int, probability: double>>",
            text,
        )


def fit_secret_model(
    labelled: DataFrame, recall: float = 0.98, max_rows: int = MAX_TRAINING_ROWS
) -> SecretModel:
    """Train on at most ``max_rows`` candidates from texts with :data:`~tillmark.llm.examples.LABELLED_SCHEMA`.

    A quarter of the texts are held out from training. They are used to calibrate the probabilities and to
    choose a threshold that achieves the target ``recall`` on the candidates.
    """

    def extract_candidates(text: str) -> list[tuple[int, int, bytes]]:
        spans = _find_candidate_spans(text, list(_TOKEN_PATTERN.finditer(text)))
        return [
            (*span, char_window.tobytes())
            for span in spans
            for char_window in _extract_windows(text, *span)
        ]

    candidates = apply_text_udf(
        extract_candidates,
        "array<struct<start: int, end: int, symbols: binary>>",
        "text",
    )
    examples_df = labelled.select(
        "text", "spans", explode(candidates).alias("candidate")
    ).select(
        "candidate.symbols",
        has_majority_overlap(col("candidate"), col("spans")).alias("secret"),
        (xxhash64("text") % 4 == 0).alias("calibrates"),
    )
    sample_df = materialize(bounded_sample(materialize(examples_df), max_rows))
    if sample_df.select("secret", "calibrates").distinct().count() < 4:
        raise InsufficientTrainingDataError(
            "The labelled texts need more candidates, both secrets and harmless ones"
        )

    def train_network(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        symbols, labels, is_calibration = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        windows = [np.frombuffer(buffer, np.uint8) for buffer in symbols]
        train_windows, calibration_windows = (
            list(compress(windows, mask)) for mask in (~is_calibration, is_calibration)
        )
        network = fit_convnet(train_windows, labels[~is_calibration])
        return [network.margins(calibration_windows), labels[is_calibration], *network]

    margins, labels, *weights = fit_on_executor(sample_df, train_network)
    calibration = Calibration.fit(margins, labels)
    threshold = compute_recall_threshold(
        calibration.probability(margins[labels]), recall
    )
    return SecretModel(ConvNet(*weights), calibration, threshold)


def scan_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array with the findings in each row's full text. Null or empty text has no findings.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by
    start, then kind. ``assign`` is a credential name assigned a value of 12 or more characters, ``access`` is a
    cloud access key and ``hex`` is a run of 16 or more hexadecimal digits. ``learned`` is a model prediction not
    fully covered by other findings, and the only kind with a ``probability``. Rows are scanned independently,
    without a shuffle.
    """
    return unpack_columns(
        pack_columns(docs_df, secrets=model.findings()), secrets=col("secrets")
    )
