"""Vectorized NumPy text utilities for operators that compute inside Spark tasks."""

import unicodedata
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Character classes, ordered so that letters and word characters each form a contiguous range.
CAPITAL, LETTER, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE = range(7)

_CATEGORIES = {"Lu": CAPITAL, "L": LETTER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}
# Unicode has no letters or digits beyond its first four planes.
_LAST_CODE_POINT = 0x3FFFF
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    return (
        SPACE
        if character.isspace()
        else _CATEGORIES.get(category, _CATEGORIES.get(category[0], SYMBOL))
    )


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(_LAST_CODE_POINT + 1)], np.uint8
)


def code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return _CHAR_CLASSES.take(codes, mode="clip")


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    (boundaries,) = (padded[1:] != padded[:-1]).nonzero()
    return boundaries[::2], boundaries[1::2]


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def _compute_hash_powers(count: int) -> np.ndarray:
    """Compute the first ``count`` powers of the hash multiplier and of its inverse, modulo 2 ** 64."""
    bases = np.array(
        [[_HASH_MULTIPLIER], [pow(int(_HASH_MULTIPLIER), -1, 2**64)]], np.uint64
    )
    return bases.repeat(count, axis=1).cumprod(axis=1)


_PRECOMPUTED_POWERS = _compute_hash_powers(1 << 14)


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each span of ``codes`` using prefix sums."""
    size = len(codes)
    powers, inverses = (
        _PRECOMPUTED_POWERS
        if size <= _PRECOMPUTED_POWERS.shape[1]
        else _compute_hash_powers(size)
    )
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.add.accumulate(codes * powers[:size], out=prefix_sums[1:])
    return _mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length unsigned integer ``columns`` into one order-sensitive 64-bit hash per row."""
    return _mix_bits(
        reduce(
            lambda acc, column: acc * _HASH_MULTIPLIER + column, columns, np.uint64(0)
        )
    )


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` words. Shorter input yields one shingle; empty input yields none."""
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    return combine_hashes(
        word_hashes[i : i + n_shingles]
        for i in range(min(shingle_size, len(word_hashes)))
    )


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``values`` and their counts. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def decoded(text: pa.Scalar) -> str:
    """Decode an Arrow string, returning an empty string for null and replacing invalid UTF-8 bytes."""
    return str(text.as_buffer(), errors="replace") if text.is_valid else ""


def apply_text_udf(
    func: Callable[..., object], result_type: str, *text_columns: Column | str
) -> Column:
    """Apply ``func`` to the full ``text_columns`` values of each row, using an Arrow UDF to transfer batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*batches: pa.Array) -> pa.Array:
        return pa.array([func(*map(decoded, row)) for row in zip(*batches)], arrow_type)

    return arrow_udf(apply, spark_type)(*text_columns)
