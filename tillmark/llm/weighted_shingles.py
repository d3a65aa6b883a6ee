"""TF-IDF vectors of word shingles, and weighted MinHash by improved consistent weighted sampling (Ioffe, 2010)."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmark.llm import characters

_SHINGLES_PER_BATCH = 1 << 20
_SHINGLES_PER_CHUNK = 256
_VARIATE_BITS = 13
_PREFILTER_BITS = 16


def _hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Hash the word shingles of ``text``, where words are lowercased runs of letters and digits."""
    code_points = characters.code_points(text.lower())
    word_hashes = characters.hash_spans(
        code_points,
        *characters.find_runs(
            characters.classify_code_points(code_points) <= characters.DIGIT
        )
    )
    return characters.shingle_hashes(word_hashes, shingle_words).view(np.int64)


class ShingleIndex:
    """Index of sorted ``shingles``. A prefilter on the low bits skips the binary search for most misses."""

    def __init__(self, shingles: np.ndarray):
        self.shingles = shingles
        self._sieve = (
            np.bincount(
                shingles % (1 << _PREFILTER_BITS), minlength=1 << _PREFILTER_BITS
            )
            > 0
        )

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``shingles`` and return the positions of the matches in the input and in the index."""
        (candidate_positions,) = self._sieve[shingles & len(self._sieve) - 1].nonzero()
        index_positions = (
            self.shingles.searchsorted(shingles[candidate_positions], "right") - 1
        )
        is_match = self.shingles[index_positions] == shingles[candidate_positions]
        return candidate_positions[is_match], index_positions[is_match]


class IdfWeights(NamedTuple):
    """The ``common`` shingles and their ``idf``, normalized so that all other shingles have an IDF of 1."""

    shingle_words: int
    common: ShingleIndex
    idf: np.ndarray

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingles of ``text`` and their TF-IDF weights, ``(1 + ln tf) * idf``."""
        shingles, counts = characters.unique_counts(
            _hash_shingles(text, self.shingle_words)
        )
        weights, (vector_indices, idf_indices) = 1 + np.log(counts), self.common.find(
            shingles
        )
        weights[vector_indices] *= self.idf[idf_indices]
        return shingles, weights

    def similarity(self, left_text: str, right_text: str) -> float:
        """Return the exact weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
        (left_shingles, left_weights), (right_shingles, right_weights) = self.vector(
            left_text
        ), self.vector(right_text)
        _, left_indices, right_indices = np.intersect1d(
            left_shingles, right_shingles, assume_unique=True, return_indices=True
        )
        overlap = np.minimum(
            left_weights[left_indices], right_weights[right_indices]
        ).sum()
        return overlap and overlap / (
            left_weights.sum() + right_weights.sum() - overlap
        )


def _batch_shingle_sets(
    shingle_sets: Iterable[np.ndarray],
) -> Iterator[list[np.ndarray]]:
    batch, batch_size = [], 0
    for shingles in shingle_sets:
        batch.append(shingles)
        batch_size += 1 + len(shingles)
        if batch_size >= _SHINGLES_PER_BATCH:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _count_excess_occurrences(
    texts_df: DataFrame,
    shingle_fn: Callable[[str], np.ndarray],
    base_fraction: float,
    threshold: float,
) -> pa.Table:
    """Return each ``shingle`` whose total ``excess`` is above ``threshold``, sorted by shingle.

    Within a batch of texts, a shingle's excess is its document count above ``base_fraction`` of the batch size.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_texts = (
            characters.decoded(text) for batch in batches for text in batch["text"]
        )
        for shingle_sets in _batch_shingle_sets(
            characters.unique_counts(shingle_fn(text))[0] for text in decoded_texts
        ):
            shingles, counts = characters.unique_counts(np.concatenate(shingle_sets))
            has_excess = counts > base_fraction * len(shingle_sets)
            yield pa.record_batch(
                {
                    "shingle": shingles[has_excess],
                    "excess": counts[has_excess] - base_fraction * len(shingle_sets),
                }
            )

    partial_excess_df = texts_df.select("text").mapInArrow(
        count_per_batch, "shingle long, excess double"
    )
    total_excess_df = partial_excess_df.groupBy("shingle").agg(
        F.sum("excess").alias("excess")
    )
    return (
        total_excess_df.filter(col("excess") > threshold).toArrow().sort_by("shingle")
    )


def fit_idf_weights(
    texts_df: DataFrame, shingle_words: int, doc_freq_floor: float
) -> IdfWeights:
    """Compute IDF weights, ``1 + ln(1 / max(doc_freq, doc_freq_floor))``, over the materialized ``texts_df``.

    Document frequencies are fractions of the corpus, and all shingles below ``doc_freq_floor`` are treated as
    equally rare. Otherwise a large cluster of near-duplicates would down-weight its shared content until the
    edits dominate, splitting the cluster.

    Frequencies above the floor are exact, without shuffling the long tail of rare shingles. The first pass sums
    each shingle's per-batch excess over half the floor. This yields a candidate set that contains every common
    shingle and is at most ``2 / doc_freq_floor`` times the average shingle count per text, regardless of corpus
    size. The second pass counts only those candidates.
    """
    num_docs = texts_df.count()
    half_floor = doc_freq_floor / 2
    candidates = _count_excess_occurrences(
        texts_df,
        lambda text: _hash_shingles(text, shingle_words),
        half_floor,
        half_floor * num_docs,
    )
    candidate_index = ShingleIndex(candidates["shingle"].to_numpy())

    def find_candidates(text: str) -> np.ndarray:
        return candidate_index.shingles[
            candidate_index.find(_hash_shingles(text, shingle_words))[1]
        ]

    shingles, counts = (
        column.to_numpy()
        for column in _count_excess_occurrences(
            texts_df, find_candidates, 0.0, doc_freq_floor * num_docs
        ).columns
    )
    return IdfWeights(
        shingle_words,
        ShingleIndex(shingles),
        (1 + np.log(num_docs / counts)) / (1 - math.log(doc_freq_floor)),
    )


@dataclass
class WeightedMinHashSampler:
    """Draws ``bands * rows`` samples. Each matches across two vectors with probability equal to their similarity."""

    bands: int
    rows: int
    seed: int = 0

    @cached_property
    def _variates(self) -> list[np.ndarray]:
        """Lookup tables for ``ln c``, ``r``, ``beta`` and ``r (1 - beta)``, with rows indexed by shingle hash."""
        rng = np.random.default_rng(self.seed)
        shape = (1 << _VARIATE_BITS, self.bands * self.rows)
        c, r = rng.standard_exponential((2, 2, *shape), np.float32).sum(axis=0)
        beta = rng.random(shape, np.float32)
        return [np.log(c, dtype=float).astype(np.float32), r, beta, r * (1 - beta)]

    def _log_a(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute ``ln a = ln c - r (t + 1 - beta)``, where ``t = floor(ln w / r + beta)`` is 0 for a weight of 1."""
        log_c, r, beta, unit_log_z = self._variates
        c_indices = shingles & len(r) - 1
        r_indices = shingles >> _VARIATE_BITS & len(r) - 1
        log_z, (non_unit_indices,) = (
            unit_log_z.take(r_indices, axis=0),
            (weights != 1).nonzero(),
        )
        if len(non_unit_indices):
            shingle_r = r[r_indices[non_unit_indices]]
            shingle_beta = beta[r_indices[non_unit_indices]]
            t = np.floor(
                np.log(weights[non_unit_indices]).astype(np.float32)[:, None]
                / shingle_r
                + shingle_beta
            )
            log_z[non_unit_indices] = shingle_r * (t + 1 - shingle_beta)
        return np.subtract(log_c.take(c_indices, axis=0), log_z, out=log_z)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum ``ln a`` for each sample.

        The minimum depends only on the selected shingle and its ``t``, so it identifies that pair.
        """
        chunks = (
            slice(start, start + _SHINGLES_PER_CHUNK)
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK)
        )
        chunk_minima = [
            self._log_a(shingles[chunk], weights[chunk]).min(axis=0) for chunk in chunks
        ]
        return np.minimum.reduce(chunk_minima).view(np.uint32)

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or an empty array if there are no shingles."""
        if not len(shingles):
            return shingles
        return characters.combine_hashes(
            self.samples(shingles, weights).reshape(self.rows, self.bands)
        ).view(np.int64)
