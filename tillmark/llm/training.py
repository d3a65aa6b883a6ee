"""Shared model training utilities: the holdout split, bounded sampling, and calibrated thresholds."""

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    exists,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillmark.llm.expressions import uniform


def held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out from all training. Null returns false."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def bounded_sample(
    df: DataFrame, max_rows: int, population_size: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, selected and ordered deterministically by content hash.

    Each row is sampled with probability ``max_rows / population_size``. The population size defaults to the row count.
    """
    rank = uniform(xxhash64(*df.columns)) * (
        lit(df.count()) if population_size is None else population_size
    )
    return df.filter(rank <= max_rows).distinct().orderBy(rank).limit(max_rows)


def fit_on_executor(
    sample_df: DataFrame,
    fit_fn: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
) -> list[np.ndarray]:
    """Run ``fit_fn`` over a bounded sample on one executor, collecting only the resulting arrays to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = io.BytesIO()
        np.savez(buffer, *fit_fn(batches))
        yield pa.record_batch({"arrays": [buffer.getvalue()]})

    rows = sample_df.coalesce(1).mapInArrow(fit_partition, "arrays binary").collect()
    # Spark launches no task for a sample it knows is empty, so fall back to fitting on the driver.
    return list(
        np.load(io.BytesIO(rows[0].arrays)).values() if rows else fit_fn(iter(()))
    )


def has_majority_overlap(candidate: Column, spans: Column) -> Column:
    """Return whether any labelled span covers over half of ``candidate``. Both need ``start`` and ``end`` fields."""

    def covers_majority(span: Column) -> Column:
        overlap = least(span["end"], candidate["end"]) - greatest(
            span["start"], candidate["start"]
        )
        return 2 * overlap > candidate["end"] - candidate["start"]

    return coalesce(exists(spans, covers_majority), lit(False))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Calibration(NamedTuple):
    """Platt scaling parameters that map a model's margin to a probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out rows. Label smoothing keeps the coefficients finite under perfect separation."""
        num_positives = labels.sum()
        num_negatives = (~labels).sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        features = np.column_stack([margins, np.ones(len(margins))])
        coefficients = np.zeros(2)
        for _ in range(100):
            probabilities = sigmoid(features @ coefficients)
            hessian = (
                features.T * probabilities * (1 - probabilities)
            ) @ features + 0.01 * np.eye(2)
            coefficients += 0.5 * np.linalg.solve(
                hessian, features.T @ (targets - probabilities)
            )
        return cls(*coefficients.tolist())

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Convert ``margins`` to calibrated probabilities."""
        return sigmoid(self.slope * margins + self.intercept)


def compute_recall_threshold(positive_probs: np.ndarray, recall: float) -> float:
    """Return a decision threshold, capped at 0.5, that is expected to achieve the target ``recall`` on new data.

    ``positive_probs`` are the predicted probabilities of held-out positive examples.
    """
    if not len(positive_probs):
        return 0.5
    max_false_negatives = max(int((1 - recall) * (len(positive_probs) + 1)) - 1, 0)
    return min(0.5, float(np.sort(positive_probs)[max_false_negatives]))
