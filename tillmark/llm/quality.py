"""Document quality classifier: boosted trees over full-text features, trained on a small labelled set."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg

from tillmark.llm import characters
from tillmark.llm.boosting import BoostedTrees, fit_boosted_trees
from tillmark.llm.training import bounded_sample, sigmoid

MAX_TRAINING_ROWS = 100_000

_SENTENCE_ENDS = tuple('.!?。！？"”')


class TextFeatures(NamedTuple):
    """Input features for the quality classifier. All except the counts and means are ratios from 0 to 1."""

    words: int
    lines: int
    words_per_line: float
    word_length: float
    word_length_spread: float
    short_words: float
    distinct_words: float
    commonest_word: float
    stutters: float
    distinct_trigrams: float
    distinct_lines: float
    finished_lines: float
    beyond_ascii: float
    capitals: float
    other_letters: float
    marks: float
    digits: float
    punctuation: float
    symbols: float
    spaces: float


def _compute_features(text: str) -> TextFeatures:
    code_points = characters.code_points(text)
    char_classes = characters.classify_code_points(code_points)
    starts, ends = characters.find_runs(char_classes != characters.SPACE)
    word_hashes = characters.hash_spans(code_points, starts, ends)
    word_lengths = ends - starts
    _, word_counts = characters.unique_counts(word_hashes)
    _, trigram_counts = characters.unique_counts(
        characters.shingle_hashes(word_hashes, 3)
    )
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    per_character, per_word, per_line = (
        1 / max(len(items), 1) for items in (code_points, word_hashes, lines)
    )
    mean_length = word_lengths.sum() * per_word
    return TextFeatures(
        len(word_hashes),
        len(lines),
        len(word_hashes) * per_line,
        mean_length,
        np.abs(word_lengths - mean_length).sum() * per_word,
        np.count_nonzero(word_lengths <= 3) * per_word,
        len(word_counts) * per_word,
        word_counts.max(initial=0) * per_word,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) * per_word,
        len(trigram_counts) / max(trigram_counts.sum(), 1),
        len(set(lines)) * per_line,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) * per_line,
        np.count_nonzero(code_points > 127) * per_character,
        *np.bincount(char_classes, minlength=characters.SPACE + 1) * per_character,
    )


def extract_text_features(text: Column | str = "text") -> Column:
    """Compute :class:`TextFeatures` over each full text as an array. Null or empty text yields all zeros."""
    return characters.apply_text_udf(
        lambda value: np.array(_compute_features(value), float), "array<double>", text
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(TextFeatures._fields))


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train on materialized ``features`` (``doc_id``, ``profile``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labelled documents are used. Null ids and null labels are ignored, and conflicting
    labels for a document are averaged. If there are no labels, every score is 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("target")).dropna()
    labelled = features.select("doc_id", "profile").distinct().join(targets, "doc_id")
    sample = bounded_sample(labelled, max_rows).toArrow()
    return fit_boosted_trees(
        _to_feature_matrix(sample["profile"].combine_chunks()),
        sample["target"].to_numpy(),
    )


def quality_score(
    model: BoostedTrees, features_col: Column | str = "profile"
) -> Column:
    """Return the probability that a document is high quality, given its :func:`extract_text_features` output."""

    def score(batch: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.margins(_to_feature_matrix(batch))))

    return arrow_udf(score, "double")(features_col)
