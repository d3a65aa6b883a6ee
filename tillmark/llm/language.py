"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams. The
predicted language is the one whose codeword minimizes the loss on the classifiers' margins, with each bit
weighted by its accuracy for that language. Codewords differ in many bits, so a few classifier errors are
tolerated. A text is flagged as ambiguous when the top two languages score almost equally.
"""

import math
from collections.abc import Iterator
from itertools import chain, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillmark.errors import InsufficientTrainingDataError
from tillmark.llm import characters
from tillmark.llm.expressions import nested_literal, pack_columns, unpack_columns
from tillmark.llm.training import bounded_sample, fit_on_executor, sigmoid

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1000
# A prediction is ambiguous if the top two probabilities differ by less than this.
MIN_MARGIN = 0.2

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
# Confidence grows with the length of a text up to this many n-grams, about a sentence.
_NGRAM_SCALE_CAP = 400
_NGRAM_BATCH_SIZE = 1 << 15
# Augment each training text with excerpts of these lengths, so the classifiers also handle short texts.
_EXCERPT_LENGTHS = (8, 16, 16, 32, 64, 256)
_LEARNING_RATE = 0.5
# Smaller training sets are repeated up to this many examples, to avoid bias towards the last one seen.
_MIN_TRAINING_STEPS = 200


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the +1/-1 code matrix, with one row per language.

    Uses an exhaustive code for up to six languages, and otherwise the best separated of many random codes.
    """
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.resize([1.0, -1.0], num_languages)[:, None].repeat(
        math.ceil(10 * math.log2(num_languages)), axis=1
    )
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def _normalize_letters(text: str) -> np.ndarray:
    """Return the lower-cased words of ``text`` as code points, padded and separated by single zeros.

    The result is empty if the text has no letters.
    """
    code_points = characters.code_points(f" {text.lower()} ")
    char_classes = characters.classify_code_points(code_points)
    is_word_char = char_classes <= characters.MARK
    keep_mask = is_word_char | np.append(True, is_word_char[:-1])
    return (
        (code_points * is_word_char)[keep_mask]
        if char_classes.min() <= characters.LETTER
        else code_points[:0]
    )


def _ngram_features(letters: np.ndarray) -> np.ndarray:
    """Return the hashed feature index of every n-gram."""
    hashes = np.ones(len(letters) + 1, np.uint32)
    ngrams = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes)
    return np.concatenate(ngrams) >> (32 - _FEATURE_BITS)


def _feature_scale(ngrams: np.ndarray) -> float:
    return math.sqrt(min(len(ngrams), _NGRAM_SCALE_CAP)) / len(ngrams)


def _margins(weights: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    batches = (
        ngrams[i : i + _NGRAM_BATCH_SIZE]
        for i in range(0, len(ngrams), _NGRAM_BATCH_SIZE)
    )
    return _feature_scale(ngrams) * sum(
        np.ones(len(batch), np.float32) @ weights.take(batch, axis=0)
        for batch in batches
    )


def _train_classifiers(
    examples: Iterator[tuple[int, str]], code: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train with AdaGrad. Return the weights and each bit's accuracy per language, measured before each update."""
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    squared_grads = np.full_like(weights, 1e-3)
    num_correct = np.ones(code.shape)
    num_seen = np.full(code.shape, 2.0)
    rng = np.random.default_rng(0)
    initial_examples = list(islice(examples, _MIN_TRAINING_STEPS))
    for language, text in chain(
        islice(cycle(initial_examples), _MIN_TRAINING_STEPS), examples
    ):
        letters = _normalize_letters(text)
        excerpts = [
            letters[rng.integers(len(letters) - size) :][:size]
            for size in _EXCERPT_LENGTHS
            if size < len(letters)
        ]
        for ngrams in map(_ngram_features, filter(len, [*excerpts, letters])):
            features, counts = np.unique_counts(ngrams)
            values = (counts * _feature_scale(ngrams)).astype(np.float32)
            current_weights = weights[features]
            signed_margins = code[language] * (values @ current_weights)
            num_correct[language] += signed_margins > 0
            num_seen[language] += 1
            neg_grad = np.outer(
                values, (code[language] * sigmoid(-signed_margins)).astype(np.float32)
            )
            squared_grads[features] = sum_squares = (
                squared_grads[features] + neg_grad**2
            )
            weights[features] = current_weights + _LEARNING_RATE * neg_grad / np.sqrt(
                sum_squares
            )
    return weights, num_correct / num_seen


class LanguageModel(NamedTuple):
    """Trained ECOC model: ``languages``, their ``code`` matrix, classifier ``weights`` and per-language ``accuracy``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    accuracy: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the accuracy-weighted logistic loss of its codeword."""
        bit_weights = self.accuracy / self.accuracy.sum(axis=1, keepdims=True)
        losses = (bit_weights * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Codewords differ in about half their bits, so the log-odds are twice the difference in mean loss.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def verdict(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Return the prediction as a struct of the result columns of :func:`identify_languages`."""

        def predict(raw_text: str) -> tuple[str, float, bool, bool]:
            letters = _normalize_letters(raw_text)
            if not len(letters) or not self.languages:
                return UNDETERMINED, 0.0, False, len(letters) > 0
            probs = self.decode(_margins(self.weights, _ngram_features(letters)))
            second_prob, top_prob = [0.0, *sorted(probs.tolist())][-2:]
            ambiguous = top_prob - second_prob < min_margin
            return self.languages[probs.argmax()], top_prob, ambiguous, not ambiguous

        fields = (
            "lang_pred: string, score: double, ambiguous: boolean, accepted: boolean"
        )
        return characters.apply_text_udf(predict, f"struct<{fields}>", text)


def fit_language_model(
    docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    The training sample has at most ``rows_per_language`` times the number of languages in rows, and is
    balanced across languages where the data allows. Duplicates count once, and rows with a null text or
    language are dropped.
    """
    labelled = docs.select("lang", "text").dropna()
    lang_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise InsufficientTrainingDataError(
            f"The column lang has more than {MAX_LANGUAGES} values"
        )
    languages = list(lang_counts)
    code = build_codewords(len(lang_counts))
    population = nested_literal(lang_counts, "map<string, long>")[col("lang")] * len(
        lang_counts
    )
    sample = bounded_sample(labelled, rows_per_language * len(lang_counts), population)

    def train(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["lang"].to_pylist(), batch["text"])
        )
        return _train_classifiers(
            ((languages.index(lang), characters.decoded(text)) for lang, text in rows),
            code,
        )

    return LanguageModel(languages, code, *fit_on_executor(sample, train))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, ``ambiguous`` and ``accepted`` to every row of ``docs``.

    Predictions use the full text and no other column. A text that is null or has no letters is labelled
    ``und`` with a score of 0. Such texts and ambiguous ones are not accepted. A model with no languages
    predicts ``und`` for every text and, since it cannot score them, accepts any that contain a letter.
    """
    scored = pack_columns(docs, verdict=model.verdict("text", min_margin))
    return unpack_columns(
        scored,
        **{
            name: col("verdict")[name]
            for name in scored.schema["verdict"].dataType.names
        },
    )
