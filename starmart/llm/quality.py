"""Document quality filtering: rules based on exact counts, followed by a classifier trained on labelled documents.

The classifier is a logistic regression on hashed words, word bigrams and character n-grams, normalized by text
length. Its margins are calibrated on a 25% holdout set, so the fixed thresholds keep their meaning after
retraining.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from starmart.execution import scratch_space
from starmart.llm.batches import add_columns_in_chunks
from starmart.llm.fitting import Calibration, log_loss, minimize
from starmart.llm.sampling import collect_texts, sample_rows
from starmart.llm.tables import named, sanitize_text_column
from starmart.llm.words import (
    FEATURE_COUNT,
    Spellings,
    WordFeatures,
    Words,
    hash_to_feature_index,
    combine_hashes,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"

KEEP_THRESHOLD = 0.5
HIGH_GRADE_THRESHOLD = 0.9

_CHARACTER_NGRAMS = (1, 2, 3)
# Added to each text's word count so that a few unusual words cannot dominate the score of a short text.
_WORD_PSEUDOCOUNT = 10
_L2_PENALTY = 2e-4
_HOLDOUT_INTERVAL = 4

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, quality_probability double, grade string"
)


class QualityModel(NamedTuple):
    """Logistic regression weights (one per hashed feature, then the bias) and their margin calibration."""

    weights: np.ndarray
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 6 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on the documents that ``labels`` marks with a ``quality`` of 1 (good) or 0 (low quality).

    Uses at most ``max_rows`` labelled documents and ``max_bytes`` of text in total. Null labels and labels with no
    matching document are ignored. If either class has no examples, the model predicts 0.5 for every text.
    """
    labels_df = labels.select(
        named(id_column).alias("id"), (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    texts_df = docs.select(
        named(id_column).alias("id"), sanitize_text_column(text_column).alias("text")
    )
    with scratch_space(docs.sparkSession):
        labelled_df = texts_df.join(broadcast(sample_rows(labels_df, max_rows)), "id")
        sample = collect_texts(labelled_df.drop("id"), max_rows, max_bytes)
    return _fit(sample["text"].combine_chunks(), sample["good"].to_numpy().astype(bool))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = KEEP_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace columns with the counts, quality probability and filter decision for each full text.

    - ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their code points, ``n_symbols`` the
      characters in ``SYMBOLS``, and ``n_dup_lines`` the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    - ``base_failed`` is true if the text has fewer than 10 words or more than 20% repeated words.
    - ``kept`` is true if the rules pass and ``quality_probability`` is at least ``keep_threshold``. ``grade`` is
      ``high`` for kept texts scoring at least 0.9, ``medium`` for other kept texts and ``low`` for the rest.

    Null or empty text has no words and fails the rules. Rows are scored independently, so duplicate rows get
    identical results and empty input yields empty output.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        spellings = Spellings.of(words.vocabulary)
        n_words = words.sum_per_text()
        n_repeat_words = words.sum_per_text(_in_repeated_window(words))
        word_chars = words.sum_per_text(spellings.lengths[words.ids])
        n_symbols = words.sum_per_text(spellings.count_of(SYMBOLS)[words.ids])
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        probability = model.calibration.probability(
            _NgramMatrix(words, spellings).margins(model.weights)
        )
        keep_mask = ~base_failed & (probability >= keep_threshold)
        grade = np.where(
            keep_mask,
            np.where(probability >= HIGH_GRADE_THRESHOLD, "high", "medium"),
            "low",
        )
        counts = [
            n_words,
            word_chars,
            n_symbols,
            _count_duplicate_lines(texts),
            n_repeat_words,
        ]
        return [
            *(count.astype(np.int64) for count in counts),
            base_failed,
            keep_mask,
            probability,
            grade,
        ]

    return add_columns_in_chunks(
        docs, sanitize_text_column(text_column), score_batch, _SCHEMA
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return np.array([len(lines) - len(set(lines)) for lines in non_blank_lines])


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within their text. Hash matches are verified to rule out collisions."""
    is_repeated = np.zeros(len(words.ids), bool)
    if len(words.ids) < REPEAT_WINDOW:
        return is_repeated
    windows = sliding_window_view(words.ids, REPEAT_WINDOW)
    text_ids = words.texts[: len(windows)]
    hashes = combine_hashes(text_ids.astype(np.uint64), 0)
    for offset in range(REPEAT_WINDOW):
        hashes = combine_hashes(hashes, windows[:, offset])
    candidates = _find_duplicate_rows(hashes[:, None], np.argsort(hashes))
    candidates = candidates[
        text_ids[candidates] == words.texts[candidates + REPEAT_WINDOW - 1]
    ]
    exact_keys = np.column_stack([text_ids[candidates], windows[candidates]])
    starts = candidates[_find_duplicate_rows(exact_keys, np.lexsort(exact_keys.T))]
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _find_duplicate_rows(rows: np.ndarray, sort_order: np.ndarray) -> np.ndarray:
    """Return the indexes of all rows that have a duplicate. ``sort_order`` must make equal rows adjacent."""
    sorted_rows = rows[sort_order]
    equals_previous = np.zeros(len(rows) + 1, bool)
    equals_previous[1:-1] = (sorted_rows[1:] == sorted_rows[:-1]).all(axis=1)
    return sort_order[equals_previous[:-1] | equals_previous[1:]]


class _NgramMatrix:
    """Sparse text-by-feature matrix of hashed n-grams, factored into text-by-word and word-by-feature matrices."""

    def __init__(self, words: Words, spellings: Spellings):
        hashes = spellings.word_hashes()
        unigrams = WordFeatures(
            np.arange(len(hashes), dtype=np.int32), hash_to_feature_index(hashes)
        )
        self._words = words
        self._spelling = WordFeatures.joined(
            [unigrams, *map(spellings.ngrams, _CHARACTER_NGRAMS)]
        )
        current = hashes[words.ids]
        previous = np.where(
            np.diff(words.texts, prepend=-1) == 0, np.roll(current, 1), np.uint64(0)
        )
        # All bigrams of two identical words share one feature, so repetition is detected for unseen words too.
        self._pairs = np.where(
            previous == current,
            0,
            hash_to_feature_index(combine_hashes(combine_hashes(previous, 0), current)),
        )
        self._scale = 1 / (words.sum_per_text() + _WORD_PSEUDOCOUNT)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        per_word = np.bincount(
            self._spelling.words,
            weights[self._spelling.features],
            len(self._words.vocabulary),
        )
        return (
            self._words.sum_per_text(per_word[self._words.ids] + weights[self._pairs])
            * self._scale
            + weights[-1]
        )

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        per_token = (residuals * self._scale)[self._words.texts]
        per_word = np.bincount(self._words.ids, per_token, len(self._words.vocabulary))
        word_feature_grad = np.bincount(
            self._spelling.features, per_word[self._spelling.words], FEATURE_COUNT
        )
        return np.append(
            word_feature_grad + np.bincount(self._pairs, per_token, FEATURE_COUNT),
            residuals.sum(),
        )


def _build_ngram_matrix(texts: pa.Array) -> _NgramMatrix:
    words = Words.of(texts)
    return _NgramMatrix(words, Spellings.of(words.vocabulary))


def _fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    initial_weights = np.zeros(FEATURE_COUNT + 1)
    if labels.all() or not labels.any():
        return QualityModel(initial_weights, Calibration())
    is_holdout = (
        np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _HOLDOUT_INTERVAL == 0
    )
    train_matrix = _build_ngram_matrix(texts.filter(~is_holdout))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = log_loss(train_matrix.margins(weights), labels[~is_holdout])
        return (
            loss + _L2_PENALTY / 2 * (weights @ weights),
            train_matrix.gradient(residuals) + _L2_PENALTY * weights,
        )

    weights = minimize(objective, initial_weights, iterations=40, tolerance=1e-3)
    return QualityModel(
        weights,
        Calibration.fit(
            _build_ngram_matrix(texts.filter(is_holdout)).margins(weights),
            labels[is_holdout],
        ),
    )
