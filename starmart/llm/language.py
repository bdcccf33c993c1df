"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and the word's entry in a lexicon of common words.
Training needs only document-level labels: runs of words are shuffled into synthetic code-switched sequences,
from which the feature weights and the transitions between languages are learned jointly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import (
    DEFAULT_CHUNK_BYTES,
    add_columns_in_chunks,
    lengths_to_offsets,
)
from starmart.llm.chains import LinearChainPosterior
from starmart.llm.fitting import minimize
from starmart.llm.sampling import collect_texts
from starmart.llm.tables import named, sanitize_text_column
from starmart.llm.words import (
    FEATURE_COUNT,
    Spellings,
    WordFeatures,
    Words,
    hash_to_feature_index,
    combine_hashes,
)

UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
# Minimum word count for the lexicon. Entries are bucketed by the share of occurrences in their dominant language.
_LEXICON_MIN_COUNT = 3
_LEXICON_EXCLUSIVITY_THRESHOLDS = (0.6, 0.9)
_MEAN_WORDS_PER_RUN = 16
_RUNS_PER_SEQUENCE = 8
_L2_PENALTY = 5.0
_SEED = 5
# Memory per word grows with the number of languages, so chunks shrink as languages are added.
_CHUNK_BYTES_BUDGET = 8 << 20

_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, first_word: int, last_word: int>>"


class Lexicon(NamedTuple):
    """Sorted hashes of common words, each with a feature encoding its dominant language and exclusivity."""

    hashes: np.ndarray
    features: np.ndarray

    def look_up(self, hashes: np.ndarray) -> WordFeatures:
        """Return the feature of each word found in the lexicon."""
        positions = np.searchsorted(self.hashes, hashes)
        word_ids = np.flatnonzero(positions < len(self.hashes))
        word_ids = word_ids[self.hashes[positions[word_ids]] == hashes[word_ids]]
        return WordFeatures(word_ids, self.features[positions[word_ids]])


class LanguageModel(NamedTuple):
    """A fitted model: known languages and letters, per-language feature weights, and transition log potentials."""

    languages: list[str]
    letters: str
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 600,
    max_bytes: int = 3 << 19,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the documents with a non-null language, using only their text and label.

    Samples at most ``max_rows`` documents and ``max_bytes`` of text in total, balanced across languages.
    Increase both for more than a handful of languages. With no labelled documents, the model has no languages.
    """
    labelled = docs.select(
        sanitize_text_column(text_column).alias("text"),
        named(language_column).cast("string").alias("lang"),
    )
    sample = collect_texts(
        labelled.filter("lang IS NOT NULL"), max_rows, max_bytes, balanced_by="lang"
    )
    words, spellings, _ = _extract_words_with_letters(sample["text"].combine_chunks())
    used_texts, text_indices = np.unique(words.texts, return_inverse=True)
    languages, text_labels = np.unique(
        sample["lang"].to_numpy()[used_texts], return_inverse=True
    )
    if not len(languages):
        empty = np.zeros(0)
        return LanguageModel([], "", Lexicon(empty, empty), empty, empty)
    labels = text_labels[text_indices]
    lexicon = _build_lexicon(spellings.word_hashes()[words.ids], labels, len(languages))
    order, is_start = _simulate_code_switching(words.texts)
    crf_params = _fit_crf(
        _extract_features(spellings, lexicon),
        words.ids[order],
        labels[order],
        is_start,
        len(languages),
    )
    return LanguageModel(
        languages.tolist(),
        "".join(map(chr, np.unique(spellings.codes))),
        lexicon,
        *crf_params
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Predict each document's language from its full text alone, overwriting any existing output columns.

    - ``lang_pred`` is the language with the largest expected share of word votes, and ``score`` is that share.
      A word that occurs n times gets 1 + ln n votes, so repeated phrases cannot dominate. Ties are broken
      alphabetically. Words without letters are ignored. Words in a script not seen in training count towards
      no language, so they lower the score.
    - ``segments`` lists the spans of consecutive words with the same most probable language. ``first_word`` and
      ``last_word`` are zero-based word positions in the text.

    A text that is null or has no letters gets ``und`` with score 0 and no segments, as does every text if the model
    has no languages. Duplicate rows get identical results, and empty input produces empty output.
    """
    chunk_bytes = min(
        DEFAULT_CHUNK_BYTES, _CHUNK_BYTES_BUDGET // max(len(model.languages), 1)
    )
    return add_columns_in_chunks(
        docs,
        sanitize_text_column(text_column),
        lambda texts: _identify_batch(texts, model),
        _SCHEMA,
        chunk_bytes,
    )


def _identify_batch(texts: pa.Array, model: LanguageModel) -> list:
    words, spellings, positions = _extract_words_with_letters(texts)
    if not model.languages or not len(words.ids):
        return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
    emissions = _compute_emissions(
        model.weights, _extract_features(spellings, model.lexicon), words.ids
    )
    is_start = np.diff(words.texts, prepend=-1) != 0
    marginals = LinearChainPosterior(emissions, model.transitions, is_start).marginals
    votes = _compute_vote_weights(words)
    total_votes = words.sum_per_text(votes)
    known_script_votes = votes * (spellings.count_of(model.letters)[words.ids] > 0)
    # Round off floating-point noise, which depends on a text's position in the chunk.
    shares = np.round(
        np.stack([words.sum_per_text(row * known_script_votes) for row in marginals])
        / np.maximum(total_votes, 1),
        9,
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    predictions = languages.take(
        np.where(total_votes > 0, shares.argmax(axis=0), len(model.languages))
    )

    labels = marginals.argmax(axis=0)
    segment_starts = np.flatnonzero(is_start | (np.diff(labels, prepend=-1) != 0))
    segment_ends = np.append(segment_starts[1:], len(labels)) - 1
    segment_fields = [
        languages.take(labels[segment_starts]),
        positions[segment_starts],
        positions[segment_ends],
    ]
    segments = pa.ListArray.from_arrays(
        np.searchsorted(words.texts[segment_starts], np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(segment_fields, ["lang", "first_word", "last_word"]),
    )
    return [predictions, shares.max(axis=0), segments]


def _compute_vote_weights(words: Words) -> np.ndarray:
    """Return each occurrence's vote weight: (1 + ln n) / n for a word that occurs n times in its text."""
    text_word_keys = pa.array(
        words.texts.astype(np.int64) * len(words.vocabulary) + words.ids
    )
    key_indices = text_word_keys.dictionary_encode().indices.to_numpy()
    counts = np.bincount(key_indices)
    return ((1 + np.log(counts)) / counts)[key_indices]


def _extract_words_with_letters(texts: pa.Array) -> tuple[Words, Spellings, np.ndarray]:
    """Return the words that contain a letter, their lowercased letters, and their original positions in the text."""
    words = Words.of(texts)
    spellings = Spellings.of(pc.utf8_lower(words.vocabulary)).letters_only()
    indices = np.flatnonzero(spellings.lengths[words.ids])
    positions = indices - lengths_to_offsets(words.sum_per_text())[words.texts[indices]]
    return (
        words._replace(ids=words.ids[indices], texts=words.texts[indices]),
        spellings,
        positions.astype(np.int32),
    )


def _extract_features(spellings: Spellings, lexicon: Lexicon) -> WordFeatures:
    char_features = [
        *map(spellings.ngrams, _NGRAM_LENGTHS),
        *map(spellings.affixes, _AFFIX_LENGTHS),
    ]
    return WordFeatures.joined(
        [lexicon.look_up(spellings.word_hashes()), *char_features]
    )


def _compute_emissions(
    weights: np.ndarray, word_features: WordFeatures, word_ids: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(word_features.words, row[word_features.features])[word_ids]
            for row in weights
        ]
    )


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray, n_languages: int) -> Lexicon:
    unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
    counts = np.bincount(
        word_ids * n_languages + labels, minlength=len(unique_hashes) * n_languages
    ).reshape(-1, n_languages)
    is_common = counts.sum(axis=1) >= _LEXICON_MIN_COUNT
    frequencies = counts[is_common] / counts.sum(axis=0)
    buckets = np.digitize(
        frequencies.max(axis=1) / frequencies.sum(axis=1),
        _LEXICON_EXCLUSIVITY_THRESHOLDS,
    )
    feature_hashes = combine_hashes(
        combine_hashes(~frequencies.argmax(axis=1).astype(np.uint64), 0), buckets
    )
    return Lexicon(
        unique_hashes[is_common], hash_to_feature_index(feature_hashes).astype(int)
    )


def _simulate_code_switching(text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that shuffles runs of words across all texts, and a mask of sequence starts."""
    rng = np.random.default_rng(_SEED)
    run_ids = np.cumsum(
        (np.diff(text_ids, prepend=-1) != 0)
        | (rng.random(len(text_ids)) < 1 / _MEAN_WORDS_PER_RUN)
    )
    run_positions = rng.permutation(run_ids[-1])[run_ids - 1]
    order = np.argsort(run_positions, kind="stable")
    return order, np.diff(run_positions[order] // _RUNS_PER_SEQUENCE, prepend=-1) != 0


def _fit_crf(
    word_features: WordFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    is_start: np.ndarray,
    n_labels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transitions by maximizing the L2-regularized conditional likelihood of the labels."""
    active_features, feature_indices = np.unique(
        word_features.features, return_inverse=True
    )
    word_features = WordFeatures(word_features.words, feature_indices)
    one_hot = labels == np.arange(n_labels)[:, None]
    transition_counts = one_hot[:, :-1] @ (one_hot * 1.0 * ~is_start)[:, 1:].T

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.hsplit(parameters, [len(active_features)])
        emissions = _compute_emissions(weights, word_features, word_ids)
        posterior = LinearChainPosterior(emissions, transitions, is_start)
        loss = (
            posterior.log_partition()
            - np.vdot(emissions, one_hot)
            - np.vdot(transitions, transition_counts)
        )
        weight_gradient = [
            np.bincount(
                feature_indices, np.bincount(word_ids, row)[word_features.words]
            )
            for row in posterior.marginals - one_hot
        ]
        gradient = np.hstack(
            [weight_gradient, posterior.expected_transitions() - transition_counts]
        )
        return (
            loss + _L2_PENALTY / 2 * np.vdot(parameters, parameters),
            gradient + _L2_PENALTY * parameters,
        )

    transition_log_probs = np.log(
        (transition_counts + 1) / (transition_counts + 1).sum(axis=1, keepdims=True)
    )
    initial_params = np.hstack(
        [
            np.zeros((n_labels, len(active_features))),
            transition_log_probs - transition_log_probs.mean(),
        ]
    )
    weights = np.zeros((n_labels, FEATURE_COUNT))
    weights[:, active_features], transitions = np.hsplit(
        minimize(objective, initial_params, iterations=30, tolerance=1e-3),
        [len(active_features)],
    )
    return weights, transitions
