"""Tokenize batches of texts into flat arrays and compute hashed character-level features.

Features are computed once per distinct word in a chunk, so each occurrence of a word costs only a lookup.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import lengths_to_offsets

FEATURE_BITS = 18
FEATURE_COUNT = 1 << FEATURE_BITS

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX, _SUFFIX = 1, 2


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix another value into each 64-bit hash."""
    mixed = (hashes ^ np.asarray(values, np.uint64)) * _GOLDEN_RATIO_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a feature index in ``[0, FEATURE_COUNT)``."""
    return (hashes * _GOLDEN_RATIO_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).astype(
        np.int32
    )


class Words(NamedTuple):
    """A tokenized batch of texts: the ``vocabulary`` index and source text index of each word, in order."""

    vocabulary: pa.Array
    ids: np.ndarray
    texts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D)."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def sum_per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word ``values`` for each text, or count its words if ``values`` is omitted."""
        return np.bincount(self.texts, values, self.n_texts)


class WordFeatures(NamedTuple):
    """(vocabulary index, feature index) pairs stored as parallel arrays."""

    words: np.ndarray
    features: np.ndarray

    @classmethod
    def joined(cls, feature_sets: Iterable["WordFeatures"]) -> "WordFeatures":
        """Concatenate several feature sets."""
        return cls(*map(np.concatenate, zip(*feature_sets)))


class Spellings:
    """The code points of all words in a vocabulary, concatenated into a flat array."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.codes, self.lengths = codes, lengths
        self._offsets = lengths_to_offsets(lengths)
        self._words = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self._to_word_end = np.repeat(self._offsets[1:], lengths) - np.arange(
            len(codes)
        )
        self._hashes = [combine_hashes(np.zeros(len(codes), np.uint64), codes)]

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spellings":
        """Convert a vocabulary to code points without normalizing it."""
        codes = np.frombuffer(
            "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        return cls(codes, pc.utf8_length(vocabulary).to_numpy())

    def letters_only(self) -> "Spellings":
        """Return a copy with non-alphabetic characters removed. Some words may become empty."""
        is_letter = np.char.isalpha(self.codes.view("<U1"))
        return Spellings(
            self.codes[is_letter],
            np.bincount(self._words[is_letter], minlength=len(self.lengths)),
        )

    def count_of(self, characters: str) -> np.ndarray:
        """Count the occurrences of any of ``characters`` in each word."""
        is_match = np.isin(self.codes, [ord(character) for character in characters])
        return np.bincount(self._words[is_match], minlength=len(self.lengths))

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            combine_hashes(self._hashes[0], self._to_word_end), out=prefix_sums[1:]
        )
        return np.diff(prefix_sums[self._offsets])

    def ngrams(self, n: int) -> WordFeatures:
        """Return the hashed character n-gram features of each word."""
        starts = np.flatnonzero(self._to_word_end >= n)
        return WordFeatures(
            self._words[starts], hash_to_feature_index(self._run_hashes(n)[starts])
        )

    def affixes(self, n: int) -> WordFeatures:
        """Return hashed prefix and suffix features of length ``n``, skipping shorter words."""
        word_ids = np.flatnonzero(self.lengths >= n).astype(np.int32)
        prefixes = combine_hashes(self._run_hashes(n)[self._offsets[word_ids]], _PREFIX)
        suffixes = combine_hashes(
            self._run_hashes(n)[self._offsets[word_ids + 1] - n], _SUFFIX
        )
        return WordFeatures(
            np.tile(word_ids, 2),
            hash_to_feature_index(np.concatenate([prefixes, suffixes])),
        )

    def _run_hashes(self, n: int) -> np.ndarray:
        """Return the hash of the ``n`` code points starting at each position."""
        while len(self._hashes) < n:
            self._hashes.append(
                combine_hashes(self._hashes[-1][:-1], self.codes[len(self._hashes) :])
            )
        return self._hashes[n - 1]
