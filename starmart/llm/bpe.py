"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

The distinct words in a chunk of texts are stored as symbols in one flat array. Each iteration finds the lowest-ranked
pair in every word and merges all its occurrences in that word. Ranks are looked up by binary search over the sorted
keys of all mergeable pairs. Finished words are removed from the array, so a few long words do not slow down the rest.
No merge can span two bytes that are never adjacent in a token, so words are first split at those boundaries, which
keeps encoding fast even for very long words.
"""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from starmart.llm.batches import (
    add_columns_in_chunks,
    lengths_to_offsets,
    take_segments,
)
from starmart.llm.tables import named, sanitize_text_column

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# The pre-tokenization pattern that byte-level vocabularies use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. Unlike ``regex``, ``tokenizers`` treats them as non-alphanumeric.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_AFTER_UNICODE_16_CLASS = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
    + "]"
)
# The word pattern pinned to Unicode 16. It is slower, so it is only used for texts that contain a newer character.
_PINNED_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}",
    lambda match: f"[{match[0]}--{_AFTER_UNICODE_16_CLASS}]",
    WORD_PATTERN,
)
# Vocabulary files map these bytes to the same code points, and all other bytes to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 4 << 20


class Tokenizer:
    """A byte-level BPE tokenizer built from a vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, description: dict):
        _validate_byte_level_bpe(description)
        vocab = description["model"]["vocab"]
        added_tokens = description["added_tokens"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        self._id_of_byte = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content.encode()
            for content, token_id in self._special_ids.items()
        }
        self.size = max(id_to_bytes) + 1
        # An extra empty entry represents all out-of-vocabulary ids.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._byte_offsets = lengths_to_offsets(
            np.array([len(token) for token in token_bytes])
        )
        within_token = np.setdiff1d(np.arange(len(self._bytes)), self._byte_offsets)
        self._can_adjoin = np.zeros((256, 256), bool)
        self._can_adjoin[self._bytes[within_token - 1], self._bytes[within_token]] = (
            True
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        keys = np.array(
            [vocab[left] * self.size + vocab[right] for left, right in merges]
            + [self.size**2],
            np.int64,
        )
        self._pair_ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

        Executors do not need a copy of the file.
        """
        return cls(
            json.loads(
                Path(
                    path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
                ).read_bytes()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text's ids."""
        words, word_offsets = self._split(texts)
        ids, offsets = take_segments(
            *self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        return ids, offsets[word_offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, word_offsets = self._split(texts)
        _, offsets = self._encode_words(words.dictionary)
        return np.diff(
            lengths_to_offsets(np.diff(offsets)[words.indices.to_numpy()])[word_offsets]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        content, byte_offsets = take_segments(
            self._bytes, self._byte_offsets, lookup_ids
        )
        return [
            str(content[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets[offsets])
        ]

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning all words and special tokens in order and each text's start offset."""
        default_re = regex.compile(WORD_PATTERN)
        pinned_re = regex.compile(_PINNED_PATTERN)
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        split_on_specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split
        word_arrays = []
        for text, has_newer_chars in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _AFTER_UNICODE_16_CLASS).to_pylist(),
        ):
            words = []
            find_words = (pinned_re if has_newer_chars else default_re).findall
            for i, part in enumerate(split_on_specials(text)):
                words += [part] if i % 2 else find_words(part, concurrent=False)
            word_arrays.append(pa.array(words, pa.string()))
        return pa.concat_arrays(word_arrays).dictionary_encode(), lengths_to_offsets(
            np.array([len(array) for array in word_arrays])
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, returning their concatenated token ids and offsets."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        symbols = self._id_of_byte[word_bytes]
        is_start = ~self._can_adjoin[np.roll(word_bytes, 1), word_bytes]
        is_start[offsets[:-1]] = True
        keep_mask = np.ones(len(symbols), bool)
        for content, token_id in self._special_ids.items():
            if (word_idx := words.index(content).as_py()) >= 0:
                symbols[offsets[word_idx]] = token_id
                keep_mask[offsets[word_idx] + 1 : offsets[word_idx + 1]] = False
        segments_before = lengths_to_offsets(is_start).astype(np.int32)
        symbols, segment_ids = self._merge(
            symbols[keep_mask], segments_before[1:][keep_mask] - 1
        )
        return (
            symbols[np.argsort(segment_ids, kind="stable")],
            lengths_to_offsets(np.bincount(segment_ids))[segments_before[offsets]],
        )

    def _merge(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no word segment has a mergeable pair. Segments are returned in completion order."""
        finished = [(symbols[:0], segment_ids[:0])]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, segment_ids)
        while len(symbols):
            starts = np.flatnonzero(
                np.append(True, segment_ids[1:] != segment_ids[:-1])
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], segment_ids[~is_active]))
            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_idx] = self._merged_ids[ranks[left_idx]]
            ranks[left_idx], is_active[left_idx + 1] = -1, False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            segment_ids = segment_ids[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[changed_idx] = self._ranks_at(changed_idx, symbols, segment_ids)
        symbols, segment_ids = zip(*finished)
        return np.concatenate(symbols), np.concatenate(segment_ids)

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the pair starting at each index, or ``_NO_MERGE`` if it spans segments or cannot merge."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pairs = pa.array(
            symbols[left_idx].astype(np.int64) * self.size + symbols[right_idx]
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self._pair_keys, keys)
        ranks = np.where(
            self._pair_keys[key_idx] == keys, self._pair_ranks[key_idx], _NO_MERGE
        )
        return np.where(
            (left_idx < right_idx) & (segment_ids[left_idx] == segment_ids[right_idx]),
            ranks[pairs.indices],
            _NO_MERGE,
        )


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting with the first."""
    overlaps = np.diff(left_idx, prepend=-2) == 1
    return (
        left_idx[
            (left_idx - np.maximum.accumulate(np.where(overlaps, 0, left_idx))) & 1 == 0
        ]
        if overlaps.any()
        else left_idx
    )


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = [
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in description["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only byte-level BPE without normalization, prefixes, suffixes or dropout is supported"
        )


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids`` and ``n_tokens``, overwriting columns with those names.

    The ids are an array or, if ``packed``, a binary value of little-endian 32-bit integers, the layout that training
    data loaders memory-map. ``with_decoded`` adds the round-tripped text as ``decoded`` for auditing. Special tokens
    are never inserted, but any that appear literally in the text are mapped to their ids. Null or empty text has no
    ids, duplicate rows get identical ids, and empty input produces an empty result.
    """

    def encode_chunk(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        if packed:
            column = [
                ids[start:end].astype(_TOKEN_ID_DTYPE).tobytes()
                for start, end in pairwise(offsets)
            ]
        else:
            column = pa.ListArray.from_arrays(offsets, ids)
        return [
            column,
            np.diff(offsets),
            *([tokenizer.decode(ids, offsets)] if with_decoded else []),
        ]

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        + ", decoded string" * with_decoded
    )
    return add_columns_in_chunks(
        df, sanitize_text_column(text_column), encode_chunk, schema, _CHUNK_BYTES
    )


def count_tokens(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add only the ``n_tokens`` column of :func:`encode`."""
    return add_columns_in_chunks(
        df,
        sanitize_text_column(text_column),
        lambda texts: [tokenizer.count(texts)],
        "n_tokens bigint",
        _CHUNK_BYTES,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, either an array or packed binary, into a ``decoded`` text column.

    A null value decodes to an empty string. Null and unknown ids are skipped, and incomplete characters become U+FFFD.
    """

    def decode_chunk(values: pa.Array) -> list[list[str]]:
        if pa.types.is_list(values.type):
            ids = values.flatten().fill_null(-1).to_numpy()
            lengths = pc.list_value_length(values)
        else:
            ids = np.frombuffer(
                b"".join(values.drop_null().to_pylist()), _TOKEN_ID_DTYPE
            )
            lengths = pc.divide(pc.binary_length(values), _TOKEN_ID_DTYPE.itemsize)
        return [
            tokenizer.decode(ids, lengths_to_offsets(lengths.fill_null(0).to_numpy()))
        ]

    return add_columns_in_chunks(df, named(ids_column), decode_chunk, "decoded string")
