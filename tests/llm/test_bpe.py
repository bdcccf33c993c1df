"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex
import tokenizers

from starmart.execution import create_small_df
from starmart.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )


def test_encoding_matches_reference_and_round_trips(spark, tokenizer, library):
    rng = random.Random(1)
    fragments = [
        *" \n\t\xa0　\x1c\x85'.-=0²é😀漢a",
        "  ",
        "'s",
        "'LL",
        "the",
        "aaa",
        "ing",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)),
    ]
    texts += [
        prose(1, 200_000),
        "a" * 300_001,
        " " * 100_000,
        "".join(rng.choices(string.ascii_lowercase, k=200_000)),
    ]
    docs = documents(spark, texts)
    rows = in_order(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [row.token_ids for row in rows] == [encoding.ids for encoding in expected]
    assert all(
        row.decoded == (row.text or "") and row.n_tokens == len(row.token_ids)
        for row in rows
    )
    assert [
        row.n_tokens for row in in_order(bpe.count_tokens(docs, tokenizer))
    ] == list(map(len, expected))


def test_pretokenization_matches_reference_for_all_assigned_code_points(
    tokenizer, library
):
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    texts = [
        "'s ".join(characters[start : start + 100]) + "'s"
        for start in range(0, len(characters), 100)
    ]
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_packed_encoding_matches_unpacked(spark, tokenizer):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    packed_df = bpe.encode(docs, tokenizer, packed=True, with_decoded=True)
    unpacked_ids = [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in in_order(packed_df)
    ]
    assert unpacked_ids == [
        row.token_ids for row in in_order(bpe.encode(docs, tokenizer))
    ]
    assert in_order(bpe.decode(packed_df, tokenizer)) == in_order(packed_df)


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(2)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(52_000)]) for _ in range(n % 9)]
        for n in range(2000)
    ]
    df = create_small_df(
        spark,
        enumerate([*id_sequences, None, [None, -1, 64]]),
        "n int, token_ids array<bigint>",
    )
    expected = [*library.decode_batch(id_sequences, skip_special_tokens=False), "", "a"]
    assert [row.decoded for row in in_order(bpe.decode(df, tokenizer))] == expected


def test_handles_empty_input_and_invalid_utf8(spark, tokenizer):
    assert bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).isEmpty()
    # Deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        bpe.encode(malformed_df, tokenizer, with_decoded=True).first().decoded == "a�b"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
