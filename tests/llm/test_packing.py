"""Tests for best-fit sequence packing with per-source and per-cluster limits."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from starmart.execution import create_small_df
from starmart.llm.bpe import Tokenizer, decode
from starmart.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    pack_sequences,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import documents, in_order, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, cluster bigint, n_tokens int"


def assert_valid_bins(pieces, capacity, max_per_source):
    """Assert bins are contiguous from offset 0 and within capacity, source and cluster limits. Return the bin count."""
    bins = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.bin_id is not None),
        key=lambda piece: piece.bin_offset,
    ):
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        *offsets, total_tokens = accumulate(
            (piece.piece_tokens for piece in bin_pieces), initial=0
        )
        assert [
            piece.bin_offset for piece in bin_pieces
        ] == offsets and total_tokens <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            assert (
                max(
                    Counter(
                        piece[column]
                        for piece in bin_pieces
                        if piece[column] is not None
                    ).values(),
                    default=0,
                )
                <= limit
            )
    return len(bins)


@pytest.mark.parametrize("max_per_source", [1, 2, None])
def test_best_fit_matches_brute_force(max_per_source):
    rng = random.Random(1)
    pieces = [
        (
            rng.randint(1, 60),
            rng.choice([0, 0, 1, 2, None]),
            rng.choice([*range(9), None]),
        )
        for _ in range(600)
    ]
    bins, expected = [], []
    for size, source, cluster in pieces:
        candidate_bins = [
            (-sum(other[0] for other in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if sum(other[0] for other in bin_pieces) + size <= 100
            and (cluster is None or all(other[2] != cluster for other in bin_pieces))
            and (
                None in (source, max_per_source)
                or sum(other[1] == source for other in bin_pieces) < max_per_source
            )
        ]
        expected.append(min(candidate_bins)[1])
        bins += [[]] * (expected[-1] == len(bins))
        bins[expected[-1]].append((size, source, cluster))
    assert pack_best_fit(*zip(*pieces), 100, max_per_source)[0] == expected


def test_packing_is_complete_dense_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else f"s{n % 11}",
            n // 2,
            int(rng.expovariate(1 / 60)) + 1,
        )
        for n in range(6000)
    ]
    docs_df = create_small_df(spark, rows, SCHEMA)
    pieces, repartitioned_pieces = (
        pack_sequences(docs_df.repartition(n), 128, pieces_per_shard=1000).collect()
        for n in (1, 5)
    )
    assert_same_rows(pieces, repartitioned_pieces)
    expected_splits = [
        (doc_id, start, min(size - start, 128))
        for doc_id, *_, size in rows
        for start in range(0, size, 128)
    ]
    assert_same_rows(
        [(piece.doc_id, piece.token_start, piece.piece_tokens) for piece in pieces],
        expected_splits,
    )
    assert assert_valid_bins(pieces, 128, 2) < 1.01 * sum(row[-1] for row in rows) / 128


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    docs_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(NULL) AS source", "9 AS n_tokens"
    )
    pieces = pack_sequences(
        docs_df.selectExpr("*", "doc_id AS cluster"), 32, pieces_per_shard=2000
    ).collect()
    assert len(pieces) == 30_000 and assert_valid_bins(pieces, 32, 2) >= 10_000
    assert max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < 4000


def test_handles_invalid_lengths_null_keys_and_conflicting_columns(spark):
    rows = [
        (1, "a", 1, None),
        (2, "a", 1, 0),
        (3, "a", 1, -4),
        (None, None, None, 5),
        (None, None, None, 5),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA),
        "shard",
        "piece",
        "bin_id",
        "id",
        "length",
        "copies",
    )
    packed_df = pack_sequences(docs_df, 10).select(
        "doc_id", "piece_tokens", "bin_id", "bin_offset"
    )
    assert_same_rows(
        collect_rows(packed_df),
        [*((n, 0, None, None) for n in (1, 2, 3)), (None, 5, 0, 0), (None, 5, 0, 5)],
    )
    assert pack_sequences(docs_df.filter("false")).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        pack_sequences(docs_df, capacity=0)


def test_adds_eos_token_and_packs_duplicates_into_separate_bins(spark):
    docs_df = documents(spark, ["hello world", "hello world", None]).selectExpr(
        "*", "string(NULL) AS source"
    )
    first, duplicate, empty = in_order(pack_documents(docs_df, Tokenizer.load()))
    assert (first.n_tokens, empty.n_tokens) == (
        3,
        1,
    ) and duplicate.bin_id != first.bin_id == empty.bin_id


def test_filled_sequences_decode_to_original_pieces(spark):
    docs_df = documents(spark, ["a b c d e f", "x", "x", None]).selectExpr(
        "*", "string(doc_id) AS source"
    )
    tokenizer = Tokenizer.load()
    sequences_df = fill_sequences(
        pack_documents(docs_df, tokenizer, capacity=5), docs_df, tokenizer, end_id=0
    )
    decoded_df = decode(sequences_df, tokenizer).select("decoded", "boundaries")
    assert_same_rows(
        collect_rows(decoded_df),
        [("a b c d e", [0]), (" f!x!!", [0, 2, 4]), ("x!", [0])],
    )
