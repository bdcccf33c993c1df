"""Tests for SimHash fingerprints, the Hamming distance range join and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count

from starmart.execution import create_small_df
from starmart.llm import simhash
from starmart.llm.groups import add_component_ids
from starmart.llm.tiles import compare_within_cells
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    prose,
    with_conflicting_columns,
)
from tests.sessions import session_settings


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


def signed(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    near_duplicates = [
        f"{prose(seed % 20, 300)} {prose(seed, seed % 9)}" for seed in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        near_duplicates[0].upper(),
        prose(1, 150_000),
    ]
    fingerprints = list(map(brute_force.fingerprint, texts))
    groups = brute_force.label_connected_components(
        list(range(len(texts))), brute_force.hamming_adjacency_matrix(fingerprints)
    )
    result_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts), "key", "node", "fingerprint")
    )
    assert_same_rows(
        collect_rows(result_df), zip(range(len(texts)), signed(fingerprints), groups)
    )
    assert len(set(groups)) < len(set(fingerprints)) - 50


@pytest.mark.parametrize(
    ("max_distance", "block_rows", "edges_per_task"),
    [(4, 2048, 10**6), (4, 64, 99), (7, 256, 10**6)],
)
def test_components_match_brute_force_for_chains_and_dense_cluster(
    cluster_like, max_distance, block_rows, edges_per_task
):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(900):
        chain.append(
            flip_random_bits(rng, chain[-1], max_distance + (rng.random() < 0.1))
        )
    fingerprints = list(
        {
            *chain,
            *(flip_random_bits(rng, centre, rng.randint(1, 5)) for _ in range(500)),
        }
    )
    nodes_df = create_small_df(
        cluster_like, enumerate(signed(fingerprints)), "first_id bigint, node bigint"
    )
    edges_df = simhash.build_similarity_edges(
        nodes_df.select("node"), max_distance, block_rows
    )
    adjacency = brute_force.hamming_adjacency_matrix(fingerprints, max_distance)
    rows = in_order(
        add_component_ids(nodes_df, edges_df, edges_per_task).select(
            "first_id", "component_id"
        )
    )
    assert [row.component_id for row in rows] == brute_force.label_connected_components(
        list(range(len(fingerprints))), adjacency
    )


def test_segment_count_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    rng = random.Random(5)
    pairs = [
        (bits := rng.getrandbits(64), flip_random_bits(rng, bits, rng.randint(0, 30)))
        for _ in range(300)
    ]
    pairs_df = create_small_df(spark, map(signed, pairs), "a bigint, b bigint")
    distances_df = pairs_df.select(
        bit_count(
            simhash.segment_counts(pairs_df.a).bitwiseXOR(
                simhash.segment_counts(pairs_df.b)
            )
        )
    )
    for (a, b), (distance,) in zip(pairs, distances_df.collect(), strict=True):
        expected = sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert distance == expected <= (a ^ b).bit_count()


@pytest.mark.parametrize("n_points", [0, 10**7, 10**11])
def test_any_four_segments_are_masked_out_by_at_least_one_grid(n_points):
    grid_masks = np.array(simhash.build_grid_masks(n_points, 4)).view(np.uint64)
    diff_masks = np.array(
        [
            sum(3 << 2 * segment for segment in segments)
            for segments in combinations(range(32), 4)
        ],
        np.uint64,
    )
    assert ((diff_masks[:, None] & grid_masks) == 0).any(axis=1).all()


def test_skewed_cell_is_tiled_and_each_pair_is_compared_once(spark):
    def count_pairs(batch, offsets):
        n_left, n_diagonal, n_right = (
            np.add.reduceat(1 * (batch["side"].to_numpy() == side), offsets[:-1])
            for side in (-1, 0, 1)
        )
        return pa.record_batch(
            {
                "pairs": n_left * n_right + n_diagonal * (n_diagonal - 1) // 2,
                "members": np.diff(offsets),
            }
        )

    members_df = spark.range(9000).selectExpr(
        "id AS node", "if(id < 3000, -1, id div 3) AS cell"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        tiles_df = compare_within_cells(
            members_df,
            ["cell"],
            count_pairs,
            "pairs bigint, members bigint",
            block_rows=128,
        )
        n_pairs, max_tile_size = tiles_df.agg(F.sum("pairs"), F.max("members")).first()
    assert n_pairs == 3000 * 2999 // 2 + 2000 * 3 and max_tile_size < 400


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_deduplication_keeps_one_row_per_group(
    cluster_like, monkeypatch, max_broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", max_broadcast)
    text_a, text_b, text_c, text_d = (prose(seed, 600) for seed in range(4))
    expected = [(1, text_a), (1, text_b), (7, text_c), (None, text_d), (8, None)]
    duplicates = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_c),
        (None, text_d),
        (9, ""),
    ]
    duplicates += [(doc_id, text_b) for doc_id in range(2, 99)]
    docs_df = with_conflicting_columns(
        create_small_df(
            cluster_like, duplicates + expected, "doc_id bigint, text string"
        ),
        "row_key",
        "wins",
        "count",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [
        (1, prose(1), source, {"tag": source}) for source in ("a", "b", None, "c", "c")
    ]
    schema = "doc_id bigint, text string, source string, tags map<string, string>"
    input_dfs = (
        create_small_df(spark, ordered_rows, schema).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward, backward = (
        simhash.drop_near_duplicates(
            with_conflicting_columns(docs_df, "rank")
        ).collect()
        for docs_df in input_dfs
    )
    assert len(forward) == 1 and forward == backward and forward[0]["rank"] == "mine"


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
