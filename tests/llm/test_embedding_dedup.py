"""Tests for near-duplicate vector detection, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.execution import create_small_df
from starmart.llm.embedding_dedup import find_near_duplicate_vectors
from starmart.llm.vector_cells import MAX_VALUES_PER_BLOCK, CellIndex
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import label_connected_components, cosine_adjacency_matrix
from tests.llm.corpus import in_order, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def table(spark, vectors, labels):
    return create_small_df(
        spark, zip(range(len(vectors)), vectors, labels, strict=True), SCHEMA
    )


def assert_equals_brute_force(result_df, vectors, labels):
    adjacency = cosine_adjacency_matrix(vectors, labels)
    component_ids = label_connected_components(list(range(len(vectors))), adjacency)
    assert_same_rows(
        collect_rows(result_df),
        [
            (n, adjacency[n].sum(), component_id, n == component_id)
            for n, component_id in enumerate(component_ids)
        ],
    )


@pytest.mark.parametrize("block_rows", [48, 1024])
def test_links_and_components_match_brute_force_with_skewed_cluster(
    cluster_like, block_rows
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(300, 32))[
        [0] * 400 + rng.integers(0, 300, 800).tolist()
    ]
    vectors = (
        centroids + rng.normal(size=centroids.shape) * rng.choice([0, 0.05], (1200, 1))
    ).tolist()
    labels = rng.integers(0, 2, 1200).tolist()
    result_df = find_near_duplicate_vectors(
        table(cluster_like, vectors, labels), block_rows=block_rows
    )
    assert_equals_brute_force(result_df, vectors, labels)


def test_finds_all_links_in_and_around_dense_cores(cluster_like):
    rng = np.random.default_rng(3)
    centroids = np.eye(8)[0] + np.outer(
        rng.choice([0, 0, 0.4, 1.2], 1500), np.eye(8)[1]
    )
    vectors = (
        centroids
        + rng.normal(size=centroids.shape)
        * rng.choice([0.02, 0.02, 0.1, 0.2], (1500, 1))
    ).tolist()
    labels = rng.integers(0, 2, 1500).tolist()
    result_df = find_near_duplicate_vectors(
        table(cluster_like, vectors, labels), probes=12, block_rows=128
    )
    assert_equals_brute_force(result_df, vectors, labels)


@pytest.mark.parametrize("block_rows", [None, 1000])
def test_counts_each_pair_once_when_tiles_span_multiple_matmuls(spark, block_rows):
    vectors = np.random.default_rng(4).normal(size=(1800, 6)).tolist()
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, [0] * 1800), max_sample_values=24, block_rows=block_rows
    )
    assert_equals_brute_force(result_df, vectors, [0] * 1800)


@pytest.mark.parametrize(
    ("n_rows", "length", "most_blocks"),
    [(10**4, 64, 1), (10**7, 64, 1), (10**9, 64, 4)],
)
def test_block_size_scales_with_cell_size_up_to_limit(n_rows, length, most_blocks):
    n_cells = math.isqrt(n_rows)
    block_rows = CellIndex(
        np.empty((n_cells, length)), np.empty((0, length)), 0.4, n_rows
    ).block_rows(4, 1024)
    assert (
        4 * n_rows // n_cells <= most_blocks * block_rows
        and block_rows * length <= MAX_VALUES_PER_BLOCK
    )


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(spark):
    """A third of the rows are near-duplicates; comparing all pairs would take five billion cosine computations per cell."""
    element_expr = "hash(id, n) / 2e9 * if(id % 3 = 0, 0.1, 1) + if(id % 3 = 0, 1, 0)"
    df = spark.range(300_000).selectExpr(
        "id AS vec_id", f"transform(sequence(1, 48), n -> {element_expr}) AS embedding"
    )
    counts_df = (
        find_near_duplicate_vectors(df, label_column=None)
        .groupBy("n_links", "kept")
        .count()
    )
    assert_same_rows(
        collect_rows(counts_df),
        [(0, True, 200_000), (99_999, True, 1), (99_999, False, 99_999)],
    )


def test_high_recall_just_above_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(2)
    unit_vectors, orthogonal_vectors = np.linalg.qr(rng.normal(size=(6000, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    cosines = np.where(np.arange(6000) < 4000, 0.930001, 0.929999)[:, None]
    vectors = np.vstack(
        [
            unit_vectors,
            3 * (cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal_vectors),
        ]
    )
    link_counts = [
        row.n_links
        for row in in_order(
            find_near_duplicate_vectors(table(spark, vectors.tolist(), [0] * 12_000))
        )
    ]
    assert (
        np.mean(link_counts[:4000]) > 0.97
        and max(link_counts) == 1
        and not any(link_counts[4000:6000])
    )


def test_finds_all_links_in_large_diffuse_cluster(spark):
    """Similarities within the cluster are around 0.945, so most pairs link but almost no vector is in a dense core."""
    vectors = np.random.default_rng(5).normal(size=(51_000, 64))
    vectors[:17_000] = 1 + 0.24 * vectors[:17_000]
    unit_vectors = vectors[:17_000] / np.linalg.norm(
        vectors[:17_000], axis=1, keepdims=True
    )
    expected = np.concatenate(
        [
            (block @ unit_vectors.T >= 0.93).sum(axis=1) - 1
            for block in np.split(unit_vectors, 34)
        ]
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(51_000), "embedding": list(vectors)})
    )
    link_counts = (
        find_near_duplicate_vectors(df, label_column=None)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert link_counts.sum() == expected.sum() and np.array_equal(
        link_counts[:17_000], expected
    )


@pytest.mark.parametrize(("length", "min_cosine"), [(4, 0.93), (12, 0.99), (256, 0.93)])
def test_finds_isolated_pairs_at_threshold_across_cell_boundaries(
    spark, length, min_cosine
):
    unit_vectors, orthogonal_vectors = np.linalg.qr(
        np.random.default_rng(6).normal(size=(3000, length, 2))
    )[0].transpose(2, 0, 1)
    cosine = min_cosine + 1e-9
    vectors = np.vstack(
        [
            unit_vectors,
            cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal_vectors,
        ]
    ).tolist()
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(6000), "embedding": vectors})
    )
    link_counts = [
        row.n_links
        for row in in_order(
            find_near_duplicate_vectors(df, min_cosine, label_column=None)
        )
    ]
    assert np.array_equal(
        link_counts,
        cosine_adjacency_matrix(vectors, [0] * 6000, min_cosine).sum(axis=1),
    )


@pytest.mark.parametrize(("n_short", "probes"), [(900, 4), (9000, None)])
def test_similarity_uses_dimensions_beyond_most_common_length(spark, n_short, probes):
    rng = np.random.default_rng(7)
    long_vectors = np.hstack(
        [0.1 * rng.normal(size=(600, 4)), np.tile(rng.normal(size=(300, 36)), (2, 1))]
    )
    short_vectors = rng.normal(size=(n_short, 4))
    rare_length_vectors = long_vectors[[0, 1, 300, 301], :30]
    vectors = [
        *long_vectors.tolist(),
        *rare_length_vectors.tolist(),
        *short_vectors.tolist(),
    ]
    df = create_small_df(
        spark,
        [(n, vectors[n], 0) for n in rng.permutation(len(vectors)).tolist()],
        SCHEMA,
    )
    result_df = find_near_duplicate_vectors(df, probes=probes)
    assert_equals_brute_force(
        result_df.filter("vec_id < 604"), vectors[:604], [0] * 604
    )
    if probes is None:
        assert_equals_brute_force(result_df, vectors, [0] * len(vectors))


def test_transitive_links_form_one_component(spark):
    vectors = [
        [math.cos(step * 0.3), math.sin(step * 0.3)] for step in (3, 0, 2, 1, 4, 10)
    ]
    assert_equals_brute_force(
        find_near_duplicate_vectors(table(spark, vectors, [0] * 6)), vectors, [0] * 6
    )


def test_invalid_vectors_never_link_even_to_exact_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        *[[1.0, 2.0]] * 5,
        [0.0, 0.0, 5.0],
        [0.0, 0.1, 5.0],
        [2.0],
        [-2.0],
    ]
    labels = [0] * 14 + [None, None, 0, 0, 1] + [0] * 4
    df = with_conflicting_columns(
        table(spark, vectors, labels), "id", "vector", "cells", "node", "kept"
    )
    assert_equals_brute_force(find_near_duplicate_vectors(df), vectors, labels)


def test_handles_duplicate_ids_null_ids_and_extreme_magnitudes(spark):
    rows = [
        (4, [1e300, 1e300], 1),
        (4, [1e300, 1e300], 2),
        (None, [1e-300, 1e-300], 3),
        (None, [1.0, -1.0], None),
    ]
    result_df = find_near_duplicate_vectors(
        create_small_df(spark, rows, SCHEMA), label_column=None
    )
    assert_same_rows(
        collect_rows(result_df),
        [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (None, 0, None, True)],
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 9000])
def test_handles_empty_null_and_all_identical_input(spark, vectors):
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, [0] * len(vectors)), max_sample_values=4
    )
    assert_same_rows(
        collect_rows(result_df),
        [(n, len(vectors) - 1, 0, n == 0) for n in range(len(vectors))],
    )
