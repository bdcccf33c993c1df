"""Near-duplicate detection for embeddings.

Spherical k-means partitions the vectors into cells. Each vector is assigned to every cell within half the threshold
angle, so any two linked vectors share a cell. Blocked matrix multiplication then computes all cosine similarities
within a cell. If cells would overlap too much to save work, a single cell is used. A pair is counted only in its
lowest-numbered shared cell. Tasks emit only link counts and a spanning forest, never the pairs, and identical
vectors are deduplicated first.

Very large, dense clusters skip pairwise comparison: by the triangle inequality, all vectors in a cluster's core are
linked to each other, so they are counted and compared only with the few vectors in the surrounding shell.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from starmart.execution import materialize, materialize_result
from starmart.llm.batches import add_columns_in_chunks
from starmart.llm.groups import UnionFind, add_component_ids
from starmart.llm.tables import named
from starmart.llm.tiles import compare_across, compare_within_cells
from starmart.llm.vector_cells import (
    MAX_PRODUCTS_PER_BATCH,
    CellIndex,
    fit_cell_indexes,
    place_by_length,
    to_normalized_matrix,
)
from starmart.operators.skew import skew_aware_lookup

MIN_COSINE = 0.93
MIN_BLOCK_ROWS = 1024

_MATMUL_BLOCK_ROWS = math.isqrt(MAX_PRODUCTS_PER_BATCH)
_CELL_KEY = ("label", "length", "cell")
_LINKS_SCHEMA = "node bigint, links bigint, root bigint"
_VALID_VECTOR_FILTER = """label IS NOT NULL AND size(array_compact(vector)) = size(vector)
    AND array_max(vector) < double('inf') AND array_min(vector) > double('-inf')
    AND (array_max(vector) > 0 OR array_min(vector) < 0)"""

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    probes: int | None = None,
    max_sample_values: int = 1 << 23,
    block_rows: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return one row per vector, containing only its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity, in double precision, is at least
    ``min_cosine``. The search is exact by default. ``n_links`` counts the other directly linked rows, including exact
    duplicates. ``component_id`` is the lowest id in the connected component, and rows with that id are marked ``kept``.
    Without a ``label_column``, labels are ignored. A row has no links if its label is null or its vector is null,
    empty, all zeros or contains a null or non-finite value. Rows with duplicate or null ids are still counted. Empty
    input produces an empty result.

    The cost is quadratic in the rows per label if vectors are spread evenly over many dimensions. Setting ``probes``
    makes the search cheaper but approximate: each vector is assigned to only that many cells, and pairs with no shared
    cell are missed.

    Each vector dimension has its own cells, capped at the square root of its row count. Centroids are fitted on
    samples totalling at most ``max_sample_values`` values. Large cells are split into blocks of ``block_rows`` rows,
    which by default is derived from the average cell size.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")

    def compute_components() -> DataFrame:
        label = (named(label_column) if label_column else lit(0)).alias("label")
        vectors_df = df.select(
            named(id_column).alias("id"), named(vector_column).alias("vector"), label
        )
        content_hash = struct(
            xxhash64("label", "vector").alias("low"),
            xxhash64("vector", "label").alias("high"),
        )
        vectors_df = vectors_df.withColumn(
            "content", when(expr(_VALID_VECTOR_FILTER), content_hash)
        )
        valid_df = vectors_df.filter("content IS NOT NULL")
        min_core_rows = (block_rows or MIN_BLOCK_ROWS) // 4
        indexes = fit_cell_indexes(
            valid_df.select("vector"),
            min_cosine,
            min_core_rows,
            max_sample_values,
            exact=probes is None,
        )
        cell_schema = "cells array<int>, core int, shells array<int>"
        assign_cells = partial(place_by_length, indexes=indexes, probes=probes)
        nodes_df = materialize(
            add_columns_in_chunks(
                _deduplicate_vectors(valid_df), col("vector"), assign_cells, cell_schema
            )
        )

        has_cores = any(len(index.pivots) for index in indexes.values())
        nodes_by_block_size = (
            {block_rows: nodes_df}
            if block_rows
            else _split_by_block_size(nodes_df, indexes, probes)
        )
        link_dfs = (
            _compute_links(subset_df, min_cosine, size, has_cores)
            for size, subset_df in nodes_by_block_size.items()
        )
        links_df = materialize(reduce(lambda left, right: left.union(right), link_dfs))
        degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        counts_df = nodes_df.join(degrees_df, "node", "left").withColumn(
            "n_links", expr("coalesce(links, 0) + copies - 1")
        )
        linked_nodes_df = counts_df.filter("n_links > 0").select(
            "node", "content", "first_id", "n_links"
        )
        components_df = add_component_ids(
            linked_nodes_df, links_df.selectExpr("node AS a", "root AS b")
        )

        all_rows_df = materialize(
            vectors_df.select(
                "id", "content", monotonically_increasing_id().alias("row")
            )
        )
        joined_df = skew_aware_lookup(
            all_rows_df,
            components_df.select("content", "n_links", "component_id"),
            ["content"],
            ["row"],
        )
        component_id = coalesce("component_id", "id")
        return joined_df.select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )

    return materialize_result(df.sparkSession, compute_components)


def _deduplicate_vectors(valid_df: DataFrame) -> DataFrame:
    grouped = valid_df.groupBy("content", "label", "vector")
    distinct_df = grouped.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    return distinct_df.withColumns(
        {"length": F.size("vector"), "node": monotonically_increasing_id()}
    )


def _split_by_block_size(
    nodes_df: DataFrame, indexes: Mapping[int, CellIndex], probes: int | None
) -> dict[int, DataFrame]:
    """Split nodes by the block size for their dimension. Dimensions without an index use the smallest size."""
    sizes = {
        dim: index.block_rows(probes or index.overlap, MIN_BLOCK_ROWS)
        for dim, index in indexes.items()
    }
    min_size = min(sizes.values(), default=MIN_BLOCK_ROWS)
    large_block_dims = [dim for dim, size in sizes.items() if size > min_size]
    dims_by_size = {
        sizes[dim]: [other for other in large_block_dims if sizes[other] == sizes[dim]]
        for dim in large_block_dims
    }
    nodes_by_block_size = {
        size: nodes_df.filter(col("length").isin(dims))
        for size, dims in dims_by_size.items()
    }
    return {
        min_size: nodes_df.filter(~col("length").isin(large_block_dims)),
        **nodes_by_block_size,
    }


def _compute_links(
    nodes_df: DataFrame, min_cosine: float, block_rows: int, has_cores: bool
) -> DataFrame:
    """Return each linked ``node`` per tile or core, with its linked row count (``links``) and union-find ``root``."""

    def compare_tiles(tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        forest = UnionFind(len(tiles))
        link_counts = np.zeros(len(tiles), np.int64)
        copies, sides, cell_ids = (
            tiles[name].to_numpy() for name in ("copies", "side", "cell")
        )
        for start, end in pairwise(offsets):
            if end - start < 2:
                continue
            unit_vectors = to_normalized_matrix(
                tiles["vector"][start:end], tiles["length"][start].as_py()
            )
            lower_cell_masks = _lower_cell_bitmasks(
                tiles["cells"][start:end], cell_ids[start]
            )
            for pairs in _find_similar_pairs(
                unit_vectors, sides[start:end], min_cosine
            ):
                left_idx, right_idx = (
                    rows + start
                    for rows in _drop_pairs_in_lower_cells(*pairs, lower_cell_masks)
                )
                np.add.at(link_counts, left_idx, copies[right_idx])
                np.add.at(link_counts, right_idx, copies[left_idx])
                forest.link(left_idx, right_idx)
        result = pa.record_batch(
            {
                "node": tiles["node"],
                "links": link_counts,
                "root": tiles["node"].take(forest.roots),
            }
        )
        return result.filter(link_counts > 0)

    def select_members(df: DataFrame, cell_expr: str) -> DataFrame:
        return df.selectExpr(
            "label",
            "length",
            f"{cell_expr} AS cell",
            "node",
            "copies",
            "cells",
            "vector",
        )

    non_core_df = nodes_df.filter("core IS NULL")
    cell_links_df = compare_within_cells(
        select_members(non_core_df, "explode(cells)"),
        _CELL_KEY,
        compare_tiles,
        _LINKS_SCHEMA,
        block_rows,
    )
    if not has_cores:
        return cell_links_df
    # Each core is compared with its shell in a dedicated cell, whose negative id sorts before all regular cells.
    cores_df = select_members(nodes_df.filter("core IS NOT NULL"), "-1 - core")
    shells_df = select_members(
        non_core_df, "explode(transform(shells, shell -> -1 - shell))"
    )
    totals_df = materialize(
        cores_df.groupBy(*_CELL_KEY).agg(
            F.sum("copies").alias("total"), F.min("node").alias("root")
        )
    )
    core_links_df = skew_aware_lookup(
        cores_df, totals_df, _CELL_KEY, ["node"]
    ).selectExpr("node", "total - copies AS links", "root")
    return cell_links_df.union(core_links_df).union(
        compare_across(
            cores_df, shells_df, _CELL_KEY, compare_tiles, _LINKS_SCHEMA, block_rows
        )
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, sides: np.ndarray, min_cosine: float
) -> Iterator[Pairs]:
    """Yield a tile's unique pairs that meet ``min_cosine``, using square matrix products that fit in the CPU cache."""

    def split_blocks(side: int) -> list[np.ndarray]:
        rows = np.flatnonzero(sides == side)
        return [
            rows[start : start + _MATMUL_BLOCK_ROWS]
            for start in range(0, len(rows), _MATMUL_BLOCK_ROWS)
        ]

    for left_block, right_block in (
        product(split_blocks(-1), split_blocks(1))
        if sides[0]
        else combinations_with_replacement(split_blocks(0), 2)
    ):
        rows, cols = np.divmod(
            np.flatnonzero(
                unit_vectors[left_block] @ unit_vectors[right_block].T >= min_cosine
            ),
            len(right_block),
        )
        left_idx = left_block[rows]
        right_idx = right_block[cols]
        keep_mask = (sides[left_idx] != 0) | (left_idx < right_idx)
        if keep_mask.any():
            yield left_idx[keep_mask], right_idx[keep_mask]


def _lower_cell_bitmasks(cells: pa.Array, current_cell: int) -> np.ndarray:
    """Encode membership in cells below ``current_cell`` as bitmasks: one row per 64 cells, one column per member."""
    cell_ids = cells.flatten().to_numpy()
    members = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    is_lower = cell_ids < current_cell
    distinct_cells, bits = np.unique(cell_ids[is_lower], return_inverse=True)
    masks = np.zeros((math.ceil(len(distinct_cells) / 64), len(cells)), np.int64)
    np.bitwise_or.at(masks, (bits // 64, members[is_lower]), 1 << (bits % 64))
    return masks


def _drop_pairs_in_lower_cells(
    left_idx: np.ndarray, right_idx: np.ndarray, lower_cell_masks: np.ndarray
) -> Pairs:
    """Return only the pairs that do not share a lower-numbered cell."""
    for mask in lower_cell_masks:
        is_disjoint = (mask[left_idx] & mask[right_idx]) == 0
        left_idx = left_idx[is_disjoint]
        right_idx = right_idx[is_disjoint]
    return left_idx, right_idx
