"""Near-duplicate text detection using SimHash and an exact Hamming distance search.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one popcount by
one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance between fingerprints.

The range join on that distance uses multiple grids. Axes are assigned to groups round-robin, and each grid has
unit-width cells on all but ``max_distance`` groups. Points within that distance differ in at most that many groups,
so they share a cell in at least one grid. Within each cell, pairs are filtered by Manhattan distance and verified by
Hamming distance, and each task emits only a spanning forest of the edges. Fingerprints are deduplicated first.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.execution import materialize, materialize_result
from starmart.llm.batches import add_columns_in_chunks
from starmart.llm.groups import UnionFind, add_component_ids
from starmart.llm.tables import named, sanitize_text_column, unique_column_name
from starmart.llm.tiles import compare_within_cells
from starmart.operators.ranking import top_k
from starmart.operators.skew import skew_aware_lookup, broadcast_if_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 32
BLOCK_ROWS = 2048
# Broadcast the keys of rows to drop up to this limit (about 20 MB) to avoid shuffling the text.
MAX_BROADCAST_KEYS = 250_000

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
# Cost model: the probability that two random segments have equal popcounts, and a row's shuffle cost in comparisons.
_EQUAL_COUNT_PROBABILITY = 6 / 16
_COMPARISONS_PER_ROW = 100


def add_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add the 64-bit SimHash of each full text as a bigint ``fingerprint`` column, replacing any existing one.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates. Text is tokenized
    on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a single shingle,
    and null or empty text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.frombuffer(
                b"".join(_compute_fingerprint(text, shingle_words) for text in encoded),
                "<i8",
            )
        ]

    return add_columns_in_chunks(
        docs, sanitize_text_column(text_column), fingerprint_batch, "fingerprint bigint"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE], axis=1
        ).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with only its id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the lowest id in the
    connected component. The search is exact. Texts without words have fingerprint 0 and are matched like any other.
    Each row is grouped by its own text, even if its id is duplicated or null; a component with only null ids has a
    null ``component_id``. Empty input returns no rows.
    """

    def build_groups() -> DataFrame:
        labeled = _assign_duplicate_groups(
            docs, shingle_words, max_distance, id_column, text_column
        )
        return labeled.select(
            col("key.id").alias(id_column), "fingerprint", "component_id"
        )

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text and then of the whole row, so the result is
    deterministic across partitionings and retries. Identical rows are reduced to one.
    """

    def find_duplicate_keys() -> DataFrame:
        labeled = _assign_duplicate_groups(
            docs, shingle_words, max_distance, id_column, text_column
        )
        duplicates = materialize(labeled.filter("in_company"))
        canonical = duplicates.groupBy("component").agg(
            F.min(struct(isnull("key.id"), "key"))["key"].alias("key")
        )
        key_counts = (
            duplicates.groupBy("key")
            .count()
            .join(canonical.select("key", lit(True).alias("wins")), "key", "left")
        )
        return key_counts.filter("wins IS NULL OR count > 1").select(
            col("key").alias(key_column), "wins"
        )

    key_column = unique_column_name(docs, "row_key")
    keyed = docs.withColumn(key_column, _row_key(id_column, text_column))
    duplicate_keys = materialize_result(docs.sparkSession, find_duplicate_keys)
    deduped = keyed.join(
        broadcast_if_small(duplicate_keys.select(key_column), MAX_BROADCAST_KEYS),
        key_column,
        "left_anti",
    )
    tied_keys = duplicate_keys.filter("wins").select(key_column)
    if not tied_keys.isEmpty():
        tied_rows = keyed.join(
            broadcast_if_small(tied_keys, MAX_BROADCAST_KEYS), key_column, "left_semi"
        )
        row_hash = xxhash64(to_json(struct(*map(named, docs.columns))))
        rank_column = unique_column_name(docs, "rank")
        deduped = deduped.union(
            top_k(tied_rows, 1, [key_column], [row_hash], rank_column).drop(rank_column)
        )
    return deduped.drop(key_column)


def _row_key(id_column: str, text_column: str) -> Column:
    return struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("content")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and component. ``in_company`` flags components with multiple rows."""
    keyed = docs.select(
        _row_key(id_column, text_column).alias("key"), named(text_column).alias("text")
    )
    fingerprinted = add_fingerprints(keyed, shingle_words)
    rows = materialize(
        fingerprinted.selectExpr(
            "key", "fingerprint AS node", "monotonically_increasing_id() AS row"
        )
    )
    nodes = materialize(
        rows.groupBy("node").agg(
            F.min("key.id").alias("first_id"), count("*").alias("copies")
        )
    )
    components = add_component_ids(
        nodes, build_similarity_edges(nodes.select("node"), max_distance)
    )
    duplicate_nodes = components.filter("linked OR copies > 1").select(
        "node", "component", "component_id"
    )
    return skew_aware_lookup(rows, duplicate_nodes, ["node"], spread_by=["row"]).select(
        "key",
        col("node").alias("fingerprint"),
        "component",
        coalesce("component_id", "key.id").alias("component_id"),
        isnotnull("component").alias("in_company"),
    )


def build_similarity_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(f"max_distance must be between 0 and {SEGMENTS - 2}")
    grid_masks = expr(
        f"array({', '.join(f'{mask}L' for mask in build_grid_masks(nodes.count(), max_distance))})"
    )
    embedded = nodes.select(
        "node",
        segment_counts(col("node")).alias("counts"),
        explode(grid_masks).alias("axes"),
    )
    members = embedded.selectExpr("xxhash64(axes, counts & axes) AS cell", "node")

    def compare(tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        fingerprints = tiles["node"].to_numpy().view(np.uint64)
        # Recomputing the segment_counts() embedding is cheaper than shuffling it.
        low = fingerprints & _SEGMENT_LOW_BIT_MASK
        high = fingerprints >> 1 & _SEGMENT_LOW_BIT_MASK
        counts = (low & high) << 1 | low | high
        union_find = UnionFind(len(tiles))
        tile_ends = np.repeat(offsets[1:], np.diff(offsets))
        indices, gap = np.arange(len(tiles)), 1
        while len(indices := indices[indices + gap < tile_ends[indices]]):
            candidates = indices[
                np.bitwise_count(counts[indices] ^ counts[indices + gap])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + gap]
                )
                <= max_distance
            ]
            union_find.link(matches, matches + gap)
            gap += 1
        non_roots = np.flatnonzero(union_find.roots != np.arange(len(tiles)))
        return pa.record_batch(
            {
                "a": tiles["node"].take(non_roots),
                "b": tiles["node"].take(union_find.roots[non_roots]),
            }
        )

    return compare_within_cells(
        members, ["cell"], compare, "a bigint, b bigint", block_rows
    )


def segment_counts(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01 or 11), so counting differing bits gives Manhattan distance."""
    low = fingerprint.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the segments that the grid partitions on.

    More groups produce more grids with finer cells. The group count is chosen to balance shuffle cost against
    comparison cost and does not affect which matches are found.
    """

    def cost_per_point(n_groups: int) -> float:
        expected_cell_size = n_points * _EQUAL_COUNT_PROBABILITY ** (
            SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_ROW + expected_cell_size / 2
        )

    n_groups = min(range(max_distance + 2, SEGMENTS + 1), key=cost_per_point)
    group_masks = [
        sum(0b11 << 2 * segment for segment in range(group, SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    grid_masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()
