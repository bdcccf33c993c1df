"""Pairwise comparison within cells, with task size bounded regardless of skew.

An oversized cell is split into blocks, and each pair of blocks forms a tile, so every pair of members is compared
in exactly one tile. Cell sizes are estimated from a sample, which affects only the number of blocks.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, pmod

from starmart.execution import materialize
from starmart.operators.skew import skew_aware_lookup

_COUNTED_PER_BLOCK = 32

Comparison = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def compare_within_cells(
    members: DataFrame,
    cell_keys: Sequence[str],
    compare: Comparison,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to all tiles and return its output. Each tile has at most about ``2 * block_rows`` members.

    ``members`` must have a bigint ``node`` column and the ``cell_keys`` columns, all non-null. ``compare`` receives
    a batch of complete tiles and their boundary offsets. The batch's ``side`` column is -1 or 1 for the two blocks
    of a tile, or 0 when a block is compared with itself.
    """
    sample_step = max(1, block_rows // _COUNTED_PER_BLOCK)
    sample_by_cell = members.filter(pmod(F.hash("node"), sample_step) == 0).groupBy(
        *cell_keys
    )
    skewed_cells = materialize(
        sample_by_cell.agg(
            ceil(count("*") * sample_step / block_rows).alias("blocks")
        ).filter("blocks > 1")
    )
    with_block_counts = skew_aware_lookup(
        members, skewed_cells, cell_keys, spread_by=["node"]
    ).fillna({"blocks": 1})
    replicated = with_block_counts.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiled = replicated.selectExpr(
        *members.columns,
        "least(own, other) * blocks + greatest(own, other) AS tile",
        "tinyint(sign(own - other)) AS side",
    )
    return _compare_tiles(tiled, [*cell_keys, "tile"], compare, schema)


def compare_across(
    left_df: DataFrame,
    right_df: DataFrame,
    cell_keys: Sequence[str],
    compare: Comparison,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Like :func:`compare_within_cells`, but compare left members (``side`` -1) with right members (``side`` 1)."""
    side_counts = (
        df.groupBy(*cell_keys).agg(ceil(count("*") / block_rows))
        for df in (left_df, right_df)
    )
    block_counts = materialize(
        next(side_counts)
        .toDF(*cell_keys, "rows")
        .join(next(side_counts).toDF(*cell_keys, "columns"), list(cell_keys))
    )

    def assign_tiles(
        members: DataFrame, side: int, row_sql: str, column_sql: str
    ) -> DataFrame:
        replicated = skew_aware_lookup(
            members, block_counts, cell_keys, ["node"], "inner"
        ).selectExpr("*", row_sql, column_sql)
        return replicated.selectExpr(
            *members.columns,
            "row * columns + column AS tile",
            f"tinyint({side}) AS side",
        )

    hash_template = "pmod(xxhash64(node), {0}s) AS {0}"
    explode_template = "explode(sequence(0, {0}s - 1)) AS {0}"
    tiled = assign_tiles(
        left_df, -1, hash_template.format("row"), explode_template.format("column")
    )
    tiled = tiled.unionByName(
        assign_tiles(
            right_df, 1, explode_template.format("row"), hash_template.format("column")
        )
    )
    return _compare_tiles(tiled, [*cell_keys, "tile"], compare, schema)


def _compare_tiles(
    tiled: DataFrame, keys: Sequence[str], compare: Comparison, schema: str
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in _rebatch_by_group(batches, keys):
            yield compare(tiles, offsets)

    return (
        tiled.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches, yielding each batch with its group offsets."""
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        offsets = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        pending_group = rows.slice(offsets[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
