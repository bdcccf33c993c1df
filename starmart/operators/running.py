"""Distributed row numbers, ranks and running totals for data too large to sort in one task.

A plain window would send an entire table or skewed group to a single task. Instead, rows are range-partitioned,
each partition is processed independently, and the totals of the other partitions are applied as offsets.
The partitions are materialized first, so their boundaries are stable across task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starmart.execution import materialize
from starmart.operators.skew import skew_aware_null_safe_join, shuffle_partitions_for

# The low bits of monotonically_increasing_id() hold the zero-based row index within a partition.
_ROW_BITS = 33
MAX_ROWS_PER_WINDOW = 100_000

_EARLIER, _HERE, _LATER = -1, 0, 1


def position_in_partition() -> Column:
    """Return the row's zero-based position within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    expected_rows: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the bigint column ``name``. ``order_by`` must have no ties.

    Only one count per partition is collected to the driver. Pass an approximate ``expected_rows`` to scale the
    number of sort partitions to the data.
    """
    position_cols = {"_slice": spark_partition_id(), name: position_in_partition()}
    if num_partitions := shuffle_partitions_for(df.sparkSession, expected_rows):
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(position_cols), packed=num_partitions is not None
    )
    if len(partitioned_df.inputFiles()) < 2:
        return partitioned_df.withColumn(name, col(name) + start).drop("_slice")
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return partitioned_df.withColumn(name, partition_offset + col(name)).drop("_slice")


def running_totals(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a running total and a group total for each entry of ``totals``, whose values must not be null.

    ``<name>`` is the sum from the start of the group through the current row, and ``<name>_overall`` is the sum over
    the whole group. ``order_by`` must have no ties within a group. ``max_group_size`` is an optional upper bound on
    the rows per group; if it fits in one task, range partitioning is skipped.
    """
    if max_group_size is not None and max_group_size <= MAX_ROWS_PER_WINDOW:
        return _add_window_sums(
            df.withColumns(dict(totals)), within, order_by, list(totals)
        )
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    values_df = partitioned_df.withColumns({**totals, "_place": lit(_HERE)})
    # Union the offsets as extra rows. Adding them afterwards would lose a digit on high-precision decimals.
    with_offsets_df = values_df.unionByName(
        _slice_offsets(values_df, within, list(totals)), allowMissingColumns=True
    )
    summed_df = _add_window_sums(
        with_offsets_df, [*within, "_slice"], ["_place", *order_by], list(totals)
    )
    return summed_df.filter(col("_place") == _HERE).drop("_slice", "_place")


def _add_window_sums(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {name: F.sum(name).over(running_window) for name in sum_cols}
    return rows.withColumns(
        running_sums
        | {f"{name}_overall": F.sum(name).over(full_window) for name in sum_cols}
    )


def _slice_offsets(
    rows: DataFrame, within: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return each group's totals before and after each partition.

    Only groups that span a partition boundary produce offsets, so there are at most two rows per partition.
    """
    subtotals_df = rows.groupBy(*within, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    base_window = Window.partitionBy(*within).orderBy("_slice")
    offset_windows = {
        _EARLIER: base_window.rowsBetween(Window.unboundedPreceding, -1),
        _LATER: base_window.orderBy(desc("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        ),
    }
    offset_structs = [
        struct(
            lit(direction).alias("_place"),
            *(F.sum(name).over(window).alias(name) for name in sum_cols),
        )
        for direction, window in offset_windows.items()
    ]
    offsets_df = subtotals_df.select(
        *within, "_slice", array(*offset_structs).alias("_sides")
    )
    return offsets_df.select(*within, "_slice", inline("_sides")).dropna(
        subset=list(sum_cols)
    )


def rank_descending(
    df: DataFrame, name: str, within: Sequence[str], value_col: str
) -> DataFrame:
    """Add the column ``name``, ranking each group by ``value_col`` descending. Ties share a rank, as in SQL ``RANK``.

    Only distinct values are sorted, so heavily repeated values do not cause skew.
    """
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    value_counts_df = indexed_df.groupBy(*within, value_col).count()
    cumulative_df = running_totals(
        value_counts_df, within, [desc(value_col)], {"_through": col("count")}
    )
    ranks_df = cumulative_df.select(
        *within, value_col, (col("_through") - col("count") + 1).alias(name)
    )
    return skew_aware_null_safe_join(
        indexed_df, ranks_df, [*within, value_col], spread_by=["_row"]
    ).drop("_row")
