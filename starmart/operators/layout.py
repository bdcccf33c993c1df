"""Sample-based partition planning for large tables.

The sample only affects partitioning. No rows are dropped, and results do not depend on which rows were sampled.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, expr

from starmart.execution import checkpoint
from starmart.operators.running import position_in_partition
from starmart.operators.skew import shuffle_partitions_for

ROWS_PER_SAMPLED_ROW = 1000
# Minimum row counts for a key to be considered hot and for a range to justify its own partition.
MIN_ROWS_OF_HOT_KEY = 5_000
MIN_ROWS_PER_RANGE = 25_000

# Salt buckets are hash-partitioned, so each task needs several for the load to be balanced.
_PARTS_PER_TASK = 16


class Sample:
    """A sample of selected columns of a table, holding about one in every ``ROWS_PER_SAMPLED_ROW`` rows."""

    def __init__(self, sample_df: DataFrame):
        spark = sample_df.sparkSession
        configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._rows = checkpoint(
            sample_df.coalesce(
                max(configured_partitions, spark.sparkContext.defaultParallelism)
            )
        )
        self._count = self._rows.count()
        self.needed_tasks = shuffle_partitions_for(
            spark, self._count * ROWS_PER_SAMPLED_ROW
        )
        self._tasks = self.needed_tasks or configured_partitions

    def hot_values(self, key_col: str) -> dict[object, int]:
        """Return the salt bucket count for each value of ``key_col`` with more rows than an average partition.

        There are always fewer hot values than partitions.
        """
        counts_df = (
            self._rows.groupBy(key_col)
            .count()
            .filter(col("count") * ROWS_PER_SAMPLED_ROW >= MIN_ROWS_OF_HOT_KEY)
        )
        top_counts = counts_df.orderBy(desc("count")).take(self._tasks)
        if not top_counts:
            return {}
        avg_partition_rows = self._count / self._tasks
        return {
            value: math.ceil(_PARTS_PER_TASK * n / avg_partition_rows)
            for value, n in top_counts
            if n > avg_partition_rows
        }

    def cuts(self, range_key: Column) -> list[float]:
        """Return one or more boundaries on ``range_key`` that split the rows into roughly equal ranges."""
        percentages_sql = ", ".join(
            f"{index / self._tasks}D" for index in range(self._tasks)
        )
        agg_exprs = (
            "count(*)",
            f"percentile_approx(rough, array({percentages_sql}), {10 * self._tasks})",
        )
        sample_count, quantiles = (
            self._rows.select(range_key.alias("rough")).selectExpr(*agg_exprs).first()
        )
        num_ranges = min(
            self._tasks, sample_count * ROWS_PER_SAMPLED_ROW // MIN_ROWS_PER_RANGE
        )
        return sorted(
            {
                quantiles[index * self._tasks // num_ranges]
                for index in range(1, num_ranges)
            }
        ) or [0.0]


def number_in_ranges(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    range_key: Column,
    boundaries: Sequence[float],
) -> DataFrame:
    """Sort ``df`` and add 1-based row numbers in the column ``name``, without materializing it.

    Rows are partitioned at ``boundaries`` on ``range_key``, a double that must be non-decreasing in the sort order.
    Letting Spark sample the boundaries would compute the input's last stage twice. Because they are fixed and
    ``order_by`` must have no ties, the numbering is deterministic across task retries.
    """
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_rough", outputCol="_range"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_rough", range_key)).drop(
        "_rough"
    )
    bucketed_df = bucketed_df.withColumn("_range", expr("coalesce(int(_range), 0)"))
    partitioned_df = bucketed_df.repartitionById(len(boundaries) + 1, "_range")
    # Reference every column to prevent column pruning, so the count reuses the same shuffle as the sort.
    sizes_df = partitioned_df.groupBy("_range").agg(
        count_if(F.hash(*df.columns) >= -(2**31)).alias("size")
    )
    offsets_df = sizes_df.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("size") + 1).alias(name),
    )
    sorted_df = (
        partitioned_df.join(broadcast(offsets_df), "_range", "left")
        .drop("_range")
        .sortWithinPartitions(*order_by)
    )
    return sorted_df.withColumn(name, col(name) + position_in_partition())
