"""Lookup joins that salt hot keys explicitly, regardless of the session's skew join settings.

The rows of a hot key are distributed across salt buckets, and its lookup row is replicated to each bucket. Null
keys are salted like any other, so unmatched rows do not skew a task either. Key counts only affect partitioning,
never the result.

The same counts determine the number of partitions for large shuffles. With a fixed number, the rows that each task
sorts or aggregates would grow with the table until they spill to disk.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starmart.execution import create_small_df
from starmart.operators.joins import repartition_for_lookup, lookup, null_safe_join

# A key is hot once it reaches this fraction of the average rows per partition, subject to a minimum row count.
HOT_FRACTION_OF_TASK = 0.25
MIN_ROWS_OF_HOT_KEY = 20
ROWS_PER_TASK = 500_000

_SAMPLED_ROWS_PER_TASK = 400
# Salt buckets are hash-partitioned, so each task needs several for the load to be balanced.
_PARTS_PER_TASK = 16
_SEED = 11


def skew_aware_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup`, salting hot keys by the ``spread_by`` columns, which should distinguish rows within a key.

    Hot keys are detected in ``rows``, or in ``counted_in`` if given: a cheaper DataFrame with a similar key
    distribution. Detection is skipped if ``lookup_df`` is small enough to broadcast, as ``rows`` is then not shuffled.
    """
    # Equal keys of different types hash differently, so the two sides would disagree on which are hot.
    if (
        is_broadcast_size(lookup_df)
        or rows.select(*key).dtypes != lookup_df.select(*key).dtypes
    ):
        return lookup(rows, lookup_df, key, how)
    key_source_df = rows if counted_in is None else counted_in
    row_count = key_source_df.count()
    num_partitions = shuffle_partitions_for(rows.sparkSession, row_count)

    def repartition_and_join(
        left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return lookup(
            repartition_for_lookup(left_df, join_keys, num_partitions),
            repartition_for_lookup(right_df, join_keys, num_partitions),
            join_keys,
            how,
        )

    if not (salt_counts := _detect_hot_keys(key_source_df, key, row_count)):
        return repartition_and_join(rows, lookup_df, key)
    hot_keys_df = create_small_df(
        rows.sparkSession, salt_counts.items(), "_hot_key bigint, _parts int"
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys_df), xxhash64(*key) == col("_hot_key"), "left"
        )
        return joined_df.drop("_hot_key").withColumn(
            "_parts", coalesce("_parts", lit(1))
        )

    salted_df = add_salt_count(rows).withColumn(
        "_part", pmod(F.hash(*spread_by), "_parts")
    )
    replicated_df = add_salt_count(lookup_df).withColumn(
        "_part", explode(sequence(lit(0), col("_parts") - 1))
    )
    return repartition_and_join(
        salted_df.drop("_parts"), replicated_df.drop("_parts"), [*key, "_part"]
    ).drop("_part")


def skew_aware_null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`skew_aware_lookup` with null-safe key equality."""
    if is_broadcast_size(lookup_df):
        return null_safe_join(rows, lookup_df, key)
    # Wrap the key in a struct, where null fields compare as equal.
    left_df, right_df = (
        df.withColumn("_key", struct(*key)) for df in (rows, lookup_df)
    )
    return skew_aware_lookup(
        left_df, right_df.drop(*key), ["_key"], spread_by, "inner"
    ).drop("_key")


def shuffle_partitions_for(spark: SparkSession, rows: int) -> int | None:
    """Return a partition count that limits tasks to ``ROWS_PER_TASK`` rows, or None if Spark's default is enough."""
    configured_partitions = _configured_shuffle_partitions(spark)
    required_partitions = math.ceil(rows / ROWS_PER_TASK)
    return (
        max(required_partitions, configured_partitions)
        if required_partitions
        > min(configured_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


class KeyGroups:
    """Runs skew-aware, per-``key`` reductions on ``rows`` or on DataFrames with a similar key distribution."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        row_count = 0 if is_broadcast_size(rows) else rows.count()
        self._key = key
        self._tasks = shuffle_partitions_for(rows.sparkSession, row_count)
        self._hot = list(_detect_hot_keys(rows, key, row_count)) if self._tasks else []

    def reduce(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce_fn`` with bounded partition sizes. Hot keys run separately so they are reduced map-side."""
        if self._tasks is None:
            return reduce_fn(rows)
        if not self._hot:
            return reduce_fn(rows.repartition(self._tasks, *self._key))
        is_hot = xxhash64(*self._key).isin(self._hot)
        return reduce_fn(
            rows.filter(~is_hot).repartition(self._tasks, *self._key)
        ).unionByName(reduce_fn(rows.filter(is_hot)))


def is_broadcast_size(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is at most ``max_rows``."""
    return broadcast(df) if df.count() <= max_rows else df


def _configured_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _detect_hot_keys(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> dict[int, int]:
    """Sample ``rows`` and map each hot key's hash to its salt bucket count. Finds at most four keys per partition."""
    num_partitions = shuffle_partitions_for(
        rows.sparkSession, row_count
    ) or _configured_shuffle_partitions(rows.sparkSession)
    sample_fraction = min(
        1.0, num_partitions * _SAMPLED_ROWS_PER_TASK / max(row_count, 1)
    )
    avg_partition_rows = row_count * sample_fraction / num_partitions
    counts_df = (
        rows.select(xxhash64(*key).alias("hash"))
        .sample(sample_fraction, _SEED)
        .groupBy("hash")
        .count()
    )
    hot_key_counts = counts_df.filter(
        col("count")
        >= max(avg_partition_rows * HOT_FRACTION_OF_TASK, MIN_ROWS_OF_HOT_KEY)
    ).collect()
    return {
        key_hash: math.ceil(_PARTS_PER_TASK * count / avg_partition_rows)
        for key_hash, count in hot_key_counts
    }
