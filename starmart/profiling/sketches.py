"""Single-pass estimates over conformed raw rows, using fixed-size sketches to avoid shuffling rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    trunc,
    year,
)

from starmart.functions.dates import parse_date, year_month
from starmart.operators.aggregates import sum_columns
from starmart.operators.columns import union_labelled
from starmart.reports.sales import ALL_YEARS

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
FREQUENT_SHARE = 0.01

# The sketches of all input tasks are merged in this many groups first, so no task receives them all.
_MERGE_GROUPS = 256


def active_clients(orders: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers and order ids per month, per year and over all years.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall estimates.
    """
    monthly_df = orders.groupBy(
        trunc(parse_date("orderdate"), "month").alias("first_day")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customerid", HLL_REGISTER_BITS).alias("clients"),
        hll_sketch_agg("orderid", HLL_REGISTER_BITS).alias("orders"),
    )
    periods = array(
        year_month("first_day"), year("first_day").cast("string"), lit(ALL_YEARS)
    )
    periods_df = monthly_df.withColumn("period", explode(periods)).filter(
        "period IS NOT NULL"
    )
    return periods_df.groupBy("period").agg(
        *sum_columns("row_count"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("client_estimate"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
    )


def frequent_keys(
    key_dfs: Mapping[str, DataFrame], min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find the frequent values in each single-column DataFrame, with estimated counts.

    Every value in at least ``min_share`` of the non-null rows is returned, and none below half that threshold.
    Estimates are off by at most ``min_share / 4`` of the rows.
    """
    return union_labelled(
        {kind: _frequent_values(df, min_share) for kind, df in key_dfs.items()},
        "key_kind",
    )


def _frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows.
    num_counters = int(16 / min_share)
    max_items = int(2 / min_share)
    values_df = (
        df.toDF("value")
        .dropna()
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    )
    partial_df = values_df.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        count("*").alias("total_rows"),
    )
    merged_df = partial_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        *sum_columns("total_rows"),
    )
    estimates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items}))", "total_rows"
    )
    return estimates_df.filter(
        col("count") >= col("total_rows") * min_share * 3 / 4
    ).select(
        col("item").cast("string").alias("key_value"),
        col("count").alias("row_estimate"),
        "total_rows",
    )
