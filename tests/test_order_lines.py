"""Tests that order lines are shuffled only once where possible and that oversized orders are split across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import consolidated_orders
from starmart.warehouse.fact import build_sales_fact
from starmart.warehouse.lines import OrderLines

NUM_LINES = 240_000
KEY_DISTRIBUTIONS = {
    "even": ("id DIV 4", "id % 3"),
    "giant order": ("if(id % 3 = 0, 7, id DIV 4)", "id"),
    "copies of one line": ("if(id % 3 = 0, 7, id DIV 4)", "id % 3"),
    "no order id": ("if(id % 3 = 0, NULL, id DIV 4)", "id"),
}


def make_order_lines_zone(spark, distribution):
    """Build a raw zone with two sources whose row numbers fall in two widely separated ranges."""
    order_id_sql, product_id_sql = KEY_DISTRIBUTIONS[distribution]
    lines = spark.range(NUM_LINES).selectExpr(
        "if(id % 7 = 0, 4000000000000000000 + id * 1000, -id) AS row_no",
        f"{order_id_sql} AS orderid",
        f"{product_id_sql} AS productid",
        "id AS unitprice",
    )
    orders = spark.range(1, NUM_LINES // 4).selectExpr("id AS row_no", "id AS orderid")
    in_source_a = col("unitprice") % 5 == 0
    datasets = {
        "a_order_details": lines.filter(in_source_a),
        "b_order_details": lines.filter(~in_source_a),
        "a_orders": orders,
    }
    return RawZone.of(spark, datasets)


def largest_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_facts_match_window_function_reference(spark, shape):
    raw = make_order_lines_zone(spark, shape)
    source_a, source_b = (
        df.withColumn("source", lit(name))
        for name, df in raw.extracts("order_details").items()
    )
    window = Window.orderBy("source", "row_no")
    expected = (
        source_a.union(source_b)
        .withColumn(
            "repeat", row_number().over(window.partitionBy("orderid", "productid"))
        )
        .filter("repeat = 1 AND orderid > 0")
        .select(row_number().over(window), "orderid", "unitprice")
    )
    facts = build_sales_fact(consolidated_orders(raw), OrderLines(raw)).select(
        "fact_id", "bk_order_id", "unit_price"
    )
    assert facts.count() == expected.count() and facts.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_largest_partition_holds_under_30_percent_of_lines(cluster_like, shape):
    raw = make_order_lines_zone(cluster_like, shape)
    lines = OrderLines(raw)
    joined = lines.with_orders(consolidated_orders(raw).select("orderid"))
    assert (
        max(map(largest_share, (lines.rows, joined, lines.in_source_order(joined))))
        < 0.3
    )


def test_unskewed_lines_and_orders_are_each_shuffled_once(cluster_like):
    raw = make_order_lines_zone(cluster_like, "even")
    line_counts = (
        OrderLines(raw)
        .with_orders(consolidated_orders(raw).select("orderid"))
        .groupBy("orderid")
        .count()
    )
    assert (
        line_counts._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
