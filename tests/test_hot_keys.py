"""Tests that skew-aware operators distribute hot keys across tasks without changing results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    rank,
    row_number,
    spark_partition_id,
)

from starmart.catalog import get_all_queries
from starmart.execution import create_small_df
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup, null_safe_join, build_approx_key_filter
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.ranking import keep_first
from starmart.operators.running import number_rows, rank_descending, running_totals
from starmart.operators.skew import skew_aware_lookup, skew_aware_null_safe_join
from tests.comparison import assert_same_rows, collect_rows
from tests.sessions import session_settings

ROWS = 6000


@pytest.fixture
def skewed(cluster_like):
    """Return a multi-partition DataFrame where about half the rows have key 0 and some have a null key."""
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice([0, rng.choice([None, *range(1, 60)])]),
            rng.randrange(-300, 300),
        )
        for n in range(ROWS)
    ]
    return create_small_df(
        cluster_like, rng.sample(rows, ROWS), "id bigint, key int, value int"
    )


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_keep_first_deduplicates_before_shuffle(skewed):
    deduplicated = keep_first(skewed, ["key"], ["id"])
    assert_same_rows(
        collect_rows(deduplicated.select("key", "id")),
        collect_rows(skewed.groupBy("key").min("id")),
    )
    assert "Partial" in get_final_plan(deduplicated).partition("Exchange")[2]


def test_lookup_uses_skew_join_when_table_is_grouped_by_join_key(skewed):
    joined = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined)
    assert joined.count() == ROWS


def test_null_keys_match_in_null_safe_join_but_not_in_lookup(spark):
    df = create_small_df(spark, [[None], [1]], "key int")
    lookup_df = create_small_df(
        spark, [(None, "none"), (1, "one")], "key int, name string"
    )
    assert_same_rows(
        collect_rows(lookup(df, lookup_df, ["key"])), [(None, None), (1, "one")]
    )
    assert_same_rows(
        collect_rows(null_safe_join(df, lookup_df, ["key"])),
        [(None, "none"), (1, "one")],
    )


def test_row_numbers_are_consecutive_and_partitions_are_balanced(skewed):
    numbered = number_rows(skewed, "number", ["key", "id"], start=100)
    expected = skewed.withColumn(
        "number", row_number().over(Window.orderBy("key", "id")) + 99
    )
    assert_same_rows(collect_rows(numbered), collect_rows(expected))
    assert max_partition_size(numbered) < ROWS / 4


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_match_window_function(skewed, within):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*within)
    expected = skewed.select(
        "*", F.sum("value").over(window.orderBy(*order_by)), F.sum("value").over(window)
    )
    assert_same_rows(
        collect_rows(running_totals(skewed, within, order_by, {"sum": col("value")})),
        collect_rows(expected),
    )


def test_ties_share_a_rank(skewed):
    expected = skewed.select(
        "*", rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_same_rows(
        collect_rows(rank_descending(skewed, "rank", ["key"], "value")),
        collect_rows(expected),
    )


def test_exact_quantiles_match_numpy(skewed):
    percentiles = {"lowest": 0, "q1": 25, "median": 50, "high": 99, "highest": 100}
    groups = skewed.groupBy("key").agg(collect_list("value")).collect()
    expected = [
        (key, *np.percentile(values, list(percentiles.values())))
        for key, values in groups
    ]
    actual = exact_quantiles(
        skewed.groupBy("key", "value").count(), ["key"], percentiles
    )
    assert_same_rows(
        [(key, *map(float, values)) for key, *values in actual.collect()], expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_lookup_matches_plain_lookup(skewed, how):
    lookup_df = skewed.filter("key % 3 <> 1").groupBy("key").count()
    actual = skew_aware_lookup(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(
        collect_rows(actual), collect_rows(lookup(skewed, lookup_df, ["key"], how))
    )


def test_skew_aware_lookup_joins_int_and_bigint_keys(skewed):
    lookup_df = skewed.selectExpr("bigint(key) AS key").distinct()
    assert (
        skew_aware_lookup(skewed, lookup_df, ["key"], ["id"], "inner").count()
        == skewed.dropna().count()
    )


@pytest.mark.parametrize("limit", [2, 300, 10**6])
def test_approx_key_filter_has_no_false_negatives(spark, monkeypatch, limit):
    monkeypatch.setattr("starmart.operators.joins.MAX_BROADCAST_ID_RANGES", limit)
    keys = spark.range(-300, 300).union(spark.range(4000, 4001))
    filtered = build_approx_key_filter(keys, "id")(spark.range(-5000, 5000))
    assert keys.exceptAll(filtered).isEmpty() and (filtered.count() < 1000) == (
        limit > 2
    )


@pytest.fixture(scope="module")
def hot_zone(spark, tmp_path_factory):
    """Write a raw zone where a third of customer, employee and product foreign keys are 7 and a sixth are null."""

    def skewed_key_sql(salt):
        return f"CASE pmod(hash(id, {salt}), 6) WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 ELSE id % 1999 END"

    measures = (
        "id % 11 AS unitprice",
        "if(id % 97 = 0, 500, id % 5) AS quantity",
        "0 AS discount",
    )
    datasets = {
        "a_orders": (
            8000,
            "id AS orderid",
            f"string({skewed_key_sql(1)}) AS customerid",
            f"{skewed_key_sql(2)} AS employeeid",
        ),
        "a_order_details": (
            16_000,
            "id % 8000 AS orderid",
            f"{skewed_key_sql(3)} AS productid",
            *measures,
        ),
        "a_customers": (2000, "string(id) AS customerid"),
        "a_employees": (2000, "id AS employeeid"),
        "a_products": (2000, "id AS productid"),
    }
    folder = tmp_path_factory.mktemp("hot")
    for name, (num_rows, *columns) in datasets.items():
        spark.range(0, num_rows, 1, 2).selectExpr(
            "id AS row_no", *columns
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def unaided_loads(spark, monkeypatch):
    """Record each skew-aware lookup's join key and partition sizes, with auto-broadcast and AQE skew joins disabled."""
    join_stats = []

    def lookup_spy(df, lookup_df, key, how):
        joined = lookup(df, lookup_df, key, how)
        join_stats.append(
            (
                key[0],
                [
                    count
                    for _, count in joined.groupBy(spark_partition_id())
                    .count()
                    .collect()
                ],
            )
        )
        return joined

    monkeypatch.setattr("starmart.operators.skew.lookup", lookup_spy)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        yield join_stats


def is_even(rows_per_task):
    return len(rows_per_task) == 32 and max(rows_per_task) < 2 * np.median(
        rows_per_task
    )


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("star_view", {"customerid", "employeeid", "sk_client", "sk_employee"}),
        ("master_table", {"customerid", "employeeid", "productid"}),
        ("outlier_order_lines", {"productid"}),
        ("stream_fact_sales", {"customerid", "employeeid", "orderid"}),
    ],
)
def test_hot_and_null_keys_are_balanced_without_aqe_skew_join(
    spark, hot_zone, unaided_loads, name, keys
):
    get_all_queries()[name](spark, hot_zone)
    assert set(dict(unaided_loads)) == keys and all(
        map(is_even, dict(unaided_loads).values())
    )


@pytest.mark.parametrize("hub", [-1, 10**6])
def test_connected_components_balances_hub_edges_in_every_join(
    spark, unaided_loads, hub
):
    edges = spark.range(ROWS).selectExpr(
        "id AS a", f"if(id % 3 = 0, {hub}, id + {ROWS}) AS b"
    )
    sizes = (
        connected_components(edges)
        .groupBy("component")
        .count()
        .groupBy(col("count").alias("size"))
        .count()
    )
    assert_same_rows(collect_rows(sizes), [(ROWS // 3 + 1, 1), (2, 2 * ROWS // 3)])
    assert [key for key, rows_per_task in unaided_loads if is_even(rows_per_task)] == [
        "neighbour",
        "a",
        "b",
    ]


def test_hot_composite_key_containing_null_is_matched_and_balanced(
    spark, unaided_loads
):
    df = spark.range(ROWS).selectExpr(
        "id", "1 AS year", "if(id % 3 = 0, NULL, id % 997) AS value"
    )
    key = ["year", "value"]
    lookup_df = df.groupBy("year", "value").count()
    assert_same_rows(
        collect_rows(skew_aware_null_safe_join(df, lookup_df, key, ["id"])),
        collect_rows(null_safe_join(df, lookup_df, key)),
    )
    assert [is_even(rows_per_task) for _, rows_per_task in unaided_loads] == [True]
