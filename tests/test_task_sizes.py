"""Check that large shuffles scale the partition count rather than the partition size, without changing results."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.execution import create_small_df
from starmart.incremental.facts import IncrementalFactTable
from starmart.operators.pairs import frequent_pairs
from starmart.operators.ranking import keep_first
from starmart.operators.skew import KeyGroups
from starmart.plans.onboarding import FlatSource
from starmart.quality.repeats import audit_duplicate_keys
from starmart.sources.datasets import Dataset
from starmart.sources.raw_zone import RawZone
from starmart.streaming.comparison import LiveSourceComparison, compare_sources
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.queries import master_table
from starmart.warehouse.star import Star
from tests.comparison import assert_same_rows, collect_rows
from tests.query_runs import inspecting_stored_frames, get_physical_plan
from tests.sessions import session_settings

NUM_LINES = 12_000
ROWS_PER_TASK = 1000
NUM_TASKS = NUM_LINES // ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the target task size, configure far too few shuffle partitions and disable automatic broadcast joins."""
    monkeypatch.setattr("starmart.operators.skew.ROWS_PER_TASK", ROWS_PER_TASK)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    """Write a raw zone of four-line orders whose last line duplicates the first line's product at a different price."""
    product_expr = "id DIV 4 % 50 * 3 + id % 4 % 3 AS productid"
    order_exprs = (
        "id AS orderid",
        "string(id % 500) AS customerid",
        "id % 400 AS employeeid",
        "'2021-03-09' AS orderdate",
    )
    datasets = {
        "a_orders": (NUM_LINES // 4, *order_exprs),
        "a_order_details": (
            NUM_LINES,
            "id DIV 4 AS orderid",
            product_expr,
            "id AS unitprice",
            "1 AS quantity",
            "0 AS discount",
        ),
        "a_customers": (500, "string(id) AS customerid"),
        "a_employees": (400, "id AS employeeid"),
        "a_products": (150, "id AS productid", "string(id) AS productname"),
    }
    raw_dir = tmp_path_factory.mktemp("sized")
    for name, (num_rows, *columns) in datasets.items():
        spark.range(0, num_rows, 1, 2).selectExpr(
            "id AS row_no", *columns
        ).write.parquet(f"{raw_dir}/{name}.parquet")
    return str(raw_dir)


def capture_job_plans(spark, job):
    """Run a job and return its result with the physical plans of that result and every DataFrame it materialized."""
    plans = []
    with inspecting_stored_frames(
        spark, lambda df: plans.append(get_physical_plan(df))
    ):
        result_df = job()
    return result_df, "\n".join([*plans, get_physical_plan(result_df)])


def get_shuffle_task_counts(plans, key_pattern):
    """Return the distinct task counts of shuffles whose partitioning keys match a regex."""
    return {
        int(count)
        for count in re.findall(
            rf"Exchange \w+\({key_pattern}, (\d+)\)", re.sub(r"#\d+L?", "", plans)
        )
    }


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_hot_keys_are_reduced_separately(spark):
    df = spark.range(NUM_LINES).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id DIV 8 END AS key"
    )
    groups = KeyGroups(df, ["key"])
    deduped_df = groups.reduce(
        df, lambda subset_df: keep_first(subset_df, ["key"], ["id"])
    )
    assert_same_rows(
        collect_rows(deduped_df),
        [(0, None), (1, -1), *((8 * key + 2, key) for key in range(NUM_LINES // 8))],
    )
    assert (
        max_partition_size(
            groups.reduce(df.repartition(NUM_TASKS), lambda subset_df: subset_df)
        )
        < ROWS_PER_TASK
    )


def test_large_batch_ranking_scales_task_count_and_skips_first_row_lookup(
    spark, zone, tmp_path
):
    raw = RawZone.at(spark, zone)
    totals_df, plans = capture_job_plans(
        spark, lambda: LiveSourceComparison(spark, str(tmp_path)).catch_up(raw)
    )
    assert (
        get_shuffle_task_counts(plans, "orderid, productid, source") == {NUM_TASKS}
        and "bit_or" not in plans
    )
    assert_same_rows(collect_rows(totals_df), collect_rows(compare_sources(raw)))


def test_large_merge_scales_task_count_for_join_and_row_numbering(
    spark, zone, tmp_path
):
    fact_table = IncrementalFactTable(spark, str(tmp_path))
    facts_df, plans = capture_job_plans(
        spark, lambda: fact_table.merge(RawZone.at(spark, zone)) or fact_table.read()
    )
    deduped_lines = [line for line in range(NUM_LINES) if line % 4 < 3]
    assert get_shuffle_task_counts(plans, "greatest.*?") == {
        len(deduped_lines) // ROWS_PER_TASK
    }
    assert get_shuffle_task_counts(plans, "source ASC.*?") == {NUM_TASKS}
    assert sorted(collect_rows(facts_df.select("fact_id", "unit_price"))) == list(
        enumerate(deduped_lines, 1)
    )


def test_large_master_table_sort_scales_task_count(spark, zone):
    master_df = master_table(spark, zone)
    assert max_partition_size(master_df) < 2 * ROWS_PER_TASK
    expected = [
        (line, str(line // 4 % 500), str(line // 4 % 50 * 3 + line % 4))
        for line in range(NUM_LINES)
    ]
    actual = collect_rows(master_df.select("row_no", "customerid", "productname"))
    assert sorted(actual) == [row for row in expected if row[0] % 4 < 3]


def test_order_lines_with_skewed_order_key_scale_task_count(spark):
    key_exprs = (
        "if(id % 4 = 0, id, 1) AS orderid",
        "if(id % 4 = 1, 1, id) AS productid",
    )
    df = spark.range(0, 4 * NUM_LINES, 1, 2).selectExpr(
        "id AS row_no", *key_exprs, "1 AS unitprice"
    )
    lines = OrderLines(RawZone.of(spark, {"a_order_details": df}))
    joined_df = lines.with_orders(spark.range(4 * NUM_LINES).toDF("orderid"))
    assert max_partition_size(joined_df) < 3 * ROWS_PER_TASK
    assert sorted(collect_rows(joined_df.select("row_no"))) == [
        (n,) for n in range(4 * NUM_LINES) if n == 1 or n % 4 != 1
    ]


def test_pair_aggregation_scales_task_count_for_frequent_and_rare_items(
    spark, monkeypatch
):
    monkeypatch.setattr("starmart.operators.pairs.VISITORS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr("starmart.operators.pairs.POPULAR_FROM", 100)
    baskets = [
        (-2, -1, basket_id % 1000, 1000 + basket_id % 700)
        for basket_id in range(NUM_LINES // 4)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df, plans = capture_job_plans(
        spark,
        lambda: frequent_pairs(create_small_df(spark, rows, "basket int, item int"), 3),
    )
    assert (
        NUM_TASKS in get_shuffle_task_counts(plans, "item_a, item_b")
        and max_partition_size(pairs_df) < 2 * ROWS_PER_TASK
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    assert_same_rows(
        collect_rows(pairs_df.select("item_a", "item_b", "shared")), expected
    )


def test_large_flat_source_batch_scales_task_count_for_row_numbering(
    spark, zone, tmp_path
):
    warehouse_dir = str(tmp_path)
    existing_fact_count = 3 * NUM_LINES // 4
    Star.plan(RawZone.at(spark, zone), by_source=True).write(warehouse_dir)
    key_exprs = (
        f"if(id < {NUM_LINES}, string(id DIV 4), 'none given') AS orderid",
        "string(id) AS productid",
    )
    batch = Dataset(spark.range(NUM_LINES + 1).selectExpr("id AS row_no", *key_exprs))
    source = FlatSource(spark, warehouse_dir, "b", f"{warehouse_dir}/sources/b")
    _, plans = capture_job_plans(spark, lambda: source.add(batch))
    assert NUM_TASKS in get_shuffle_task_counts(plans, "row_no ASC NULLS FIRST")
    added_df = (
        Star.read(spark, warehouse_dir)
        .facts.filter("source = 'b'")
        .select("fact_id", "bk_order_id")
    )
    assert sorted(collect_rows(added_df)) == [
        (existing_fact_count + line + 1, line // 4) for line in range(NUM_LINES)
    ]
    assert collect_rows(
        source.set_aside().select("row_no", "orderid", "productid")
    ) == [(NUM_LINES, "none given", str(NUM_LINES))]


def test_duplicate_key_audit_scales_task_count_for_large_table(spark, zone):
    audit_df, plans = capture_job_plans(
        spark, lambda: audit_duplicate_keys(RawZone.at(spark, zone))
    )
    assert get_shuffle_task_counts(plans, "orderid, productid") == {NUM_TASKS}
    dup_count = NUM_LINES // 4
    assert (
        "order_details",
        NUM_LINES,
        NUM_LINES - dup_count,
        dup_count,
        dup_count,
        0,
        dup_count,
    ) in collect_rows(audit_df)
