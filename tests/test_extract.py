"""Tests for JDBC extraction, using an in-memory Derby database in the driver JVM."""

from contextlib import closing
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.plans.extract import (
    extract_listed,
    extract_matched,
    extraction_report,
    match_table,
)
from starmart.sources import systems
from starmart.sources.raw_zone import RawZone
from starmart.sources.systems import Database
from tests.comparison import assert_same_rows, collect_rows

CLUSTERED_IDS = [*range(-5, 25), *range(3_000_000_000, 3_000_000_030), None, None]


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    ids = ", ".join(
        f"({'NULL' if order_id is None else order_id})" for order_id in CLUSTERED_IDS
    )
    statements = [
        'CREATE TABLE "Order Details" ("Order ID" BIGINT, "Note" VARCHAR(20))',
        """INSERT INTO "Order Details" VALUES (1, ' 007 '), (1, ' 007 '), (NULL, '')""",
        'CREATE TABLE "ORDERS" ("Order ID" BIGINT)',
        f'INSERT INTO "ORDERS" VALUES {ids}',
        'CREATE TABLE "Region" ("Name" VARCHAR(20))',
        'CREATE VIEW "Customers" AS SELECT * FROM "Region"',
    ]
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(
            "jdbc:derby:memory:shop;create=true"
        )
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return "jdbc:derby:memory:shop"


def test_extraction_continues_after_table_failure(spark, url, tmp_path):
    raw_dir = str(tmp_path)
    for _ in range(2):
        results = extract_listed(
            spark,
            Database("shop", url),
            raw_dir,
            ["shippers", "Order Details", "Region"],
        )
    report = extraction_report(spark, raw_dir, results).select(
        "status", "dataset", "row_count"
    )
    expected = [
        ("failed", None, None),
        ("extracted", "shop_order_details", 3),
        ("extracted", "shop_region", 0),
    ]
    assert_same_rows(collect_rows(report), expected)
    extracted_df = RawZone.at(spark, raw_dir).open("shop_order_details").rows
    assert_same_rows(
        collect_rows(extracted_df), [(1, " 007 "), (1, " 007 "), (None, None)]
    )


def test_matches_catalog_tables_by_normalized_name(spark, url, tmp_path):
    results = extract_matched(
        spark,
        Database("shop", url),
        str(tmp_path),
        ["orderdetails", "Orders", "Customers"],
    )
    matches = [(result.status, result.matched_name) for result in results]
    assert matches == [
        ("extracted", "Order Details"),
        ("extracted", "ORDERS"),
        ("not found", None),
    ]


def test_match_table_skips_system_tables_and_prefers_exact_match():
    assert match_table("msys orders", ["MSysOrders"]) is None
    assert match_table("Orders", ["ORDERS", "Orders", "orders"]) == "Orders"


def test_unreachable_source_is_reported_and_skipped(spark, url, tmp_path):
    results = extract_listed(
        spark, Database("gone", f"{url}-gone"), str(tmp_path), ["Orders"]
    )
    assert [result.status for result in results] == [
        "unreachable"
    ] and "not found" in results[0].error
    assert not list(tmp_path.iterdir())


def test_parallel_read_of_clustered_ids_bounds_partition_size_and_keeps_all_rows(
    spark, url
):
    orders = (
        Database("shop", url, schema="APP", rows_per_task=10).read(spark, "ORDERS").rows
    )
    assert_same_rows(collect_rows(orders), [(order_id,) for order_id in CLUSTERED_IDS])
    assert (
        max(
            count for _, count in orders.groupBy(spark_partition_id()).count().collect()
        )
        <= 10
    )


@pytest.mark.parametrize(
    ("table", "column", "keys", "measured_once"),
    [
        ("NUMBERED", '"row_no" BIGINT', [*range(1, 61), None], True),
        (
            "GAPS",
            "ID BIGINT PRIMARY KEY",
            [key for key in range(-30, 60) if key % 3],
            True,
        ),
        ("CLUSTERS", "ID BIGINT PRIMARY KEY", CLUSTERED_IDS[:-2], False),
        ("NUMBERED_TWICE", '"row_no" BIGINT', [*range(30)] * 2, False),
        ("NO_KEY", "ID BIGINT", [*range(10)] * 5 + [60], False),
    ],
)
def test_only_dense_unique_keys_are_partitioned_in_a_single_scan(
    spark, url, table, column, keys, measured_once
):
    values = ", ".join(f"({'NULL' if key is None else key})" for key in keys)
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(f"CREATE TABLE SPLITS.{table} ({column})")
        connection.createStatement().execute(
            f"INSERT INTO SPLITS.{table} VALUES {values}"
        )
    with patch.object(systems, "_spans", wraps=systems._spans) as spans_spy:
        df = (
            Database("shop", url, schema="SPLITS", rows_per_task=10)
            .read(spark, table)
            .rows
        )
    assert (spans_spy.call_count == 1) == measured_once
    assert_same_rows(collect_rows(df), [(key,) for key in keys])
    assert (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        <= 10
    )
