"""Tests for SCD Type 2 client history and point-in-time sales against a Python reference on the sample tables."""

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.execution import create_small_df
from starmart.incremental.history import ClientHistory
from starmart.incremental.queries import client_history, point_in_time_sales
from starmart.warehouse.queries import consolidate_orders, fact_sales
from tests.comparison import assert_same_rows, collect_rows

VALUES = ("companyname", "city", "country", "region")


@pytest.fixture(scope="module")
def versions(medium_zone):
    """Build each client's expected versions by replaying the extracts in date order."""
    extracts = defaultdict(dict)
    versions_by_client = defaultdict(list)
    for row in (
        pq.read_table(f"{medium_zone}/customer_extracts.parquet")
        .sort_by("row_no")
        .to_pylist()
    ):
        if row["extract_date"] and (key := (row["customerid"] or "").strip().upper()):
            extracts[row["extract_date"]].setdefault(
                key, [row[name] for name in VALUES]
            )
    for extract_date, snapshot in sorted(extracts.items()):
        for key in {*versions_by_client, *snapshot}:
            history = versions_by_client[key]
            if (
                history
                and history[-1][7] is None
                and history[-1][2:6] != snapshot.get(key)
            ):
                history[-1][7:] = extract_date, (
                    "changed" if key in snapshot else "removed"
                )
            if key in snapshot and (not history or history[-1][7]):
                history.append(
                    [key, len(history) + 1, *snapshot[key], extract_date, None, None]
                )
    return dict(versions_by_client)


def test_full_and_incremental_history_match_reference(
    spark, medium_zone, versions, tmp_path
):
    expected = [version for history in versions.values() for version in history]
    assert_same_rows(collect_rows(client_history(spark, medium_zone)), expected)
    extracts = spark.read.parquet(f"{medium_zone}/customer_extracts.parquet")
    for year in (2019, 2019, 2022):
        ClientHistory(spark, str(tmp_path)).extend(
            extracts.filter(F.year("extract_date") <= year)
        )
    assert_same_rows(
        collect_rows(client_history(spark, medium_zone, str(tmp_path))), expected
    )


def test_history_closes_version_of_missing_client_and_rejects_older_extract(
    spark, tmp_path
):
    def make_extracts(*rows):
        df = create_small_df(
            spark,
            [(n, date(2021, 1, day), key) for n, (day, key) in enumerate(rows)],
            schema,
        )
        return df.withColumns(dict.fromkeys(VALUES, lit(None).cast("string")))

    schema = "row_no bigint, extract_date date, customerid string"
    history = ClientHistory(spark, str(tmp_path))
    history.extend(make_extracts())
    assert history.read().isEmpty()
    history.extend(make_extracts((2, "a"), (3, " A"), (4, " "), (5, "A")))
    actual = history.read().select(
        "version", F.day("valid_from"), F.day("valid_to"), "end_reason"
    )
    assert_same_rows(collect_rows(actual), [(1, 2, 4, "removed"), (2, 5, None, None)])
    with pytest.raises(ValueError, match="older than the history"):
        history.extend(make_extracts((1, "A")))


def test_sales_join_to_client_version_valid_on_order_date(spark, medium_zone, versions):
    orders = {
        order.orderid: order
        for order in consolidate_orders(spark, medium_zone).collect()
    }
    expected = []
    for fact in (
        fact_sales(spark, medium_zone)
        .select("fact_id", "bk_order_id", "sk_date", "total_amount")
        .collect()
    ):
        key, order_ts = (
            orders[fact.bk_order_id].customerid,
            orders[fact.bk_order_id].order_ts,
        )
        valid_versions = [
            v[1:6]
            for v in versions.get(key, [])
            if order_ts and v[6] <= order_ts.date() < (v[7] or date.max)
        ]
        reasons = {
            "unknown client": key not in versions,
            "undated": not order_ts,
            "not listed": not valid_versions,
        }
        status = next(
            (reason for reason, applies in reasons.items() if applies), "matched"
        )
        expected.append(
            (*fact, key, *(valid_versions[0] if valid_versions else [None] * 5), status)
        )
    assert_same_rows(collect_rows(point_in_time_sales(spark, medium_zone)), expected)
    assert len({row[-1] for row in expected}) == 4
