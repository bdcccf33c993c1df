"""Check that streaming tables converge to the same result regardless of batching, arrival order and crashes."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.csv_files import write_csv
from starmart.sources.raw_zone import RawZone
from starmart.sql_statements import standalone_sql
from starmart.streaming.landing import LandedLines
from starmart.streaming.orders import LiveDailyDelivery, LiveOrders
from starmart.streaming.sales import LiveFacts, LiveMonthlyRevenue
from starmart.warehouse.consolidation import consolidated_orders
from starmart.warehouse.star import build_clients_and_roster
from tests.comparison import assert_matches_sql, assert_same_rows

LIVE_TABLES = {
    "stream_consolidate_orders": lambda raw, table_dir: LiveOrders(
        raw.spark, table_dir
    ),
    "stream_daily_delivery": lambda raw, table_dir: LiveDailyDelivery(
        raw.spark, table_dir
    ),
    "stream_fact_sales": lambda raw, table_dir: LiveFacts(
        raw.spark, table_dir, *build_clients_and_roster(raw)
    ),
    "stream_monthly_revenue": lambda raw, table_dir: LiveMonthlyRevenue(
        raw.spark, table_dir, consolidated_orders(raw)
    ),
}


def crash_before_next_commit(table, inbox):
    """Simulate a crash after a micro-batch writes its output but before Spark commits it to the checkpoint."""
    apply_batch = table.apply_batch

    def apply_batch_and_fail(batch_df, version):
        apply_batch(batch_df, version)
        raise RuntimeError("simulated crash")

    table.apply_batch = apply_batch_and_fail
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        table.catch_up(inbox, files_per_batch=1)


def copy_to_inbox(raw_dir, inbox, pattern):
    for file in Path(raw_dir).glob(pattern):
        (inbox / file.parent.name).mkdir(parents=True, exist_ok=True)
        shutil.copy(file, inbox / file.parent.name)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_streaming_matches_batch_result_after_restarts_and_crash(
    spark, odd_zone, tmp_path, name
):
    def open_table():
        return LIVE_TABLES[name](RawZone.at(spark, odd_zone), f"{tmp_path}/live")

    inbox = tmp_path / "inbox"
    copy_to_inbox(odd_zone, inbox, "*/part-1.parquet")
    assert not open_table().catch_up(RawZone.at(spark, str(inbox))).isEmpty()
    copy_to_inbox(odd_zone, inbox, "sql_*/part-0.parquet")
    crash_before_next_commit(open_table(), RawZone.at(spark, str(inbox)))
    copy_to_inbox(odd_zone, inbox, "access_*/part-0.parquet")
    assert_matches_sql(
        open_table().catch_up(RawZone.at(spark, str(inbox))),
        standalone_sql(name),
        odd_zone,
    )


def test_csv_order_lines_are_ingested_exactly_once_after_crash(
    spark, odd_zone, tmp_path
):
    raw = RawZone.at(spark, odd_zone)
    for name, df in raw.datasets("order_details").items():
        write_csv(df.repartition(3, "row_no"), f"{tmp_path}/inbox/{name}")
    inbox = RawZone.at(spark, f"{tmp_path}/inbox")
    crash_before_next_commit(LandedLines(spark, f"{tmp_path}/live"), inbox)

    table = LandedLines(spark, f"{tmp_path}/live")
    counts = table.catch_up(inbox, files_per_batch=1).collect()
    expected = table.arrivals(raw).collect()
    assert_same_rows(table.lines().collect(), expected)
    assert len(counts) == 10
    for source, column, row_count, null_count in counts:
        values = [row[column] for row in expected if row.source == source]
        assert (row_count, null_count) == (len(values), values.count(None))


def test_running_query_picks_up_new_files(spark, odd_zone, tmp_path):
    copy_to_inbox(odd_zone, tmp_path / "inbox", "*_orders.parquet/part-0.parquet")
    table = LiveOrders(spark, f"{tmp_path}/live")
    query = table.follow(RawZone.at(spark, f"{tmp_path}/inbox"), every="1 second")
    try:
        query.processAllAvailable()
        for file in Path(odd_zone).glob("*_orders.parquet/part-1.parquet"):
            (tmp_path / "inbox" / file.parent.name / file.name).hardlink_to(file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), standalone_sql("consolidate_orders"), odd_zone)


def test_streaming_fails_when_source_dataset_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="LiveOrders"):
        LiveOrders(spark, f"{tmp_path}/live").catch_up(
            RawZone.at(spark, f"{tmp_path}/mistyped")
        )
