"""Tests for the number of times jobs scan and write their largest tables."""

import pytest

from starmart.plans.queries import profile_raw_zone, transform_raw_to_staging
from starmart.reports import queries as reports
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import consolidated_orders
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.queries import fact_sales
from starmart.warehouse.star import Star
from tests.comparison import assert_same_rows, collect_rows
from tests.query_runs import inspecting_stored_frames, get_physical_plan
from tests.sessions import session_settings


def count_scans(spark, job, dataset):
    """Count scans of a dataset across all physical plans a job executes, including the plan of its result."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(df):
        plans.append(get_physical_plan(df))

    def wrap_action(action):
        return lambda df: record_plan(df) or action(df)

    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), pytest.MonkeyPatch.context() as patch:
        for action in ("collect", "count", "isEmpty"):
            patch.setattr(df_class, action, wrap_action(getattr(df_class, action)))
        with inspecting_stored_frames(spark, record_plan):
            job().collect()
    return sum(plan.count(f"/{dataset}.parquet") for plan in plans)


@pytest.mark.parametrize(
    "report",
    [reports.kpi_summary, reports.employee_delivery, reports.revenue_cube_for_year],
)
def test_report_scans_orders_once(spark, odd_zone, report):
    assert count_scans(spark, lambda: report(spark, odd_zone), "sql_orders") == 1


def test_full_profile_scans_order_lines_four_times(spark, small_zone, tmp_path):
    assert (
        count_scans(
            spark,
            lambda: profile_raw_zone(spark, small_zone, str(tmp_path)),
            "access_order_details",
        )
        == 4
    )
    first_lines = (
        spark.read.parquet(f"{small_zone}/access_order_details.parquet")
        .orderBy("row_no")
        .take(3)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/order_details_preview.parquet").collect()
        == first_lines
    )


def test_order_lines_from_other_years_are_filtered_at_scan(spark, small_zone):
    raw = RawZone.at(spark, small_zone)
    orders_df = (
        consolidated_orders(raw).filter("year(order_ts) = 2022").select("orderid")
    )
    assert (
        OrderLines(raw, orders=orders_df).rows.count()
        == OrderLines(raw).with_orders(orders_df).count()
        > 0
    )


def test_transform_writes_fact_table_once(spark, small_zone):
    written_columns = []
    with inspecting_stored_frames(spark, lambda df: written_columns.append(df.columns)):
        transform_raw_to_staging(spark, small_zone)
    assert sum("quantity" in columns for columns in written_columns) == 1


def test_fact_row_counts_reuse_sort_exchange(spark, small_zone):
    facts_df = fact_sales(spark, small_zone)
    facts_df.collect()
    reused_exchanges = [
        line
        for line in get_physical_plan(facts_df).splitlines()
        if "ReusedExchange" in line
    ]
    assert any("_range" in line for line in reused_exchanges)


def test_reading_single_year_prunes_other_fact_partitions(spark, small_zone, tmp_path):
    star = Star.build(RawZone.at(spark, small_zone))
    star.write(str(tmp_path))
    for other_year_file in (tmp_path / "FactSales.parquet").glob("*=2021/*.parquet"):
        # Deliberately corrupt the file so the read fails unless its partition is pruned.
        other_year_file.write_text("not Parquet")
    facts_df = Star.read(spark, str(tmp_path), 2022).facts
    assert facts_df.dtypes == star.facts.dtypes
    assert_same_rows(
        collect_rows(facts_df),
        collect_rows(star.facts.filter("sk_date div 10000 = 2022")),
    )
