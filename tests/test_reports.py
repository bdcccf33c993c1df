"""Tests for report period filters, sort order and edge cases, using the raw zone and a persisted warehouse."""

import pytest
from pyspark.sql.functions import collect_list, sort_array

from starmart.catalog import get_all_queries
from starmart.plans.dashboard import PANELS, panel
from starmart.reports import clients, cube, delivery
from starmart.reports.sales import ALL_YEARS, RawSales, WarehouseSales
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.star import Star
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import line, make_raw_zone


@pytest.fixture(scope="module")
def stored(spark, odd_zone, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    Star.build(RawZone.at(spark, odd_zone)).write(warehouse_dir)
    return Star.read(spark, warehouse_dir)


@pytest.fixture(scope="module")
def sales(stored):
    return WarehouseSales(stored, shared=True)


def make_zone_with_order_dates(spark, *dates):
    orders = [(order_id, None, None, date, None) for order_id, date in enumerate(dates)]
    return make_raw_zone(
        spark,
        a_orders=orders,
        a_order_details=[line(order_id) for order_id in range(len(dates))],
    )


@pytest.mark.parametrize("report", [clients.client_revenue_concentration])
def test_warehouse_report_matches_raw_zone_report(spark, odd_zone, sales, report):
    assert_same_rows(
        collect_rows(report(sales)),
        collect_rows(report(RawSales(RawZone.at(spark, odd_zone)))),
    )


@pytest.mark.parametrize(
    "report",
    [
        delivery.kpi_summary,
        delivery.employee_delivery,
        delivery.client_delivery,
        delivery.region_delivery_hierarchy,
    ],
)
def test_single_period_report_matches_filtered_full_report(sales, report):
    all_rows = report(sales).collect()
    for period in (ALL_YEARS, 2023, 1900):
        assert_same_rows(
            report(sales, period).collect(),
            [row for row in all_rows if row.period == str(period)],
        )


@pytest.mark.parametrize("report", [delivery.delivery_timeline_by_year])
@pytest.mark.parametrize("year", [2023, 2022])
def test_single_year_report_matches_filtered_full_report(sales, report, year):
    assert report(sales, year).collect() == [
        row for row in report(sales).collect() if row.year == year
    ]


def test_year_filter_is_pushed_down_to_fact_table_scan(stored, capsys):
    panel(stored, "kpis", 2023).explain("formatted")
    assert (
        "GreaterThanOrEqual(sk_date,20230000)"
        in capsys.readouterr().out.partition("FactSales")[2].splitlines()[1]
    )


@pytest.mark.parametrize("name", PANELS)
def test_panel_returns_rows_with_and_without_year_filter(stored, name):
    assert panel(stored, name).first() and panel(stored, name, 2023).first()


def test_unknown_clients_are_included_only_when_requested(spark):
    sales = RawSales(make_zone_with_order_dates(spark, "2021-01-15"))
    assert delivery.client_delivery(sales, 2021).isEmpty()
    assert (
        delivery.client_delivery(sales, 2021, include_unknown=True).first().company_name
        == "Unknown Client"
    )


def test_top_ten_client_ties_are_broken_alphabetically(spark):
    names = "KJIHGFEDCBA"
    raw = make_raw_zone(
        spark,
        a_customers=[(name, name, None, None) for name in names],
        a_orders=[
            (order_id, name, None, f"{2020 + order_id % 2 * 2}-05-05", None)
            for order_id, name in enumerate(names)
        ],
        a_order_details=[line(order_id) for order_id in range(len(names))],
    )
    layers_df = (
        cube.revenue_cube(RawSales(raw))
        .groupBy("company_name")
        .agg(sort_array(collect_list("layer")))
    )
    assert dict(layers_df.collect()) == {
        name: ["gap", "gap", "sales"] for name in "ABCDEFGHIJ"
    }


def nulls_last_sort_key(*values):
    return [(value is None, value or "") for value in values]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("dim_date", lambda row: row.full_date),
        ("employee_delivery", lambda row: (row.period, row.orders)),
        ("delivery_timeline_by_year", lambda row: (row.year, row.month)),
        (
            "territory_assignments",
            lambda row: nulls_last_sort_key(
                row.employee_name, row.region, row.territory
            ),
        ),
        ("missing_values", lambda row: (row.table_name, -row.missing_pct)),
        ("orders_per_employee", lambda row: (row.table_name, -row.orders)),
        ("products_per_category", lambda row: -row.products),
    ],
)
def test_reports_have_expected_sort_order(cluster_like, odd_zone, name, order):
    rows = get_all_queries()[name](cluster_like, odd_zone).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)
