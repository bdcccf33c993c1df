"""Tests for reports, merges and streams over CSV extracts without row numbers. All file contents are synthetic."""

import pytest

from starmart.incremental.facts import IncrementalFactTable
from starmart.plans.extract import extract_matched
from starmart.plans.merge import merge
from starmart.reports.delivery import employee_delivery, kpi_summary
from starmart.reports.sales import RawSales
from starmart.sources.raw_zone import RawZone, ReadOptions
from starmart.sources.systems import ExportFolder
from starmart.streaming.orders import LiveOrders
from starmart.streaming.sales import LiveFacts
from starmart.warehouse.star import build_clients_and_roster
from tests.comparison import assert_same_rows, collect_rows
from tests.test_raw_zone import write_files

ORDERS = "orderid,employeeid,orderdate,shippeddate\n"
ORDER_LINES_HEADER = "orderid,productid,unitprice,quantity,discount\n"
RULES = ReadOptions(null_values=["NULL"], guess_dates=True)


@pytest.fixture
def two_systems(tmp_path):
    """Write extracts for two source systems that both use order ID 1 and employee ID 1."""
    files = {
        "raw/a_orders.csv": f"{ORDERS}1,1,9 March 2021,NULL\n",
        "raw/a_order_details.csv": f"{ORDER_LINES_HEADER}1,1,10,1,0\n",
        "raw/a_employees.csv": "employeeid,firstname\n1,Ada\n",
        "raw/b_orders.csv": f"{ORDERS}1,1,2022-01-05,2022-01-06\n",
        "raw/b_order_details.csv": f"{ORDER_LINES_HEADER}1,1,7,1,0\n",
        "raw/b_employees.csv": "employeeid,firstname\n1,Bo\n",
    }
    return f"{write_files(tmp_path, files)}/raw"


def test_reports_apply_read_options_and_separate_sources_only_when_requested(
    spark, two_systems
):
    default_sales = RawSales(RawZone.at(spark, two_systems))
    assert collect_rows(
        kpi_summary(default_sales).select("period", "revenue", "delivered")
    ) == [("All Years", 10, 1)]
    sales = RawSales(RawZone.at(spark, two_systems, rules=RULES), by_source=True)
    kpis = kpi_summary(sales).select("period", "revenue", "delivered")
    assert_same_rows(
        collect_rows(kpis), [("All Years", 17, 1), ("2021", 10, 0), ("2022", 7, 1)]
    )
    assert collect_rows(employee_delivery(sales, 2022)) == [
        ("2022", "Bo", "Delivered", 1)
    ]


def test_merges_and_streams_apply_read_options_and_separate_sources(
    spark, two_systems, tmp_path
):
    raw = RawZone.at(spark, two_systems, rules=RULES)
    fact_table = IncrementalFactTable(spark, f"{tmp_path}/stored", by_source=True)
    fact_table.merge(raw)
    live_facts = LiveFacts(
        spark,
        f"{tmp_path}/live",
        *build_clients_and_roster(raw, by_source=True),
        by_source=True,
    ).catch_up(raw)
    expected = [("a", 20210309, 10, "Not Delivered"), ("b", 20220105, 7, "Delivered")]
    for facts in (fact_table.read(), live_facts):
        assert_same_rows(
            collect_rows(
                facts.select("source", "sk_date", "total_amount", "delivery_status")
            ),
            expected,
        )
    assert_same_rows(
        collect_rows(live_facts.select("source", "sk_employee")), [("a", 1), ("b", 2)]
    )


@pytest.mark.parametrize("through_extract", [False, True])
def test_earlier_batch_takes_precedence_regardless_of_line_number(
    spark, tmp_path, through_extract
):
    batches = {
        "first": "1,1,10,1,0\n1,2,10,1,0\n",
        "second": "1,2,99,1,0\n1,1,99,1,0\n1,3,99,1,0\n",
    }
    for name, lines in batches.items():
        files = {
            f"{name}/a_orders.csv": f"{ORDERS}1,1,,\n",
            f"{name}/a_order_details.csv": ORDER_LINES_HEADER + lines,
        }
        folder = f"{write_files(tmp_path, files)}/{name}"
        if through_extract:
            extract_matched(spark, ExportFolder("a", folder), folder := f"{folder}-raw")
        changes = merge(RawZone.at(spark, folder), f"{tmp_path}/merged")
    assert_same_rows(
        collect_rows(changes),
        [("FactSales", "unchanged", 2), ("FactSales", "inserted", 1)],
    )
    facts = (
        IncrementalFactTable(spark, f"{tmp_path}/merged/FactSales")
        .read()
        .select("fact_id", "productid", "unit_price")
    )
    assert_same_rows(collect_rows(facts), [(1, 1, 10), (2, 2, 10), (3, 3, 99)])


def test_stream_ranks_rows_by_file_name_and_line_regardless_of_arrival_order(
    spark, tmp_path
):
    stream = LiveOrders(spark, f"{tmp_path}/live")
    for name, rows in {
        "2.csv": "1,21,,\n2,22,,\n2,23,,\n",
        "3.csv": "2,31,,\n",
        "1.csv": "3,11,,\n1,12,,\n",
    }.items():
        write_files(tmp_path, {f"a_orders/{name}": ORDERS + rows})
        orders = stream.catch_up(RawZone.at(spark, str(tmp_path)))
    assert_same_rows(
        collect_rows(orders.select("orderid", "employeeid")),
        [(1, 12), (2, 22), (3, 11)],
    )
