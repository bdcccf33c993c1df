"""Tests for reports and audits on small datasets with hand-calculated results. All data is synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.catalog import get_all_queries
from starmart.sources.raw_zone import parse_table_name
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import SCHEMAS, line

COLUMNS = {**SCHEMAS, "products": "productid bigint, listprice string, category string"}


@pytest.fixture
def run(spark, tmp_path):
    """Write rows to a raw zone and query it. ``extra_cols`` adds columns per dataset; short rows are null-padded."""

    def run_query(query, extra_cols=None, **datasets):
        for name, rows in datasets.items():
            columns = [
                "row_no bigint",
                COLUMNS[parse_table_name(name)],
                *([extra_cols[name]] if name in (extra_cols or {}) else []),
            ]
            schema = to_arrow_schema(StructType.fromDDL(", ".join(columns)))
            records = [
                dict(zip(schema.names, (row_no, *row)))
                for row_no, row in enumerate(rows)
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return get_all_queries()[query](spark, str(tmp_path))

    return run_query


def sales(*records):
    """Build a single-line order for each (customer, employee, date, amount) record."""
    return {
        "a_orders": [
            (order_id, *header) for order_id, (*header, _) in enumerate(records)
        ],
        "a_order_details": [
            line(order_id, record[-1]) for order_id, record in enumerate(records)
        ],
    }


def check(df, *expected):
    assert_same_rows(collect_rows(df), expected)


def test_shipper_delivery_excludes_negative_lead_times_and_null_shippers(run):
    orders = [
        (1, None, None, "2021-01-01", "2021-01-02", 1, "5"),
        (2, None, None, "2021-01-01", "2021-01-05", 1, None),
        (3, None, None, "2021-01-09", "2021-01-05", 1, "2"),
        (4, None, None, "2021-01-01", " ", 1, "1"),
        (4, None, None, "2021-01-01", "2021-03-01", 1, "100"),
        (5, None, None, "2021-01-01", None, 2, None),
        (6, None, None, "2021-01-01", "2021-01-02", None, "9"),
    ]
    result_df = run(
        "shipper_delivery",
        {"a_orders": "shipperid bigint, shippingfee string"},
        a_orders=orders,
    )
    check(
        result_df, ("a", 1, 4, 3, 75.0, 2.5, 2.5, 8), ("a", 2, 1, 0, 0.0, None, None, 0)
    )


def test_backlog_fills_date_gaps_and_closes_invalid_shipments_on_order_date(run):
    dates = [
        ("2021-01-01", "2021-01-04"),
        ("2021-01-01", None),
        ("2021-01-02", "sent"),
        ("2021-01-02", "2020-12-01"),
    ]
    orders = [
        (order_id, None, None, *pair)
        for order_id, pair in enumerate([*dates, ("junk", "2021-02-01")])
    ]
    expected = [(1, 2, 0, 2), (2, 2, 2, 2), (3, 0, 0, 2), (4, 0, 1, 1)]
    check(
        run("open_order_backlog", a_orders=orders),
        *((date(2021, 1, day), *counts) for day, *counts in expected),
    )


STAFF = {
    "a_employees": [(1,), (2,), (3,)],
    "a_employeeterritories": [
        (1, "01"),
        (1, "01"),
        (2, "01"),
        (1, "02"),
        (9, "03"),
        (3, "1"),
    ],
    "a_territories": [
        ("01", "Vale ", 1),
        ("02", "Hill", 1),
        ("03", "Moor", 1),
        ("1", "Bay", 2),
        ("04", "Lost", 7),
    ],
    "a_region": [(1, "North  "), (2, "South"), (3, " "), (1, "Later")],
}


def test_order_is_attributed_to_every_employee_territory(run):
    shipments = [(1, "2021-01-11"), (1, None), (2, "2021-01-14"), (2, "2021-01-01")]
    orders = [
        (order_id, None, employee, "2021-01-10", day)
        for order_id, (employee, day) in enumerate(shipments)
    ]
    check(
        run("territory_delivery_efficiency", a_orders=orders, **STAFF),
        ("01", "Vale", "North", 4, 3, 75.0, 2.5, 2.5),
        ("02", "Hill", "North", 2, 1, 50.0, 1.0, 1.0),
        ("1", "Bay", "South", 0, 0, None, None, None),
    )


def test_coverage_counts_only_known_employees_and_keeps_empty_regions(run):
    expected = [
        (1, "North", 3, 1, 1, 1, 2),
        (2, "South", 1, 0, 1, 0, 1),
        (3, None, 0, 0, 0, 0, 0),
    ]
    check(run("territory_coverage", **STAFF), *expected)


PURCHASES = {
    "a_customers": [("A", "Same"), ("B", "Same")],
    **sales(
        ("A", None, "2021-01-01", 10),
        ("a ", None, "2021-01-01", 20),
        ("A", None, "2021-01-11", 30),
        ("A", None, "2021-03-03", -20),
        ("A", None, "junk", 999),
        ("B", None, "2021-01-31", "junk"),
        ("gone", None, "2025-01-01", 999),
    ),
}


def test_purchase_intervals_use_distinct_dates(run):
    check(
        run("client_purchase_patterns", **PURCHASES),
        ("A", date(2021, 1, 1), date(2021, 3, 3), 0, 4, 40, 10.0, 30.5),
        ("B", date(2021, 1, 31), date(2021, 1, 31), 31, 1, 0, 0.0, None),
    )


def test_cohorts_keep_months_without_buyers(run):
    expected = [
        ("2021-01", 0, 2, 2, 100.0, 60),
        ("2021-01", 1, 2, 0, 0.0, 0),
        ("2021-01", 2, 2, 1, 50.0, -20),
    ]
    check(run("client_cohort_retention", **PURCHASES), *expected)


def test_trailing_revenue_uses_twelve_month_window(run):
    datasets = sales(("A", None, "2021-01-31", 10), ("A", None, "2022-01-01", -3))
    inactive_months = [
        ("A", f"2021-{month:02}", 0, 0, 10, 10) for month in range(2, 13)
    ]
    result_df = run("client_monthly_revenue", a_customers=[("A",)], **datasets)
    check(
        result_df,
        ("A", "2021-01", 1, 10, 10, 10),
        *inactive_months,
        ("A", "2022-01", 1, -3, -3, 7),
    )


def test_category_revenue_ignores_case_and_null_list_prices(run):
    result_df = run(
        "revenue_by_category",
        a_orders=[(1, None, None, "2021-01-01"), (2, None, None, "junk")],
        a_order_details=[
            (1, 1, "8", "2", "0.5"),
            line(1, 5, 2),
            (1, 3, None, "4", "0"),
            line(1, 3, 9),
            line(2),
        ],
        a_products=[(1, "10", "Tea"), (2, None, " tea"), (3, "7", "TEA")],
    )
    check(
        result_df,
        (2021, "TEA", 3, 7, 13, 20, 40.0),
        (2021, "Unknown", 1, 1, 3, 0, None),
    )


def test_top_five_customers_use_unnormalized_ids(run):
    orders = [
        (1, customer)
        for customer in ["b", "b", "b", "B", "B", "a", "a", "e", "d", "c", "", None]
    ]
    top_customers = [("b", 3), ("B", 2), ("a", 2), ("c", 1), ("d", 1)]
    expected = [
        ("a_orders", rank, *entry, 10 / 6, 1.5, 3)
        for rank, entry in enumerate(top_customers, 1)
    ]
    check(run("orders_per_customer", a_orders=orders), *expected)


RAW_SHIPMENTS = {
    "a_orders": [
        (1, None, 1, None, " "),
        (1, None, 1, None, ""),
        (None, None, 2, None, None),
        (2, None, None),
    ],
    "b_orders": [(1, None, 1, None, "sent")],
}


def test_raw_delivery_share_treats_whitespace_ship_date_as_delivered(run):
    check(
        run("delivery_share", **RAW_SHIPMENTS),
        ("a_orders", "Delivered", 1, 25.0),
        ("a_orders", "Not Delivered", 3, 75.0),
        ("b_orders", "Delivered", 1, 100.0),
    )


def test_delivery_pivot_fills_zeros_and_excludes_null_employees(run):
    expected = [("a_orders", 1, 1, 1), ("a_orders", 2, 0, 1), ("b_orders", 1, 1, 0)]
    check(run("employee_delivery_pivot", **RAW_SHIPMENTS), *expected)


def test_reports_only_warehouse_columns_with_missing_values(run):
    customers = [("A", "Firm", None, "Norland"), ("B", "", "Oakby", "Norland")]
    datasets = sales(("A", None, "2021-01-01", 1), *[("gone", None, "junk", 1)] * 3)
    check(
        run("warehouse_missing_values", a_customers=customers, **datasets),
        ("DimClient", "city", 1, 50.0),
        ("DimClient", "company_name", 1, 50.0),
        ("FactSales", "sk_client", 3, 75.0),
        ("FactSales", "sk_employee", 4, 100.0),
    )


def test_foreign_keys_resolve_across_sources(run):
    result_df = run(
        "raw_reference_check",
        a_orders=[(1, " a", 1), (1, "x", 9), (2, "X", None), (None, " ", 8)],
        a_order_details=[line(1), line(7, 1, 2), line(7, 1, None), line(None)],
        b_customers=[("A",)],
        b_products=[(1,)],
        **STAFF,
    )
    check(
        result_df,
        ("a_orders", "customerid", 4, 1, 2, 1),
        ("a_orders", "employeeid", 4, 1, 2, 2),
        ("a_order_details", "orderid", 4, 1, 2, 1),
        ("a_order_details", "productid", 4, 1, 1, 1),
        ("a_employeeterritories", "employeeid", 6, 0, 1, 1),
        ("a_employeeterritories", "territoryid", 6, 0, 0, 0),
        ("a_territories", "regionid", 5, 0, 1, 1),
    )


def test_reconciliation_assigns_one_outcome_per_line_and_checks_duplicates_first(run):
    result_df = run(
        "reconcile_lines_to_fact",
        b_orders=[(1,)],
        a_order_details=[
            line(1, 10),
            line(1, 20),
            line(None, 1),
            line(None, 2),
            line(5, "junk"),
        ],
        b_order_details=[line(1, 40), line(1, 80, product=2)],
    )
    expected_source_a = [
        ("a", "loaded", 1, 0, 10),
        ("a", "repeated", 2, 0, 22),
        ("a", "no_order", 2, 1, 1),
    ]
    check(
        result_df,
        *expected_source_a,
        ("b", "repeated", 1, 0, 40),
        ("b", "loaded", 1, 0, 80),
    )


def test_clients_match_transitively_by_phone_and_name(run):
    result_df = run(
        "match_clients_across_sources",
        {"a_customers": "phone string", "b_customers": "business_phone string"},
        a_customers=[
            ("C", "Oak", "Elmby", None, "(555) 010-2"),
            ("D", "Öak", "Elmby", None, "555-010"),
            ("F", " "),
        ],
        b_customers=[
            ("B", "Ash", "Firby", None, "555.0102"),
            ("A", " ASH", "firby", None, "555010"),
            ("E", " "),
        ],
    )
    check(
        result_df,
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
        ("F", "F", 1),
    )


def test_business_rules_count_deduplicated_rows_and_handle_boundary_values(run):
    orders = [
        (1, "A", 1, "2021-01-02 10:00:00", "2021-01-02"),
        (1, None, None, "junk", "junk"),
        (2, " ", 1, "2021-01-02", "2021-01-01"),
        (3, "A", None, "junk", "sent"),
        (4, "A", 1, None, None),
    ]
    lines = [
        (1, 1, "5", "-1", "0"),
        (1, None, "0", "0", "1"),
        (1, 2, None, "1", "0.99"),
        (1, 3, "-1", "1", None),
    ]
    order_violations = dict(
        no_customer=1, no_employee=1, unreadable_order_date=2, unreadable_shipped_date=1
    )
    line_violations = dict(
        no_product=1,
        no_amount=2,
        zero_quantity=1,
        price_not_positive=2,
        discount_out_of_range=1,
    )
    counts = {
        "orders": order_violations | {"shipped_before_ordered": 1},
        "order_details": line_violations,
    }
    expected = [
        (table, "a", rule, 4, n, 25.0 * n)
        for table, rules in counts.items()
        for rule, n in rules.items()
    ]
    check(
        run("business_rule_violations", a_orders=orders, a_order_details=lines),
        *expected,
    )


def test_date_gap_requires_seven_days_without_orders_per_source(run):
    days = ["2021-01-01", "2021-01-08", "junk", "2021-01-16", "2021-01-16"]
    source_b_orders = [(1, None, None, "2021-01-12")]
    result_df = run(
        "order_date_gaps",
        a_orders=[(1, None, None, day) for day in days],
        b_orders=source_b_orders,
    )
    check(result_df, ("a", date(2021, 1, 9), date(2021, 1, 15), 7))


def test_customer_union_resolves_column_aliases_and_preserves_values(run, tmp_path):
    source_b_data = {
        "row_no": [5],
        "ID": [7],
        "Company": ["Ash"],
        "Country_Region": ["Sudland"],
        "Business Phone": ["1"],
    }
    pq.write_table(pa.table(source_b_data), tmp_path / "b_customers.parquet")
    result_df = run(
        "union_customer_sources",
        {"a_customers": "phone string"},
        a_customers=[(" a", "", "X", "Y", "2"), ()],
    )
    assert result_df.columns[2:] == [
        "customerid",
        "companyname",
        "city",
        "country",
        "phone",
        "businessphone",
    ]
    check(
        result_df,
        ("a", 0, " a", "", "X", "Y", "2", None),
        ("a", 1, None, None, None, None, None, None),
        ("b", 5, "7", "Ash", None, "Sudland", None, "1"),
    )


def test_line_at_product_iqr_bound_is_not_an_outlier(run):
    quantities_by_product = {
        1: [1, 2, 3, 4, 7],
        2: [1, 2, 3, 4, 8],
        None: [1, 1, 1, 1, 99],
    }
    lines = [
        (
            order_id,
            product_id,
            "9" if (order_id, product_id) == (4, 2) else "5",
            str(quantity),
            "0",
        )
        for product_id, quantities in quantities_by_product.items()
        for order_id, quantity in enumerate(quantities)
    ]
    result_df = run("outlier_order_lines", a_order_details=lines)
    check(
        result_df,
        ("a", 9, "quantity", 4, 2, 8, -1.0, 7.0),
        ("a", 9, "unit_price", 4, 2, 9, 5.0, 5.0),
    )
