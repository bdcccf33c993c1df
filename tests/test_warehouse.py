"""Tests for the star schema rules, using datasets small enough to verify manually."""

import pytest

from starmart.quality.keys import check_key_integrity
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import consolidate, consolidate_lines
from starmart.warehouse.dimensions import (
    build_client_dimension,
    select_employee_records,
)
from starmart.warehouse.entities import CUSTOMERS, EMPLOYEES, ORDERS
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.master import master_table
from starmart.warehouse.star import Star
from starmart.warehouse.territories import TerritoryMap
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import line, make_raw_zone

SALES = {
    "a_orders": [
        (1, "ab1", 1, "2021-03-09 08:00:00", "x"),
        (2, "zz", 9, "3/9/2021", None),
        (3, "ab1", 1, None, None),
    ],
    "a_order_details": [line(1), line(1, 99), line(2, 20), line(404), line(None)],
    "a_customers": [
        (" ab1 ", "First", None, "X"),
        ("AB1", "Second", "Y", "X"),
        (None, "Keyless", "Y", "X"),
    ],
    "a_employees": [(1, "Ada", "Rook")],
    "b_orders": [(1, None, 1, "junk", None), (4, None, 1, "2021-03-09", None)],
    "b_order_details": [line(1, 30), line(4, 40)],
    "b_employees": [(1, "Bo", "Wren")],
}
STAFF = {
    "a_employees": [(1, "Ada", "Rook"), (2, "Bo", "Wren")],
    "a_employeeterritories": [(1, "03"), (1, "01"), (1, "02"), (1, "01"), (1, "1")],
    "a_territories": [("01", "Port  ", 2), ("02", "Port", 2), ("03", "Vale", 1)],
    "a_region": [(1, "West "), (2, "East")],
}


@pytest.fixture(scope="module")
def star(spark):
    return Star.build(make_raw_zone(spark, **SALES))


def drop_dataset_columns(raw, dataset, *columns):
    dfs = raw.datasets()
    return RawZone.of(raw.spark, {**dfs, dataset: dfs[dataset].drop(*columns)})


def test_facts_drop_orphan_lines_and_keep_unknown_clients(star):
    facts_df = star.facts.select(
        "fact_id", "bk_order_id", "sk_client", "sk_employee", "total_amount"
    )
    assert_same_rows(
        collect_rows(facts_df),
        [(1, 1, 1, 1, 10), (2, 2, None, None, 20), (3, 4, None, 1, 40)],
    )


def test_date_and_key_format_variants_do_not_duplicate_facts(star):
    assert [row.sk_date for row in star.dates.collect()] == [20210309]
    assert dict(star.clients.select("bk_customer_id", "company_name").collect()) == {
        "AB1": "First",
        None: "Keyless",
    }
    assert star.view().count() == star.facts.count()


def test_source_scoped_keys_join_to_correct_employee(spark):
    star = Star.build(make_raw_zone(spark, **SALES), by_source=True)
    result_df = star.view().select("source", "bk_order_id", "employee_name")
    expected = [
        ("a", 1, "Ada Rook"),
        ("a", 2, "Unknown Employee"),
        ("b", 1, "Bo Wren"),
        ("b", 4, "Bo Wren"),
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert star.clients.columns[-1] == star.employees.columns[-1] == "source"
    assert check_key_integrity(star).filter("duplicate_values > 0").isEmpty()


def test_key_integrity_counts_null_duplicate_and_orphan_keys(star):
    invalid_star = star._replace(
        clients=star.clients.union(star.clients), dates=star.dates.filter("false")
    )
    violations = {
        row[:2]: row[3:] for row in check_key_integrity(invalid_star).collect()
    }
    assert violations["DimClient", "sk_client"] == (0, 2, None)
    assert violations["DimClient", "bk_customer_id"] == (2, 1, None)
    assert violations["FactSales", "sk_date"] == (0, None, 3)
    assert violations["FactSales", "sk_client"] == (2, None, 0)


def test_empty_raw_zone_preserves_schemas(spark, star):
    for empty_df, populated_df in zip(
        Star.build(make_raw_zone(spark)), star, strict=True
    ):
        assert empty_df.dtypes == populated_df.dtypes and empty_df.isEmpty()


def test_date_format_inference_is_opt_in(spark):
    raw = make_raw_zone(
        spark,
        a_orders=[(1, None, None, "9 March 2021", None)],
        a_order_details=[line(1)],
    )
    assert [
        Star.build(raw, guess_dates=guess).facts.first().sk_date
        for guess in (False, True)
    ] == [19000101, 20210309]


def test_consolidate_preserves_existing_source_column(spark):
    orders_df = spark.range(1).selectExpr(
        "id AS row_no", "id AS orderid", "'trade fair' AS Source"
    )
    order = consolidate(RawZone.of(spark, {"a_orders": orders_df}), ORDERS).first()
    assert (order.source, order.own_source) == ("a", "trade fair")


def test_only_missing_geography_columns_default_to_unknown(spark):
    raw = drop_dataset_columns(
        make_raw_zone(spark, **SALES), "a_customers", "companyname"
    )
    first_client_df = build_client_dimension(consolidate(raw, CUSTOMERS)).filter(
        "sk_client = 1"
    )
    assert collect_rows(first_client_df) == [(1, "AB1", None, None, "X", "Unknown")]


def test_missing_product_column_keeps_all_lines_and_missing_price_column_drops_all(
    spark,
):
    raw = make_raw_zone(spark, a_order_details=SALES["a_order_details"])
    assert (
        consolidate_lines(
            drop_dataset_columns(raw, "a_order_details", "productid")
        ).count()
        == 5
    )
    assert consolidate_lines(
        drop_dataset_columns(raw, "a_order_details", "unitprice")
    ).isEmpty()


@pytest.mark.parametrize(
    ("emptied", "assigned", "unassigned"),
    [
        ({}, ("East, West", "Vale, Port, Port"), ("No Region", "No Territory")),
        (
            {"a_region": []},
            ("Unknown", "Vale, Port, Port"),
            ("No Region", "No Territory"),
        ),
        ({"a_territories": []}, ("Unknown", "Unknown"), ("Unknown", "Unknown")),
        ({"a_employeeterritories": []}, ("Unknown", "Unknown"), ("Unknown", "Unknown")),
    ],
)
def test_territory_lists(spark, emptied, assigned, unassigned):
    raw = make_raw_zone(spark, **STAFF | emptied)
    result_df = (
        TerritoryMap(raw)
        .with_lists(select_employee_records(consolidate(raw, EMPLOYEES)))
        .orderBy("bk_employee_id")
    )
    assert collect_rows(result_df.select("sales_region", "territories")) == [
        assigned,
        unassigned,
    ]


def test_large_territory_list_is_complete_and_ordered(spark):
    ids_df = spark.range(50_000)
    dfs = {
        "a_employeeterritories": ids_df.selectExpr(
            "20000 - id AS row_no", "1 AS employeeid", "id AS territoryid"
        ),
        "a_territories": ids_df.selectExpr(
            "id AS row_no",
            "id AS territoryid",
            "id AS territorydescription",
            "id DIV 30000 AS regionid",
        ),
        "a_region": spark.range(2).selectExpr(
            "id AS row_no", "id AS regionid", "id AS regiondescription"
        ),
    }
    employee = (
        TerritoryMap(RawZone.of(spark, dfs))
        .with_lists(spark.range(1, 2).toDF("bk_employee_id"))
        .first()
    )
    assert employee.territories.split(", ") == [
        str(territory_id) for territory_id in reversed(range(50_000))
    ]
    assert employee.sales_region == "0, 1"


def test_master_table_joins_optional_tables_and_suffixes_conflicting_columns(spark):
    raw = make_raw_zone(spark, **SALES)
    lines = OrderLines(raw)
    orders_df, customers_df, employees_df = (
        consolidate(raw, entity) for entity in (ORDERS, CUSTOMERS, EMPLOYEES)
    )
    assert "city" not in master_table(lines, orders_df).columns
    master_df = master_table(lines, orders_df, customers_df, employees_df)
    assert {"city", "city_emp"} <= set(master_df.columns) and master_df.count() == 3
