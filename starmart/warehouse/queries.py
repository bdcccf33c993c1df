"""Entry points that build warehouse tables and intermediate results from a raw zone folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import materialize
from starmart.functions.dates import date_key
from starmart.operators.columns import add_absent_columns, column
from starmart.operators.date_guessing import guess_timestamps
from starmart.operators.joins import drop_null_keys
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.raw_zone import RawZone, open_dataset
from starmart.warehouse import master
from starmart.warehouse.consolidation import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    ORIGIN,
    conform,
    consolidate,
    consolidate_lines,
    consolidated_orders,
    union_sources,
    with_order_timestamp_and_status,
)
from starmart.warehouse.dimensions import (
    build_client_dimension,
    build_date_dimension,
    build_employee_dimension,
    select_employee_records,
    build_employee_roster,
)
from starmart.warehouse.entities import CUSTOMERS, EMPLOYEES, ORDERS, PRODUCTS
from starmart.warehouse.fact import build_sales_fact
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.star import Star, prepare_fact_inputs
from starmart.warehouse.territories import TerritoryMap
from starmart.warehouse.text_exports import TYPED_COLUMNS, parse_text_rows

_LEADING_CUSTOMER_COLUMNS = (
    "customerid",
    "companyname",
    "address",
    "city",
    "region",
    "country",
)
_LINEAGE_COLUMNS = {
    "line": (
        "source",
        "row_no",
        "orderid",
        "productid",
        "quantity",
        "unitprice",
        "discount",
    ),
    "order": ("customerid", "employeeid", "orderdate", "notes"),
    "customer": ("companyname", "city", "country", "lastname", "notes_cust"),
    "employee": ("lastname_emp", "city_emp", "country_emp"),
    "product": ("productname", "listprice", "category"),
}


def union_customer_sources(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Union the customer rows from all sources, aligning columns by name and alias."""
    customers = union_sources(RawZone.at(spark, raw_folder), CUSTOMERS)
    leading_columns = [
        name for name in _LEADING_CUSTOMER_COLUMNS if name in customers.columns
    ]
    other_columns = [
        name for name in customers.columns if name not in (*ORIGIN, *leading_columns)
    ]
    return customers.select(
        "source", "row_no", *leading_columns, *map(column, other_columns)
    )


def parse_order_dates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Parse each raw order date into a timestamp and date key. Unparseable dates yield null and 19000101."""
    orders = with_order_timestamp_and_status(
        conform(RawZone.at(spark, raw_folder), ORDERS)
    )
    return orders.select(
        "source", "row_no", "order_ts", date_key("order_ts").alias("sk_date")
    )


def parse_free_form_dates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Parse each raw order date without predefined formats, and include the inferred format."""
    orders = conform(RawZone.at(spark, raw_folder), ORDERS).select(
        "source", "row_no", "orderdate"
    )
    return guess_timestamps(orders, "orderdate", "order_ts", "layout").withColumn(
        "sk_date", date_key("order_ts")
    )


def read_text_export(
    spark: SparkSession, raw_folder: str, dataset: str = "branch_export"
) -> DataFrame:
    """Parse a text-only export into typed rows, each listing the values that failed to parse."""
    return parse_text_rows(open_dataset(spark, raw_folder, dataset).in_order()).select(
        "row_no", *TYPED_COLUMNS
    )


def consolidate_orders(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return one conformed row per order ID, keeping the first row from the highest-priority source."""
    return consolidated_orders(RawZone.at(spark, raw_folder)).select(*ORDER_COLUMNS)


def consolidate_order_lines(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the first row from the highest-priority source for each order and product, with its exact net amount."""
    return consolidate_lines(RawZone.at(spark, raw_folder)).select(*LINE_COLUMNS)


def dim_date(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the date dimension from the distinct order dates."""
    return build_date_dimension(consolidated_orders(RawZone.at(spark, raw_folder)))


def dim_client(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the client dimension, with normalized business keys and consecutive surrogate keys."""
    return build_client_dimension(consolidate(RawZone.at(spark, raw_folder), CUSTOMERS))


def employee_territory_lists(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return each employee's territories and distinct sales regions as comma-separated lists."""
    raw = RawZone.at(spark, raw_folder)
    ids = (
        drop_null_keys(
            select_employee_records(conform(raw, EMPLOYEES)), ["bk_employee_id"]
        )
        .select("bk_employee_id")
        .distinct()
    )
    return (
        TerritoryMap(raw)
        .with_lists(ids)
        .select("bk_employee_id", "territories", "sales_region")
    )


def dim_employee(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the employee dimension, with full names, territory and region lists, and consecutive surrogate keys."""
    raw = RawZone.at(spark, raw_folder)
    return build_employee_dimension(
        build_employee_roster(consolidate(raw, EMPLOYEES)), TerritoryMap(raw)
    )


def fact_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the sales fact table: one row per order line, with net amount, delivery status and dimension keys."""
    return build_sales_fact(*prepare_fact_inputs(RawZone.at(spark, raw_folder)))


def fact_sales_by_source(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the sales fact table with source-scoped IDs and the name of the employee credited with each sale."""
    inputs = prepare_fact_inputs(RawZone.at(spark, raw_folder), by_source=True)
    employee_names = inputs.roster.select("sk_employee", "employee_name")
    return skew_aware_lookup(
        materialize(build_sales_fact(*inputs)),
        employee_names,
        ["sk_employee"],
        ["fact_id"],
    )


def star_view(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the fact table joined to its date, employee and client dimensions."""
    return Star.build(RawZone.at(spark, raw_folder)).view()


def master_table(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the line, order, customer, employee and product source values for each fact row."""
    raw = RawZone.at(spark, raw_folder)
    orders, *lookup_tables = [
        consolidate(raw, entity) for entity in (ORDERS, CUSTOMERS, EMPLOYEES, PRODUCTS)
    ]
    lineage_columns = [name for names in _LINEAGE_COLUMNS.values() for name in names]
    headers = orders.select(
        *(name for name in orders.columns if name in lineage_columns)
    )
    denormalized = master.master_table(OrderLines(raw), headers, *lookup_tables)
    return add_absent_columns(
        denormalized, dict.fromkeys(lineage_columns, "string")
    ).select(*lineage_columns)
