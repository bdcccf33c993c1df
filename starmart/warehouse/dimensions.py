"""The date, client and employee dimensions, built from consolidated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.dates import calendar_parts, date_key
from starmart.functions.text import full_name
from starmart.operators.running import number_rows
from starmart.warehouse.consolidation import ORIGIN, ROW_ORDER, scope_key
from starmart.warehouse.territories import TerritoryMap

CLIENT_ATTRIBUTES = ("company_name", "city", "country", "region")
EMPLOYEE_ATTRIBUTES = ("employee_name", "title", "city", "country")


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct order date."""
    dates = (
        orders.select(col("order_ts").cast("date").alias("full_date"))
        .distinct()
        .dropna()
    )
    return dates.withColumns(
        {"sk_date": date_key("full_date"), **calendar_parts("full_date")}
    ).orderBy("full_date")


def select_client_records(customers: DataFrame) -> DataFrame:
    """Map customer rows to the dimension's column names, keeping the lineage columns."""
    renamed = customers.withColumnsRenamed(
        {"customerid": "bk_customer_id", "companyname": "company_name"}
    )
    return renamed.select(*ORIGIN, "bk_customer_id", *CLIENT_ATTRIBUTES)


def build_client_dimension(customers: DataFrame, by_source: bool = False) -> DataFrame:
    """Build the client dimension: one row per customer, with surrogate keys assigned from 1 in source order."""
    numbered = number_rows(select_client_records(customers), "sk_client", ROW_ORDER)
    return numbered.select(
        "sk_client", "bk_customer_id", *CLIENT_ATTRIBUTES, *scope_key(by_source)
    )


def select_employee_records(employees: DataFrame) -> DataFrame:
    """Map employee rows to the dimension's column names, keeping the lineage columns."""
    with_names = employees.withColumn(
        "employee_name", full_name("firstname", "lastname")
    )
    return with_names.select(
        *ORIGIN, col("employeeid").alias("bk_employee_id"), *EMPLOYEE_ATTRIBUTES
    )


def build_employee_roster(employees: DataFrame, by_source: bool = False) -> DataFrame:
    """Build the employee dimension without territory lists, assigning surrogate keys from 1 in source order."""
    numbered = number_rows(select_employee_records(employees), "sk_employee", ROW_ORDER)
    return numbered.select(
        "sk_employee", "bk_employee_id", *EMPLOYEE_ATTRIBUTES, *scope_key(by_source)
    )


def build_employee_dimension(
    roster: DataFrame, territory_map: TerritoryMap
) -> DataFrame:
    """Build the employee dimension by adding sales regions and territories to the roster."""
    columns = (
        "sk_employee",
        "bk_employee_id",
        *EMPLOYEE_ATTRIBUTES,
        "sales_region",
        "territories",
    )
    return territory_map.with_lists(roster).select(
        *columns, *scope_key(territory_map.by_source)
    )
