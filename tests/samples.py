"""Helpers for building raw zones from hand-written rows. All names are synthetic."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.execution import create_small_df
from starmart.sources.raw_zone import RawZone, parse_table_name

SCHEMAS = {
    "orders": "orderid bigint, customerid string, employeeid bigint, orderdate string, shippeddate string",
    "order_details": "orderid bigint, productid bigint, unitprice string, quantity string, discount string",
    "customers": "customerid string, companyname string, city string, country string",
    "employees": "employeeid bigint, firstname string, lastname string",
    "employeeterritories": "employeeid bigint, territoryid string",
    "territories": "territoryid string, territorydescription string, regionid bigint",
    "region": "regionid bigint, regiondescription string",
}


def make_raw_zone(
    spark: SparkSession, priority: Sequence[str] = (), **datasets: Sequence[tuple]
) -> RawZone:
    """Build a raw zone from rows keyed by dataset name, using ``SCHEMAS`` and assigning ``row_no`` in input order."""
    dfs = {
        name: create_small_df(
            spark,
            [(n, *row) for n, row in enumerate(rows)],
            f"row_no bigint, {SCHEMAS[parse_table_name(name)]}",
        )
        for name, rows in datasets.items()
    }
    return RawZone.of(spark, dfs, priority)


def line(order: int | None, amount: object = 10, product: int | None = 1) -> tuple:
    """Return an order line with unit price ``amount``, quantity 1 and no discount."""
    return order, product, str(amount), "1", "0"
