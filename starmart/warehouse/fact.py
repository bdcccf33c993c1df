"""Sales fact table. The grain is one row per order line with a matching order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from starmart.functions.dates import date_key
from starmart.functions.measures import delivery_label, sum_amounts, is_delivered
from starmart.operators.skew import skew_aware_lookup
from starmart.warehouse.consolidation import ROW_ORDER, scope_key, with_line_amount
from starmart.warehouse.lines import OrderLines

DIMENSION_KEYS = ("sk_client", "sk_employee", "sk_date")
LINE_MEASURES = ("quantity", "unit_price", "discount", "total_amount")
FACT_VALUE_COLUMNS = ("bk_order_id", *DIMENSION_KEYS, *LINE_MEASURES, "delivery_status")


def with_dimension_keys(
    orders: DataFrame,
    clients: DataFrame | None,
    employees: DataFrame | None,
    by_source: bool = False,
) -> DataFrame:
    """Add ``sk_date``, ``sk_client`` and ``sk_employee`` to orders. Unmatched IDs or missing dimensions yield null."""
    enriched = orders.withColumn("sk_date", date_key("order_ts"))
    for dimension, foreign_key, business_key, surrogate_key in (
        (clients, "customerid", "bk_customer_id", "sk_client"),
        (employees, "employeeid", "bk_employee_id", "sk_employee"),
    ):
        if dimension is None:
            enriched = enriched.withColumn(surrogate_key, lit(None).cast("bigint"))
        else:
            keys = dimension.select(
                *scope_key(by_source),
                col(business_key).alias(foreign_key),
                surrogate_key
            )
            enriched = skew_aware_lookup(
                enriched,
                keys,
                scope_key(by_source, foreign_key),
                ["orderid"],
                counted_in=orders,
            )
    return enriched


def build_sales_fact(
    orders: DataFrame,
    lines: OrderLines,
    clients: DataFrame | None = None,
    employees: DataFrame | None = None,
) -> DataFrame:
    """Join order lines to their consolidated orders and assign ``fact_id`` from 1 in source order.

    Dimension keys are looked up per order, before the join fans out to lines. The two widest columns, the amount
    and the status label, are derived after the sort. The result is not materialized, so a job can write it
    directly to its destination.
    """
    source_columns = scope_key(lines.by_source)
    headers = with_dimension_keys(orders, clients, employees, lines.by_source).select(
        *lines.order_key, *DIMENSION_KEYS, is_delivered().alias("delivered")
    )
    payload_columns = (
        *source_columns,
        "orderid",
        *DIMENSION_KEYS,
        "quantity",
        "unitprice",
        "discount",
        "delivered",
    )
    sorted_lines = lines.in_source_order(
        lines.with_orders(headers).select(*ROW_ORDER, *payload_columns)
    )
    facts = with_line_amount(sorted_lines)
    derived_columns = {
        "bk_order_id": col("orderid"),
        "delivery_status": delivery_label(col("delivered")),
    }
    return facts.withColumns(derived_columns).select(
        "fact_id", *FACT_VALUE_COLUMNS, *source_columns
    )


def line_aggregates() -> list[Column]:
    """Return aggregate expressions for the line count (``fact_rows``) and exact ``revenue``."""
    return [count("*").alias("fact_rows"), sum_amounts("total_amount").alias("revenue")]
