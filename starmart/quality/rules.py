"""Business rule checks for values that satisfy type and key constraints but are implausible."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
)

from starmart.functions.dates import parse_date
from starmart.functions.measures import DELIVERED, percent
from starmart.operators.columns import union_labelled
from starmart.warehouse.entities import ORDER_LINES, ORDERS

MIN_GAP_DAYS = 7

# Map each rule name to a SQL predicate that matches the violating rows.
ORDER_RULES = {
    "no_customer": "customerid IS NULL",
    "no_employee": "employeeid IS NULL",
    "unreadable_order_date": "order_ts IS NULL",
    "unreadable_shipped_date": f"delivery_status = '{DELIVERED}' AND shipped_on IS NULL",
    "shipped_before_ordered": "shipped_on < date(order_ts)",
}
LINE_RULES = {
    "no_product": "productid IS NULL",
    "no_amount": "total_amount IS NULL",
    "zero_quantity": "quantity = 0",
    "price_not_positive": "unit_price <= 0",
    "discount_out_of_range": "discount < 0 OR discount >= 1",
}


def count_rule_violations(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the violation count and percentage per source and rule for consolidated orders and lines."""
    reports = {
        ORDERS.table: check_rules(
            orders.withColumn("shipped_on", parse_date("shippeddate")), ORDER_RULES
        ),
        ORDER_LINES.table: check_rules(lines, LINE_RULES),
    }
    return union_labelled(reports, "entity")


def check_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each rule's predicate, per source, in a single pass."""
    violation_counts = (
        count_if(expr(predicate)).alias(name) for name, predicate in rules.items()
    )
    per_source = df.groupBy("source").agg(
        count("*").alias("row_count"), *violation_counts
    )
    violation_pct = percent(col("violations"), col("row_count")).alias("violation_pct")
    per_rule = per_source.unpivot(
        ["source", "row_count"], list(rules), "rule", "violations"
    )
    return per_rule.select("source", "rule", "row_count", "violations", violation_pct)


def order_date_gaps(orders: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no orders between each source's first and last order.

    The window runs over one row per source and calendar day.
    """
    order_dates = orders.select(
        "source", parse_date("orderdate").alias("day")
    ).distinct()
    next_date = lead("day").over(Window.partitionBy("source").orderBy("day"))
    gaps = order_dates.select(
        "source",
        date_add("day", 1).alias("first_day"),
        date_sub(next_date, 1).alias("last_day"),
        (datediff(next_date, "day") - 1).alias("days"),
    )
    return gaps.filter(col("days") >= min_days)
