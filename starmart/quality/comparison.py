"""Comparison of two warehouse builds.

Surrogate keys are regenerated on every build, so orders are compared on their business keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from starmart.functions.measures import sum_amounts
from starmart.operators.skew import skew_aware_lookup
from starmart.warehouse.consolidation import scope_key
from starmart.warehouse.star import Star

ADDED = "added"
REMOVED = "removed"
UNCHANGED = "unchanged"

# Maps each change type to the columns compared to detect it.
CHANGE_COLUMNS = {
    "client": ("bk_customer_id", "company_name"),
    "employee": ("bk_employee_id", "employee_name"),
    "date": ("sk_date",),
    "delivery_status": ("delivery_status",),
    "lines": ("fact_rows", "revenue"),
}


def compare_warehouses(before: Star, after: Star) -> DataFrame:
    """Return the order count and the revenue in both warehouses for each ``change`` type.

    An order is ``added``, ``removed`` or ``unchanged``, or else counts under each differing ``CHANGE_COLUMNS`` entry.
    """
    if before.by_source != after.by_source:
        raise ValueError(
            "an order id means different things in a warehouse built by source and in one that is not"
        )
    orders = _orders(before, "old").join(
        _orders(after, "new"), scope_key(before.by_source, "bk_order_id"), "full"
    )
    old, new = col("old"), col("new")
    change_types = (
        when(old.isNull(), lit([ADDED]))
        .when(new.isNull(), lit([REMOVED]))
        .when(old == new, lit([UNCHANGED]))
        .otherwise(
            array(
                *(when(old[change] != new[change], change) for change in CHANGE_COLUMNS)
            )
        )
    )
    changes_df = orders.withColumn("change", explode(change_types)).filter(
        "change IS NOT NULL"
    )
    return changes_df.groupBy("change").agg(
        count("*").alias("orders"),
        sum_amounts("old.lines.revenue").alias("revenue_before"),
        sum_amounts("new.lines.revenue").alias("revenue_after"),
    )


def _orders(star: Star, struct_name: str) -> DataFrame:
    """Return each order's business key, with its comparison columns nested under ``struct_name``."""
    orders = star.orders()
    for dimension, key, change in (
        (star.clients, "sk_client", "client"),
        (star.employees, "sk_employee", "employee"),
    ):
        attributes = dimension.select(key, *CHANGE_COLUMNS[change])
        orders = skew_aware_lookup(
            orders, attributes, [key], ["bk_order_id"], counted_in=star.facts
        )
    change_structs = (
        struct(*columns).alias(change) for change, columns in CHANGE_COLUMNS.items()
    )
    return orders.select(
        *scope_key(star.by_source, "bk_order_id"),
        struct(*change_structs).alias(struct_name)
    )
