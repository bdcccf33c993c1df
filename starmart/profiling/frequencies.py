"""Frequency distributions of raw orders and products by customer, employee, status and category.

Rows are counted without deduplication, and strings are compared exactly. Medians are computed over counts; n rows
yield fewer than sqrt(2n) distinct counts, so Spark's exact ``median`` needs little memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    map_from_entries,
    median,
    struct,
)

from starmart.functions.measures import delivery_label, percent
from starmart.operators.aggregates import scalar_aggregate
from starmart.operators.columns import (
    add_absent_columns,
    cast_columns,
    normalize_columns,
    resolve_aliases,
    union_labelled,
)
from starmart.operators.ranking import top_k
from starmart.profiling.per_column import Tables
from starmart.warehouse.entities import ORDERS, PRODUCTS, Entity

TOP_CUSTOMERS = 5


def _align_to_entity(df: DataFrame, entity: Entity) -> DataFrame:
    """Rename and cast source columns to match the entity's schema, without cleaning their values."""
    typed_df = cast_columns(
        resolve_aliases(normalize_columns(df), entity.aliases), entity.types
    )
    return add_absent_columns(typed_df, entity.types).select(*entity.types)


def _orders(tables: Tables) -> DataFrame:
    return union_labelled(
        {table: _align_to_entity(df, ORDERS) for table, df in tables.items()},
        "table_name",
    )


def _has_shipped_date() -> Column:
    """Check for a non-empty shipped date. Values are not cleaned yet, so whitespace counts as a date."""
    return coalesce(col("shippeddate") != "", lit(False))


def _with_count_stats(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the per-table mean, median and maximum of the order ``counts`` to each row."""
    stats = counts.groupBy("table_name").agg(
        avg("orders").alias("mean_orders"),
        median("orders").alias("median_orders"),
        F.max("orders").alias("max_orders"),
    )
    # Use a map lookup: with a single table, a join on table_name would be planned as a cross join.
    stats_by_table = scalar_aggregate(
        stats,
        map_from_entries(collect_list(struct("table_name", struct(stats.columns[1:])))),
    )
    return df.select("*", inline(array(stats_by_table[col("table_name")])))


def orders_per_customer(tables: Tables, customers: int = TOP_CUSTOMERS) -> DataFrame:
    """Return each table's top customers by order count, with the mean, median and maximum over all its customers."""
    customer_orders = _orders(tables).filter("customerid <> ''")
    counts = customer_orders.groupBy("table_name", "customerid").agg(
        count("*").alias("orders")
    )
    top_customers = top_k(
        counts,
        customers,
        ["table_name"],
        [desc("orders"), "customerid"],
        "customer_rank",
    )
    return _with_count_stats(
        top_customers.select("table_name", "customer_rank", "customerid", "orders"),
        counts,
    )


def orders_per_employee(tables: Tables) -> DataFrame:
    """Count orders per employee id, highest first, with each table's mean and median count."""
    employee_orders = _orders(tables).filter("employeeid IS NOT NULL")
    counts = employee_orders.groupBy("table_name", "employeeid").agg(
        count("*").alias("orders")
    )
    return (
        _with_count_stats(counts, counts)
        .drop("max_orders")
        .orderBy("table_name", desc("orders"), "employeeid")
    )


def delivery_share(tables: Tables) -> DataFrame:
    """Return the count and percentage of each table's order rows with and without a shipped date."""
    status = delivery_label(_has_shipped_date()).alias("delivery_status")
    counts = (
        _orders(tables).groupBy("table_name", status).agg(count("*").alias("orders"))
    )
    total_orders = F.sum("orders").over(Window.partitionBy("table_name"))
    return counts.withColumn("share_pct", percent(col("orders"), total_orders))


def employee_delivery_pivot(tables: Tables) -> DataFrame:
    """Count order rows per employee id, pivoted by delivery status."""
    per_employee = (
        _orders(tables)
        .filter("employeeid IS NOT NULL")
        .groupBy("table_name", "employeeid")
    )
    is_shipped = _has_shipped_date()
    return per_employee.agg(
        count_if(is_shipped).alias("delivered"),
        count_if(~is_shipped).alias("not_delivered"),
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Count product rows per category, highest first, excluding null and empty categories."""
    categorized = _align_to_entity(products, PRODUCTS).filter("category <> ''")
    return (
        categorized.groupBy("category")
        .agg(count("*").alias("products"))
        .orderBy(desc("products"), "category")
    )
