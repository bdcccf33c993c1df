"""Entry points that run each profiling query against a raw zone folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.profiling import (
    completeness,
    correlation,
    frequencies,
    numeric,
    previews,
    sketches,
)
from starmart.profiling.column_types import with_inferred_types
from starmart.profiling.per_column import Tables
from starmart.profiling.quartiles import approximate_quartiles, exact_quartiles
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import conform, union_sources
from starmart.warehouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Entity


def _load_datasets(
    spark: SparkSession, raw_folder: str, *entities: Entity, typed: bool = False
) -> Tables:
    raw = RawZone.at(spark, raw_folder)
    tables = [entity.table for entity in entities]
    datasets = raw.datasets(*tables)
    if not datasets:
        raise FileNotFoundError(
            f"{raw_folder} has no readable dataset of {', '.join(tables)}"
        )
    return with_inferred_types(raw, datasets) if typed else datasets


def describe_numeric(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute count, mean, exact median, standard deviation and range of numeric order, line and product columns."""
    tables = _load_datasets(
        spark, raw_folder, ORDERS, ORDER_LINES, PRODUCTS, typed=True
    )
    return numeric.describe_numeric(tables, exact_quartiles(tables))


def price_distribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the mean, median, mode and standard deviation of list prices and of the prices charged."""
    return numeric.price_distribution(
        _load_datasets(spark, raw_folder, PRODUCTS, ORDER_LINES)
    )


def missing_values(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the count and share of missing values in each column that has any, most incomplete first."""
    tables = _load_datasets(spark, raw_folder, ORDERS, ORDER_LINES, CUSTOMERS, PRODUCTS)
    return completeness.missing_values(completeness.count_missing(tables))


def iqr_outliers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Summarize the values outside the exact IQR fences, per numeric column of order lines and products."""
    tables = _load_datasets(spark, raw_folder, ORDER_LINES, PRODUCTS, typed=True)
    return numeric.iqr_outliers(tables, exact_quartiles(tables))


def approx_iqr_outliers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return approximate quartiles and the exact count of values outside their fences, for orders and lines."""
    tables = _load_datasets(spark, raw_folder, ORDERS, ORDER_LINES, typed=True)
    counts_df = numeric.count_outliers(tables, approximate_quartiles(tables))
    return counts_df.filter("value_count > 0").drop("min_outlier", "max_outlier")


def correlation_matrix(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric order line columns."""
    return correlation.correlation_matrix(
        _load_datasets(spark, raw_folder, ORDER_LINES, typed=True)
    )


def orders_per_customer(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the distribution of order rows per customer, and the top five customers in each source."""
    return frequencies.orders_per_customer(_load_datasets(spark, raw_folder, ORDERS))


def orders_per_employee(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count order rows per employee id, with the mean and median of those counts."""
    return frequencies.orders_per_employee(_load_datasets(spark, raw_folder, ORDERS))


def products_per_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count product rows per category, in descending order of count."""
    return frequencies.products_per_category(
        union_sources(RawZone.at(spark, raw_folder), PRODUCTS)
    )


def delivery_share(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the count and share of delivered and undelivered order rows in each source."""
    return frequencies.delivery_share(_load_datasets(spark, raw_folder, ORDERS))


def employee_delivery_pivot(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count order rows per employee, pivoted by delivery status."""
    return frequencies.employee_delivery_pivot(
        _load_datasets(spark, raw_folder, ORDERS)
    )


def approx_active_clients(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate distinct ordering clients and distinct orders per month, per year and overall."""
    return sketches.active_clients(conform(RawZone.at(spark, raw_folder), ORDERS))


def approx_frequent_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate a build's hot keys: the customers, employees and products in at least 1% of the raw rows."""
    raw = RawZone.at(spark, raw_folder)
    orders = conform(raw, ORDERS)
    lines = conform(raw, ORDER_LINES)
    return sketches.frequent_keys(
        {
            "customer": orders.select("customerid"),
            "employee": orders.select("employeeid"),
            "product": lines.select("productid"),
        }
    )


def preview_raw_tables(
    spark: SparkSession, raw_folder: str, rows: int = previews.PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of every dataset as JSON."""
    return previews.preview_zone(RawZone.at(spark, raw_folder), rows)
