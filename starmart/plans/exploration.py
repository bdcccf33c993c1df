"""Profile the main tables of a raw zone and write the reports to one folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, when

from starmart.execution import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    scratch_space,
)
from starmart.profiling import completeness, correlation, frequencies, numeric
from starmart.profiling.column_types import with_inferred_types
from starmart.profiling.per_column import Tables, aggregate, explode_summary
from starmart.profiling.previews import preview, preview_aggregate
from starmart.profiling.quartiles import exact_quartiles
from starmart.sources.datasets import ROW_NO, write_parquet
from starmart.sources.raw_zone import RawZone, parse_table_name
from starmart.warehouse.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS

Reports = dict[str, Callable[[], DataFrame]]


def explore(raw: RawZone, profile_folder: str) -> DataFrame:
    """Profile orders, order lines, customers and products, each from the highest-priority source that has it.

    Previews, statistics, missing values, outliers, correlations and frequencies are written as separate datasets.
    Tables missing from every source are skipped. Returns one summary row per column.
    """
    datasets = raw.first_available(
        ORDERS.table, ORDER_LINES.table, CUSTOMERS.table, PRODUCTS.table
    )
    if not datasets:
        raise FileNotFoundError(
            "the raw zone has no orders, lines, customers or products to explore"
        )
    numbered = {
        name: raw.open(name).in_order()
        for name in datasets
        if parse_table_name(name) == ORDER_LINES.table
    }
    tables = with_inferred_types(raw, datasets | numbered)
    table_reports = {
        label: report
        for name in tables
        for label, report in _table_specific_reports(raw, name, tables[name]).items()
    }

    def write_report(label: str, report: DataFrame) -> DataFrame:
        return write_parquet(report, f"{profile_folder}/{label}.parquet")

    def write_table_reports() -> None:
        map_concurrently(
            raw.spark,
            lambda label: write_report(label, table_reports[label]()),
            table_reports,
        )

    with scratch_space(raw.spark):
        summaries, _ = run_concurrently(
            raw.spark,
            lambda: _write_summaries(tables, write_report),
            write_table_reports,
        )
    return _build_findings(*summaries)


def _write_summaries(
    tables: Tables, write_report: Callable[[str, DataFrame], DataFrame]
) -> list[DataFrame]:
    """Write the column-level reports and return the counts, statistics and outliers DataFrames.

    Quartiles take two passes, and the summaries share a third. Order lines, by far the largest table, get their
    preview from that same pass and need a fourth for correlations.
    """
    spark = next(iter(tables.values())).sparkSession
    quartiles = exact_quartiles(tables)
    line_tables = {
        name: df
        for name, df in tables.items()
        if parse_table_name(name) == ORDER_LINES.table
    }
    summaries = {
        "counts": completeness.missing_summary(),
        "statistics": numeric.statistics_summary(quartiles),
        "outliers": numeric.outliers_summary(quartiles),
    }

    def aggregate_table(name: str) -> DataFrame:
        previews = (
            [preview_aggregate(tables[name]).alias("preview")]
            if name in line_tables
            else []
        )
        return checkpoint(aggregate(name, tables[name], summaries, *previews))

    def write_column_reports() -> list[DataFrame]:
        aggregates = dict(
            zip(tables, map_concurrently(spark, aggregate_table, tables), strict=True)
        )
        reports = {
            "completeness": (counts := explode_summary(aggregates, "counts")),
            "numeric_statistics": explode_summary(aggregates, "statistics"),
            "outliers": numeric.filter_columns_with_outliers(
                explode_summary(aggregates, "outliers")
            ),
            "missing_values": completeness.missing_values(counts.coalesce(1)),
            **{
                "order_details_preview": aggregates[name].select(inline("preview"))
                for name in line_tables
            },
        }
        return map_concurrently(
            spark,
            lambda label: write_report(label, reports[label].coalesce(1)),
            reports,
        )[:3]

    def write_correlations() -> None:
        if line_tables:
            medians = {column: stats.median for column, stats in quartiles.items()}
            write_report(
                "correlation_matrix",
                correlation.correlation_matrix(line_tables, medians).coalesce(1),
            )

    return run_concurrently(spark, write_column_reports, write_correlations)[0]


def _build_findings(
    counts: DataFrame, statistics: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Join the summaries into one row per column. Statistics and outliers are null for non-numeric columns."""
    join_keys = ["table_name", "column_name"]
    outlier_count = when(
        col("value_count").isNotNull(), coalesce("outlier_count", lit(0))
    )
    joined = counts.join(statistics, join_keys, "left").join(
        outliers, join_keys, "left"
    )
    findings = joined.withColumn("outlier_count", outlier_count)
    return findings.select(
        *join_keys,
        "row_count",
        "missing_count",
        "mean",
        "median",
        "std",
        "outlier_count",
    )


def _table_specific_reports(raw: RawZone, name: str, df: DataFrame) -> Reports:
    """Return builders for the reports that apply only to this kind of table."""
    tables = {name: df}
    if parse_table_name(name) == ORDERS.table:
        return {
            "orders_preview": lambda: preview(raw.open(name).in_order(), ROW_NO),
            "orders_per_customer": partial(frequencies.orders_per_customer, tables),
            "orders_per_employee": partial(frequencies.orders_per_employee, tables),
            "delivery_share": partial(frequencies.delivery_share, tables),
            "employee_delivery_pivot": partial(
                frequencies.employee_delivery_pivot, tables
            ),
        }
    if parse_table_name(name) == PRODUCTS.table:
        return {
            "products_preview": partial(preview, df, "productid", "id"),
            "price_distribution": partial(numeric.price_distribution, tables),
            "products_per_category": partial(frequencies.products_per_category, df),
        }
    return {}
