"""Statistics and outliers of numeric columns. Nulls and NaN are ignored, and results are not rounded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, min_by, stddev_samp, struct
from pyspark.sql.types import StructField

from starmart.execution import materialize
from starmart.operators.columns import column, find_column, union_all, union_labelled
from starmart.operators.quantiles import MEDIAN, exact_quantiles
from starmart.profiling.per_column import (
    Summary,
    Tables,
    centered_value_sql,
    literal_sql,
    number_sql,
    numeric_fields,
    per_column,
    summarize,
)
from starmart.profiling.quartiles import ColumnId, Quartiles

PRICE_COLUMNS = ("listprice", "unitprice")


def describe_numeric(
    tables: Tables, quartiles: Mapping[ColumnId, Quartiles]
) -> DataFrame:
    """Compute the count, mean, median, sample standard deviation and range of every numeric column."""
    return summarize(tables, statistics_summary(quartiles))


def statistics_summary(quartiles: Mapping[ColumnId, Quartiles]) -> Summary:
    """Build the summary definition for :func:`describe_numeric`."""

    def build_aggregates(table: str, field: StructField) -> list[str]:
        value = number_sql(field)
        column_quartiles = quartiles.get((table, field.name))
        median = column_quartiles.median if column_quartiles else None
        median_sql = literal_sql(median)
        stddev_sql = f"stddev_samp({centered_value_sql(field, median)})"
        return [
            f"count({value})",
            f"avg(double({value}))",
            median_sql,
            stddev_sql,
            f"min({value})",
            f"max({value})",
        ]

    schema = "value_count bigint, mean double, median double, std double, min_value double, max_value double"
    return per_column(schema, build_aggregates, numeric_fields)


def count_outliers(
    tables: Tables, quartiles: Mapping[ColumnId, Quartiles]
) -> DataFrame:
    """Return each numeric column's quartiles and the count and range of values strictly outside its IQR fences."""
    return summarize(tables, outliers_summary(quartiles))


def outliers_summary(quartiles: Mapping[ColumnId, Quartiles]) -> Summary:
    """Build the summary definition for :func:`count_outliers`."""

    def build_aggregates(table: str, field: StructField) -> list[str]:
        value = number_sql(field)
        stats = quartiles.get((table, field.name))
        if stats is None:
            return [f"count({value})", "NULL", "NULL", "NULL", "0", "NULL", "NULL"]
        lower, upper = map(literal_sql, stats.fences())
        outlier = f"if({value} < {lower} OR {value} > {upper}, {value}, NULL)"
        return [
            f"count({value})",
            *map(literal_sql, stats),
            f"count({outlier})",
            f"min({outlier})",
            f"max({outlier})",
        ]

    schema = (
        "value_count bigint, q1 double, median double, q3 double, "
        "outlier_count bigint, min_outlier double, max_outlier double"
    )
    return per_column(schema, build_aggregates, numeric_fields)


def iqr_outliers(tables: Tables, quartiles: Mapping[ColumnId, Quartiles]) -> DataFrame:
    """Return the count and range of IQR outliers for each column that has any."""
    return filter_columns_with_outliers(count_outliers(tables, quartiles))


def filter_columns_with_outliers(counts_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`count_outliers` to columns with at least one outlier."""
    return counts_df.filter("outlier_count > 0").drop("value_count", "median")


def price_distribution(tables: Tables) -> DataFrame:
    """Compute the mean, exact median, mode and standard deviation of each table's list price, or else its unit price.

    Ties for the mode resolve to the lowest price. A table without a price column gets null statistics.
    """
    prices, moments = {}, {}
    for table, df in tables.items():
        name = find_column(df, *PRICE_COLUMNS)
        prices[table] = df.select(
            (column(name) if name else lit(None))
            .try_cast("decimal(19,4)")
            .alias("value")
        )
        moments[table] = prices[table].agg(
            lit(name).cast("string").alias("column_name"),
            avg(col("value").cast("double")).alias("mean"),
            stddev_samp("value").alias("std"),
        )
    histogram = materialize(
        union_labelled(prices, "table_name")
        .dropna()
        .groupBy("table_name", "value")
        .count()
    )
    modes = histogram.groupBy("table_name").agg(
        min_by("value", struct(-col("count"), "value")).alias("mode")
    )
    medians = exact_quantiles(histogram, ["table_name"], MEDIAN).withColumn(
        "median", col("median").cast("double")
    )
    columns = (
        F.max(name).alias(name)
        for name in ("column_name", "mean", "median", "mode", "std")
    )
    return (
        union_all([union_labelled(moments, "table_name"), medians, modes])
        .groupBy("table_name")
        .agg(*columns)
    )
