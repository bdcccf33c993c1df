"""Count missing values per column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StringType, StructField

from starmart.functions.measures import percent
from starmart.operators.columns import quote_name
from starmart.profiling.per_column import (
    Summary,
    Tables,
    number_sql,
    per_column,
    summarize,
)


def count_missing(tables: Tables) -> DataFrame:
    """Count total rows and missing values (null, NaN or empty string) per column. Whitespace is not missing."""
    return summarize(tables, missing_summary())


def missing_summary() -> Summary:
    """Build the aggregates used by :func:`count_missing`."""

    def build_aggregates(_table: str, field: StructField) -> list[str]:
        if isinstance(field.dataType, StringType):
            return [
                "count(*)",
                f"count(*) - count(nullif({quote_name(field.name)}, ''))",
            ]
        return ["count(*)", f"count(*) - count({number_sql(field)})"]

    return per_column("row_count bigint, missing_count bigint", build_aggregates)


def missing_values(counts: DataFrame) -> DataFrame:
    """Filter :func:`count_missing` output to incomplete columns, sorted by table and descending percent missing."""
    missing_pct = percent(col("missing_count"), col("row_count")).alias("missing_pct")
    incomplete = counts.filter("missing_count > 0").select(
        "table_name", "column_name", "missing_count", missing_pct
    )
    return incomplete.orderBy("table_name", desc("missing_pct"), "column_name")
