"""Per-column summaries. Multiple summaries can be computed in a single pass over a table."""

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from starmart.operators.columns import quote_name, union_labelled
from starmart.sources.datasets import ROW_NO

Tables = Mapping[str, DataFrame]

# Magnitudes up to which a double is precise enough, for integers and other numeric types respectively.
_SMALL_INTEGER, _SMALL_NUMBER = 2**52, 1000


def data_fields(df: DataFrame) -> list[StructField]:
    """Return the table's fields, excluding the row number added during extraction."""
    return [field for field in df.schema if field.name != ROW_NO]


def numeric_fields(df: DataFrame) -> list[StructField]:
    """Return the integer, decimal and floating-point data fields, including ids."""
    return [
        field for field in data_fields(df) if isinstance(field.dataType, NumericType)
    ]


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point and can therefore hold NaN."""
    return isinstance(field.dataType, FloatType | DoubleType)


def number_sql(field: StructField) -> str:
    """Return SQL for a numeric column's value, with NaN replaced by null."""
    return (
        f"nanvl({quote_name(field.name)}, NULL)"
        if is_floating(field)
        else quote_name(field.name)
    )


def literal_sql(number: Decimal | float | None) -> str:
    """Format a number as a SQL literal without losing precision."""
    if number is None:
        return "NULL"
    return (
        f"double('{number!r}')"
        if isinstance(number, float)
        else f"{Decimal(number):f}BD"
    )


def centered_value_sql(field: StructField, center: Decimal | float | None) -> str:
    """Return SQL for the column's value as a double, approximately centered on ``center``.

    For a large center, the subtraction uses the column's own type, since a double cannot distinguish large, close ids.
    """
    value = number_sql(field)
    if center is None or math.isinf(center):
        return f"double({value})"
    approx = f"double({value}) - double({literal_sql(center)})"
    center_sql = f"try_cast({literal_sql(center)} AS {field.dataType.simpleString()})"
    threshold = (
        _SMALL_INTEGER if isinstance(field.dataType, IntegralType) else _SMALL_NUMBER
    )
    return (
        approx
        if abs(center) <= threshold
        else f"coalesce(double(try_subtract({value}, {center_sql})), {approx})"
    )


class Summary(NamedTuple):
    """A report's schema, and a function that maps a table name and DataFrame to the SQL aggregates for each row."""

    schema: str
    rows: Callable[[str, DataFrame], Sequence[Sequence[str]]]


def per_column(
    schema: str,
    build_aggregates: Callable[[str, StructField], Sequence[str]],
    select_fields: Callable[[DataFrame], Sequence[StructField]] = data_fields,
) -> Summary:
    """Build a summary with one row per selected field, containing ``column_name`` and the ``schema`` columns.

    ``build_aggregates`` takes a table name and a field, and returns a SQL expression for each ``schema`` column.
    """

    def build_rows(table: str, df: DataFrame) -> list[list[str]]:
        return [
            [string_literal_sql(field.name), *build_aggregates(table, field)]
            for field in select_fields(df)
        ]

    return Summary(f"column_name string, {schema}", build_rows)


def summarize(tables: Tables, summary: Summary) -> DataFrame:
    """Compute the summary by ``table_name``. Each table needs one aggregation, which shuffles one row per task."""
    return explode_summary(
        {
            table: aggregate(table, df, {"rows": summary})
            for table, df in tables.items()
        },
        "rows",
    )


def aggregate(
    table: str,
    df: DataFrame,
    summaries: Mapping[str, Summary],
    *extra_aggregates: Column,
) -> DataFrame:
    """Aggregate a table in a single pass into one row: a named array per summary, plus any extra aggregates."""
    arrays = []
    for name, summary in summaries.items():
        row_type = StructType.fromDDL(summary.schema).simpleString()
        rows_sql = ", ".join(
            f"CAST(struct({', '.join(row)}) AS {row_type})"
            for row in summary.rows(table, df)
        )
        arrays.append(
            expr(
                f"array({rows_sql})"
                if rows_sql
                else f"CAST(array() AS array<{row_type}>)"
            ).alias(name)
        )
    return df.agg(*arrays, *extra_aggregates)


def explode_summary(aggregated_dfs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Explode the named summary from each table's :func:`aggregate` result and union the rows."""
    return union_labelled(
        {table: df.select(inline(name)) for table, df in aggregated_dfs.items()},
        "table_name",
    )


def string_literal_sql(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
