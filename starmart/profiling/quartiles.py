"""Approximate and exact quartiles of numeric columns."""

import math
from collections.abc import Sequence
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DecimalType, StructField

from starmart.operators.columns import union_all
from starmart.operators.quantiles import QUARTILES, order_statistics
from starmart.profiling.per_column import (
    Tables,
    is_floating,
    literal_sql,
    number_sql,
    numeric_fields,
    per_column,
    summarize,
)

RANK_ERROR = 0.0005

# A single task merges a table's sketches, so cap how many are created.
_MAX_SKETCHES = 4096
# Fraction of a column's values searched for the exact quartile on each side of its estimate.
_MARGIN = 4 * RANK_ERROR
# Below this value count the margin covers only a few rows, so the whole column is searched.
_MIN_VALUES_TO_NARROW = 10_000
_PRECISION, _SCALE = 38, 10
# Numbers with at most this many digits round-trip exactly through a double.
_DOUBLE_PRECISION_DIGITS = 15

# (table name, column name)
ColumnId = tuple[str, str]
Number = Decimal | float


class Quartiles(NamedTuple):
    """A column's quartiles: decimals when exact, floats when the column type or the method is approximate."""

    q1: Number
    median: Number
    q3: Number

    def fences(self) -> tuple[Number, Number]:
        """Return the outlier fences, ``q1 - 1.5 * IQR`` and ``q3 + 1.5 * IQR``."""
        with localcontext(prec=_PRECISION):
            offset = (self.q3 - self.q1) * 3 / 2
            return self.q1 - offset, self.q3 + offset


class _Sketch(NamedTuple):
    table: str
    column: str
    values: int
    estimates: list[float]


def approximate_quartiles(tables: Tables) -> dict[ColumnId, Quartiles]:
    """Estimate quartiles to a relative rank error of at most ``RANK_ERROR``, in one pass without shuffling rows."""
    sketches = _compute_sketches(
        tables, [percentile / 100 for percentile in QUARTILES.values()]
    )
    return {
        (sketch.table, sketch.column): Quartiles(*sketch.estimates)
        for sketch in sketches
    }


def exact_quartiles(tables: Tables) -> dict[ColumnId, Quartiles]:
    """Compute the exact, linearly interpolated quartiles of every numeric column that has values.

    A sketch first brackets each quartile. Values outside the brackets then only need counting, so about one
    percent of a column's distinct values are shuffled and sorted.
    """
    bracket_bounds = [
        percentile / 100 + sign * _MARGIN
        for percentile in QUARTILES.values()
        for sign in (-1, 1)
    ]
    sketches = _compute_sketches(tables, bracket_bounds)
    if not sketches:
        return {}
    values = union_all(
        _unpivot_values(table, tables[table], sketches)
        for table in {sketch.table for sketch in sketches}
    )
    counts = (
        _collapse_between_brackets(values, sketches)
        .groupBy("column", "rough", "digits")
        .count()
    )
    exact_value = (
        col("digits").try_cast(f"decimal({_PRECISION},{_SCALE})").alias("exact")
    )
    histogram = counts.withColumn("value", struct("rough", exact_value))
    retained_fraction = len(bracket_bounds) * (_MARGIN + RANK_ERROR)
    max_group_size = _MIN_VALUES_TO_NARROW + math.ceil(
        retained_fraction * max(sketch.values for sketch in sketches)
    )
    order_stats_df = order_statistics(histogram, ["column"], QUARTILES, max_group_size)
    quartiles = {}
    for sketch_index, *quartile_bounds in order_stats_df.collect():
        table, column = sketches[sketch_index][:2]
        is_exact = _fits_exactly(tables[table].schema[column])
        quartiles[table, column] = Quartiles(
            *(_interpolate(*bounds, is_exact) for bounds in quartile_bounds)
        )
    return quartiles


def _compute_sketches(tables: Tables, probabilities: Sequence[float]) -> list[_Sketch]:
    """Return the value count and approximate quantiles of every non-empty numeric column, sorted by table and name."""

    def build_aggregates(_table: str, field: StructField) -> list[str]:
        value = f"double({number_sql(field)})"
        probabilities_sql = ", ".join(map(literal_sql, probabilities))
        return [
            f"count({value})",
            f"percentile_approx({value}, array({probabilities_sql}), {round(1 / RANK_ERROR)})",
        ]

    coalesced = {table: df.coalesce(_MAX_SKETCHES) for table, df in tables.items()}
    sketch_df = summarize(
        coalesced,
        per_column(
            "n bigint, estimates array<double>", build_aggregates, numeric_fields
        ),
    )
    return sorted(_Sketch(*row) for row in sketch_df.collect() if row.n)


def _unpivot_values(
    table: str, df: DataFrame, sketches: Sequence[_Sketch]
) -> DataFrame:
    """Unpivot to one row per value: sketch index (``column``), double (``rough``) and exact ``digits`` if needed."""
    sketch_indices = [
        index for index, sketch in enumerate(sketches) if sketch.table == table
    ]
    fields = [df.schema[sketches[index].column] for index in sketch_indices]
    doubles_sql = ", ".join(f"double({number_sql(field)})" for field in fields)
    cases_sql = " ".join(
        f"WHEN {index} THEN {_digits_sql(field, '_rough')}"
        for index, field in enumerate(fields)
    )
    return (
        df.selectExpr("*", f"posexplode(array({doubles_sql})) AS (_slot, _rough)")
        .filter("_rough IS NOT NULL")
        .selectExpr(
            f"_slot + {sketch_indices[0]} AS column",
            "_rough AS rough",
            f"CASE _slot {cases_sql} END AS digits",
        )
    )


def _digits_sql(field: StructField, double_sql: str) -> str:
    """Return SQL for the value as a string if it has too many digits for a double, or an empty string otherwise."""
    if not _fits_exactly(field):
        return "''"
    limit = f"1e{_DOUBLE_PRECISION_DIGITS - getattr(field.dataType, 'scale', 0)}"
    return f"if(abs({double_sql}) < {limit}, '', string({number_sql(field)}))"


def _fits_exactly(field: StructField) -> bool:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        return (
            data_type.scale <= _SCALE
            and data_type.precision - data_type.scale <= _PRECISION - _SCALE
        )
    return not is_floating(field)


def _collapse_between_brackets(
    values: DataFrame, sketches: Sequence[_Sketch]
) -> DataFrame:
    """Replace all values between two brackets of a column with one placeholder that preserves the sort order."""
    unbounded = [-math.inf, math.inf] * len(QUARTILES)
    bounds = [
        sketch.estimates if sketch.values >= _MIN_VALUES_TO_NARROW else unbounded
        for sketch in sketches
    ]

    def lookup_sql(numbers: Sequence[float]) -> str:
        return f"array({', '.join(map(literal_sql, numbers))})[column]"

    transposed_bounds = list(zip(*bounds, strict=True))
    brackets = list(zip(transposed_bounds[::2], transposed_bounds[1::2], strict=True))
    in_range = " OR ".join(
        f"rough >= {lookup_sql(lows)} AND rough <= {lookup_sql(highs)}"
        for lows, highs in brackets
    )
    placeholder_cases = " ".join(
        f"WHEN rough < {lookup_sql(lows)} THEN {lookup_sql([math.nextafter(low, -math.inf) for low in lows])}"
        for lows, _ in brackets
    )
    return values.selectExpr("*", f"{in_range} AS inside").selectExpr(
        "column",
        f"CASE WHEN inside THEN rough {placeholder_cases} ELSE {literal_sql(math.inf)} END AS rough",
        "if(inside, digits, '') AS digits",
    )


def _interpolate(lower: Row, upper: Row, fraction: Decimal, is_exact: bool) -> Number:
    if not is_exact:
        return (
            lower.rough
            if lower == upper
            else lower.rough + (upper.rough - lower.rough) * float(fraction)
        )
    low, high = (bound.exact or Decimal(repr(bound.rough)) for bound in (lower, upper))
    with localcontext(prec=_PRECISION):
        return (low + (high - low) * fraction).normalize()
