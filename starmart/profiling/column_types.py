"""Infer the types of columns that were ingested as strings."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from starmart.operators.columns import cast_columns, quote_name
from starmart.profiling.per_column import Tables, per_column, summarize
from starmart.sources.raw_zone import RawZone

_INTEGER = "-?(0|[1-9][0-9]*)"
_FLOAT = rf"{_INTEGER}(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_MAX_BIGINT_DIGITS = 18


def infer_column_types(tables: Tables) -> DataFrame:
    """Return each column's non-empty value count and inferred type: ``empty``, ``integer``, ``float`` or ``text``.

    All values are scanned and the widest type is used. Unlike Spark's schema inference, this treats zero-padded
    codes such as ``00420`` and numbers with surrounding whitespace as text.
    """
    return _profile_fields(tables).drop("longest")


def with_inferred_types(raw: RawZone, tables: Tables) -> dict[str, DataFrame]:
    """Cast numeric columns of untyped datasets to their inferred types. Typed datasets are returned unchanged."""
    untyped = {name: df for name, df in tables.items() if not raw.open(name).has_types}
    types: dict[str, dict[str, str]] = {name: {} for name in tables}
    for profile in _profile_fields(untyped).collect() if untyped else []:
        if profile.inferred_type == "integer":
            types[profile.table_name][profile.column_name] = _wide_integer_type(
                profile.longest
            )
        elif profile.inferred_type == "float":
            types[profile.table_name][profile.column_name] = "double"
    return {name: cast_columns(df, types[name]) for name, df in tables.items()}


def _wide_integer_type(digits: int) -> str:
    if digits <= _MAX_BIGINT_DIGITS:
        return "bigint"
    return f"decimal({digits},0)" if digits <= 38 else "double"


def _profile_fields(tables: Tables) -> DataFrame:
    def build_aggregates(_table: str, field: StructField) -> list[str]:
        column = quote_name(field.name)
        type_rank = (
            rf"CASE WHEN {column} RLIKE r'^{_INTEGER}\z' THEN 0 WHEN {column} RLIKE r'^{_FLOAT}\z' THEN 1 "
            f"WHEN {column} <> '' THEN 2 END"
        )
        inferred_type = f"coalesce(get(array('integer', 'float', 'text'), max({type_rank})), 'empty')"
        return [f"count_if({column} <> '')", inferred_type, f"max(length({column}))"]

    return summarize(
        tables,
        per_column(
            "value_count bigint, inferred_type string, longest int", build_aggregates
        ),
    )
