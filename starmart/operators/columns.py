"""Schema alignment for tables from different source systems."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    regexp_replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import NumericType

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class ColumnClashError(ValueError):
    """Raised when two columns of a table would end up with the same name."""


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quote_name(name))


def normalize_name(name: str) -> str:
    """Lowercase a name and remove spaces and underscores, so ``Order ID``, ``OrderID`` and ``order_id`` match."""
    return "".join(
        character for character in name.strip().lower() if character not in " _"
    )


def normalize_names(names: Sequence[str], keep: Sequence[str] = ()) -> list[str]:
    """Normalize all names except those in ``keep``. Raise :class:`ColumnClashError` on a collision."""
    normalized = [name if name in keep else normalize_name(name) for name in names]
    counts = Counter(normalized)
    collisions = [
        name
        for name, result in zip(names, normalized, strict=True)
        if counts[result] > 1
    ]
    if collisions:
        raise ColumnClashError(f"columns {collisions} cannot be told apart")
    return normalized


def normalize_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the columns with :func:`normalize_names`."""
    return df.toDF(*normalize_names(df.columns, keep))


def find_column(df: DataFrame, *candidates: str) -> str | None:
    """Return the actual column name for the first candidate that matches after normalization, or ``None``."""
    actual_names = {normalize_name(name): name for name in df.columns}
    return next(
        (
            actual_names[name]
            for name in map(normalize_name, candidates)
            if name in actual_names
        ),
        None,
    )


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each canonical name missing from ``df``, rename the first matching alias to it."""
    matches = {
        canonical: find_column(df, canonical, *alternatives)
        for canonical, alternatives in aliases.items()
    }
    renames = {
        name: canonical
        for canonical, name in matches.items()
        if name not in (None, canonical)
    }
    return df.withColumnsRenamed(renames) if renames else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, ignoring missing columns. Values that cannot be cast become null."""
    casts = {
        name: lenient_cast(column(name), source_type, types[name])
        for name, source_type in df.dtypes
        if types.get(name, source_type) != source_type
    }
    return df.withColumns(casts) if casts else df


def lenient_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Cast ``value`` from ``source_type`` to ``target_type``, returning null if the cast fails."""
    if source_type == "string" and target_type in _INTEGER_TYPES:
        # Exports write ids as 2.0 when a column contains nulls. Casting via double would corrupt 64-bit ids.
        return regexp_replace(value, r"\.0*\s*\z", "").try_cast(target_type)
    if source_type.startswith("timestamp") and target_type == "string":
        return substring_index(value.cast(target_type), ".", 1)
    return value.try_cast(target_type)


def add_absent_columns(
    df: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add any missing columns in ``types``, filled with their default or null. Existing nulls are not filled."""
    existing = set(df.columns)
    missing = {
        name: lit((defaults or {}).get(name)).cast(dtype)
        for name, dtype in types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def replace_with_null(df: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Replace any of ``null_values`` with null in all string columns."""
    if not null_values:
        return df
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: when(~column(name).isin(*null_values), column(name))
            for name in string_cols
        }
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced.

    This also keeps the expression out of codegen, as the JVM will not compile generated code that grows too large.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_aligned(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but resolve type conflicts: numeric types widen and other mismatches become strings."""
    type_families: dict[str, set[str]] = {}
    for df in dfs:
        numeric_cols = numeric_columns(df)
        for name, dtype in df.dtypes:
            type_families.setdefault(name, set()).add(
                "number" if name in numeric_cols else dtype
            )
    string_casts = {
        name: "string" for name, families in type_families.items() if len(families) > 1
    }
    return union_all(cast_columns(df, string_casts) for df in dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
