"""Aggregations with no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_count,
    col,
    collect_list,
    collect_set,
    flatten,
    grouping_id,
    sort_array,
    struct,
    when,
)

from starmart.functions.text import empty_to_null

LIST_SEPARATOR = ", "


def concat_ordered(text_col: str, order_by: Sequence[str]) -> Column:
    """Concatenate a group's non-null strings in ``order_by`` order, keeping duplicates; null if there are none."""
    entries = collect_list(when(col(text_col).isNotNull(), struct(*order_by, text_col)))
    return empty_to_null(
        array_join(sort_array(entries).getField(text_col), LIST_SEPARATOR)
    )


def concat_distinct(array_col: str) -> Column:
    """Concatenate a group's distinct strings from an array column in code point order; null if there are none."""
    distinct_values = array_distinct(flatten(collect_set(array_col)))
    return empty_to_null(array_join(sort_array(distinct_values), LIST_SEPARATOR))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used in any other DataFrame."""
    return df.agg(agg_expr).scalar()


def subtotals(
    df: DataFrame,
    hierarchy: Sequence[str],
    measures: Sequence[Column],
    within: Sequence[str] = (),
    grand_total: bool = False,
) -> DataFrame:
    """Roll up to every prefix of ``hierarchy``. ``level`` is the prefix length, and deeper columns are null."""
    grouping_sets = [
        [*within, *hierarchy[:depth]]
        for depth in range(0 if grand_total else 1, len(hierarchy) + 1)
    ]
    level = len(hierarchy) - bit_count(grouping_id())
    totals = df.groupingSets(grouping_sets, *within, *hierarchy).agg(
        level.alias("level"), *measures
    )
    key_cols = [*within, "level", *hierarchy]
    return totals.select(*key_cols, *totals.columns[len(key_cols) :])
