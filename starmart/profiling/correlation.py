"""Pearson correlations between the numeric columns of a table.

Rows are grouped by null mask. Within a group, every non-null column pair covers the same rows, so each row needs
aggregating only once per column and once per pair. Only the group totals are exploded into pairs.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from starmart.execution import map_concurrently, create_small_df
from starmart.operators.aggregates import sum_columns
from starmart.profiling.per_column import (
    Tables,
    centered_value_sql,
    number_sql,
    numeric_fields,
)
from starmart.profiling.quartiles import ColumnId, Number

# Above this ratio of sum of squares to mean-centered sum of squares, cancellation loses too much precision.
_MAX_CANCELLATION = 1e4
_SCHEMA = "table_name string, column_a string, column_b string, pair_count bigint, correlation double"


def correlation_matrix(
    tables: Tables, offsets: Mapping[ColumnId, Number] | None = None
) -> DataFrame:
    """Compute the correlation of every ordered pair of numeric columns, over the rows where both have a value.

    The result is null if either column is constant on those rows, a case where Spark's ``corr`` would fail. Columns
    are shifted by their minimum for numerical stability. Pass ``offsets``, a value within each column's range, to
    skip the scan that finds the minima.
    """

    def correlate_table(table: str) -> set[tuple]:
        df = tables[table]
        fields = numeric_fields(tables[table])
        column_offsets = (
            None
            if offsets is None
            else [offsets.get((table, field.name)) for field in fields]
        )
        rows = set()
        for (a, b), totals in _pair_totals(df, column_offsets).items():
            if _is_imprecise(totals):
                # This pair's values are clustered far from a column's offset, so recompute with pair-specific offsets.
                pair_df = df.selectExpr(
                    f"{number_sql(fields[a])} AS x", f"{number_sql(fields[b])} AS y"
                ).dropna()
                totals = _pair_totals(pair_df, None)[0, 1]
            rows |= {
                (table, fields[x].name, fields[y].name, totals.n, _pearson(totals))
                for x, y in ((a, b), (b, a))
            }
        return rows

    spark = next(iter(tables.values())).sparkSession
    return create_small_df(
        spark,
        sorted(set().union(*map_concurrently(spark, correlate_table, tables))),
        _SCHEMA,
    )


def _pair_totals(
    df: DataFrame, offsets: list[Number | None] | None
) -> dict[tuple[int, int], Row]:
    """Compute each column pair's count, sums, sums of squares and sum of products after subtracting the offsets."""
    if not (fields := numeric_fields(df)):
        return {}
    offsets = (
        offsets
        or df.selectExpr(*(f"min({number_sql(field)})" for field in fields)).first()
    )
    indices = range(len(fields))
    pairs = list(combinations_with_replacement(indices, 2))
    centered = df.selectExpr(
        *(f"{centered_value_sql(fields[n], offsets[n])} AS c{n}" for n in indices)
    )
    null_masks = (
        " + ".join(f"if(c{n} IS NULL, {1 << n % 62}L, 0)" for n in indices[k : k + 62])
        for k in indices[::62]
    )
    group_totals = centered.groupBy(*map(expr, null_masks)).agg(
        expr("count(*) AS n"),
        expr(f"array({', '.join(f'sum(c{n})' for n in indices)}) AS sums"),
        expr(f"array({', '.join(f'sum(c{n} * c{n})' for n in indices)}) AS squares"),
        expr(f"array({', '.join(f'sum(c{a} * c{b})' for a, b in pairs)}) AS products"),
    )
    a, b = (f"array({', '.join(map(str, side))})[pair]" for side in zip(*pairs))
    exploded = group_totals.selectExpr(
        "*", "posexplode(products) AS (pair, xy)"
    ).filter("xy IS NOT NULL")
    partial_sums = exploded.selectExpr(
        "*", f"sums[{a}] x", f"sums[{b}] y", f"squares[{a}] xx", f"squares[{b}] yy"
    )
    pair_totals = (
        partial_sums.groupBy("pair")
        .agg(*sum_columns("n", "x", "y", "xx", "yy", "xy"))
        .collect()
    )
    return dict.fromkeys(pairs, Row(n=0)) | {
        pairs[totals.pair]: totals for totals in pair_totals
    }


def _centered_sums_of_squares(totals: Row) -> tuple[float, float]:
    return (
        totals.xx - totals.x * totals.x / totals.n,
        totals.yy - totals.y * totals.y / totals.n,
    )


def _is_imprecise(totals: Row) -> bool:
    if totals.n < 2:
        return False
    ss_x, ss_y = _centered_sums_of_squares(totals)
    return totals.xx > _MAX_CANCELLATION * ss_x or totals.yy > _MAX_CANCELLATION * ss_y


def _pearson(totals: Row) -> float | None:
    if totals.n < 2 or not all(
        0 < ss < math.inf for ss in _centered_sums_of_squares(totals)
    ):
        return None
    ss_x, ss_y = _centered_sums_of_squares(totals)
    denominator = ss_x if ss_x == ss_y else math.sqrt(ss_x) * math.sqrt(ss_y)
    return max(
        -1.0, min((totals.xy - totals.x * totals.y / totals.n) / denominator, 1.0)
    )
