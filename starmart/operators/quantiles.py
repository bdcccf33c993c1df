"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module works from value
counts instead, and locates the target positions with a distributed cumulative count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starmart.operators.running import running_totals

MEDIAN = {"median": 50}
QUARTILES = {"q1": 25, **MEDIAN, "q3": 75}


def order_statistics(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, int],
    max_group_size: int | None = None,
) -> DataFrame:
    """Return the two values around the zero-based position ``p / 100 * (n - 1)`` for each group and percentile ``p``.

    ``histogram_df`` has one row per group and non-null ``value``, with its ``count``. Each percentile yields a
    struct of ``lower``, ``upper`` and the interpolation ``fraction`` between them. See :func:`running_totals` for
    ``max_group_size``.
    """
    cumulative_df = running_totals(
        histogram_df, group_cols, ["value"], {"seen": col("count")}, max_group_size
    )

    def build_bounds_sql(percentile: int) -> str:
        position_x100 = f"((seen_overall - 1) * {percentile})"
        return f"""named_struct(
            'lower', min(value) FILTER (WHERE seen > {position_x100} DIV 100),
            'upper', min(value) FILTER (WHERE seen > ({position_x100} + 99) DIV 100),
            'fraction', CAST(min({position_x100} % 100) AS decimal(2,0)) * 0.01
        )"""

    return cumulative_df.groupBy(*group_cols).agg(
        *(expr(f"{build_bounds_sql(p)} AS {name}") for name, p in percentiles.items())
    )


def exact_quantiles(
    histogram_df: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one column per percentile with the linearly interpolated value. Decimal values stay exact."""
    interpolation_exprs = (
        f"{name}.lower + ({name}.upper - {name}.lower) * {name}.fraction AS {name}"
        for name in percentiles
    )
    return order_statistics(histogram_df, group_cols, percentiles).selectExpr(
        *group_cols, *interpolation_exprs
    )
