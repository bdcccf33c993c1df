"""Row previews of raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.internal import InternalFunction

from starmart.operators.columns import column, find_column, union_labelled
from starmart.operators.ranking import top_k
from starmart.sources.datasets import ROW_NO
from starmart.sources.raw_zone import RawZone

PREVIEW_ROWS = 3


def preview(
    df: DataFrame, *sort_candidates: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows, sorted by the first candidate column present, falling back to the first column."""
    sort_column = find_column(df, *sort_candidates) or df.columns[0]
    return df.orderBy(column(sort_column).asc_nulls_last()).limit(rows)


def preview_aggregate(df: DataFrame, rows: int = PREVIEW_ROWS) -> Column:
    """Collect the first rows by row number into an array, for use in a job that already aggregates the table.

    Spark's bounded top-k aggregate is not exposed in ``pyspark.sql.functions``.
    """
    row_struct = struct(ROW_NO, *map(column, df.drop(ROW_NO).columns))
    return InternalFunction.collect_top_k(row_struct, rows, reverse=True)


def preview_zone(raw: RawZone, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a :func:`preview` of every dataset by row number, with rows serialized as JSON and null fields omitted."""
    previews = {}
    for name, df in raw.datasets().items():
        preview_df = preview(df, ROW_NO, rows=rows).drop(ROW_NO)
        previews[name] = preview_df.selectExpr(
            "monotonically_increasing_id() AS place", "to_json(struct(*)) AS record"
        )
    if not previews:
        raise FileNotFoundError("the raw zone has no dataset to preview")
    ranked_df = top_k(
        union_labelled(previews, "dataset"), rows, ["dataset"], ["place"], "position"
    )
    return ranked_df.select("dataset", "position", "record")
