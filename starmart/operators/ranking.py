"""Top-k selection and deduplication per group.

Spark applies a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each map task
therefore emits at most ``k`` rows per key, even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k(
    df: DataFrame,
    k: int,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the new column ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row by ``order_by``. Null is treated as a regular key value."""
    return top_k(df, 1, key_cols, order_by, "_rank").drop("_rank")
