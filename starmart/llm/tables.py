"""Helpers for reading corpus tables and appending operator results as columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8

from starmart.operators.columns import quote_name
from starmart.sources import storage

# A Parquet file up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    A single small file is repartitioned across all cores because text processing is CPU-intensive.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        storage.is_folder(spark, path)
        or storage.size_in_bytes(spark, path) > _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or spaces."""
    return col(quote_name(name))


def sanitize_text_column(name: str) -> Column:
    """Sanitize a text column for use by any operator: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def append_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct with fields ``field_names`` into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of how many downstream filters and projections use its fields.
    """
    struct_column = unique_column_name(df, "_fields")
    return (
        df.withColumn(struct_column, struct)
        .drop(*field_names)
        .select("*", inline(array(struct_column)))
        .drop(struct_column)
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
