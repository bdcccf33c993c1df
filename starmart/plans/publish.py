"""Publish the warehouse as SQL tables with explicit column types and validated primary keys."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, length, lit

from starmart.execution import map_concurrently
from starmart.operators.aggregates import scalar_aggregate
from starmart.operators.columns import quote_name, union_all
from starmart.plans.ddl import MAX_TEXT_LENGTH, sql_type
from starmart.sources.datasets import write_parquet
from starmart.warehouse.star import TABLES, Star, Table


class PrimaryKeyError(ValueError):
    """Raised when a table's primary key contains null or duplicate values."""


def publish(star: Star, folder: str, database: str | None = None) -> DataFrame:
    """Create or replace the four tables in the session catalog and report published and rejected row counts.

    Data is written to ``<folder>/tables``. Rows with a string too long for its column are written to
    ``<folder>/rejected`` instead of being truncated. Spark does not enforce primary keys, so all four are validated
    first, and no table is replaced if any check fails.
    """
    spark = star.facts.sparkSession
    dfs = star.tables()
    names = {
        table: ".".join(quote_name(part) for part in (database, table.name) if part)
        for table in TABLES
    }
    map_concurrently(spark, lambda table: _check_primary_key(table, dfs[table]), TABLES)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    for name in names.values():
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise FileExistsError(
                f"{name} was not published by this job, and dropping it could delete its data"
            )
    reports = map_concurrently(
        spark, lambda table: _publish(table, dfs[table], names[table], folder), TABLES
    )
    return union_all(reports)


def _check_primary_key(table: Table, df: DataFrame) -> None:
    key = table.primary_key
    if (
        violation_count := df.groupBy(key)
        .count()
        .filter(f"count > 1 OR {key} IS NULL")
        .count()
    ):
        raise PrimaryKeyError(
            f"{table.name}.{key} has {violation_count} null or repeated values"
        )


def _publish(table: Table, df: DataFrame, name: str, folder: str) -> DataFrame:
    spark = df.sparkSession
    column_ddl = ", ".join(
        f"{quote_name(field.name)} {sql_type(field.dataType)}" for field in df.schema
    )
    location = f"{folder}/tables/{table.name}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({column_ddl}) USING parquet LOCATION {{location}}",
        location=location,
    )

    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    too_long = reduce(
        or_, (length(column) > MAX_TEXT_LENGTH for column in string_columns), lit(False)
    ).eqNullSafe(True)
    df.filter(~too_long).write.insertInto(name, overwrite=True)
    rejected = write_parquet(df.filter(too_long), f"{folder}/rejected/{table.name}")
    published = spark.table(name).agg(count("*").alias("published_rows"))
    return published.select(
        lit(table.name).alias("table_name"),
        lit(table.primary_key).alias("primary_key"),
        "published_rows",
        scalar_aggregate(rejected, count("*")).alias("rejected_rows"),
    )
