"""Load phase: promote staging datasets to Parquet and CSV warehouse tables and write a schema file."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.execution import map_concurrently, run_concurrently, create_small_df
from starmart.operators.aggregates import scalar_aggregate
from starmart.operators.columns import union_all
from starmart.plans.ddl import create_table_statement
from starmart.sources import storage
from starmart.sources.csv_files import read_csv, write_csv
from starmart.warehouse.star import TABLES, Table

SCHEMA_FILE = "schema.sql"
LOADED, MISSING = "loaded", "missing"

_REPORT_SCHEMA = "staging_name string, table_name string, status string, parquet_rows bigint, csv_rows bigint"

log = logging.getLogger(__name__)


def find_unstaged_tables(
    spark: SparkSession, staging_folder: str, tables: Sequence[Table] = TABLES
) -> list[Table]:
    """Return the tables that have no dataset in the staging zone."""
    return [
        table
        for table in tables
        if not storage.exists(spark, table.staging_path(staging_folder))
    ]


def load(
    spark: SparkSession,
    staging_folder: str,
    warehouse_folder: str,
    tables: Sequence[Table] = TABLES,
) -> DataFrame:
    """Overwrite the Parquet and CSV copies of each staged table and report the row counts read back from them.

    Tables that were not staged are reported as missing and left unchanged.
    """
    missing = find_unstaged_tables(spark, staging_folder, tables)
    for table in missing:
        log.warning(
            "%s is not staged, so %s is not loaded", table.staging_name, table.name
        )
    staged_tables = [table for table in tables if table not in missing]
    dfs = map_concurrently(
        spark,
        lambda table: spark.read.parquet(table.staging_path(staging_folder)),
        staged_tables,
    )
    staged_dfs = dict(zip(staged_tables, dfs, strict=True))

    run_concurrently(
        spark,
        *(
            partial(write_csv, df, table.csv_path(warehouse_folder))
            for table, df in staged_dfs.items()
        ),
        *(
            partial(table.store, df, warehouse_folder)
            for table, df in staged_dfs.items()
        ),
    )
    if staged_dfs:
        statements = [
            create_table_statement(table, df.schema) for table, df in staged_dfs.items()
        ]
        storage.write_text(
            spark, f"{warehouse_folder}/{SCHEMA_FILE}", "\n".join(statements)
        )

    missing_report_rows = [
        (table.staging_name, table.name, MISSING, None, None) for table in missing
    ]
    load_reports = [
        _count_loaded_rows(table, df, warehouse_folder)
        for table, df in staged_dfs.items()
    ]
    return union_all(
        [create_small_df(spark, missing_report_rows, _REPORT_SCHEMA), *load_reports]
    )


def _count_loaded_rows(
    table: Table, staged_df: DataFrame, warehouse_folder: str
) -> DataFrame:
    spark = staged_df.sparkSession
    csv_df = read_csv(spark, table.csv_path(warehouse_folder), staged_df.schema)
    parquet_df = spark.read.schema(staged_df.schema).parquet(
        table.parquet_path(warehouse_folder)
    )
    return parquet_df.agg(count("*").alias("parquet_rows")).withColumns(
        {
            "staging_name": lit(table.staging_name),
            "table_name": lit(table.name),
            "status": lit(LOADED),
            "csv_rows": scalar_aggregate(csv_df, count("*")),
        }
    )
