"""Validate phase: check that the warehouse tables exist, are readable and are not empty."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.execution import map_concurrently, create_small_df
from starmart.operators.columns import column
from starmart.sources import storage
from starmart.sources.errors import READ_ERRORS, summarize_error, is_data_error
from starmart.warehouse.star import TABLES, Table

OK = "ok"
WARNING = "warning"
EMPTY = "empty"
UNREADABLE = "unreadable"
MISSING = "missing"

_REPORT_SCHEMA = "table_name string, status string, row_count bigint, null_cells bigint, passed boolean, warehouse_passed boolean"

log = logging.getLogger(__name__)


class _ValidationResult(NamedTuple):
    table_name: str
    status: str
    row_count: int | None = None
    null_cells: int | None = None

    @property
    def passed(self) -> bool:
        return self.status in (OK, WARNING)


def validate(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return one status row per table, with the overall result in ``warehouse_passed``.

    All tables are checked even if one fails. Nulls only produce a warning, since many columns are optional.
    """
    results = map_concurrently(
        spark, lambda table: _validate_table(spark, table, warehouse_folder), TABLES
    )
    all_passed = all(result.passed for result in results)
    statuses = ", ".join(f"{result.table_name} {result.status}" for result in results)
    if all_passed:
        log.info("validation passed: %s", statuses)
    else:
        log.warning("validation failed: %s", statuses)
    return create_small_df(
        spark,
        [(*result, result.passed, all_passed) for result in results],
        _REPORT_SCHEMA,
    )


def _validate_table(
    spark: SparkSession, table: Table, warehouse_folder: str
) -> _ValidationResult:
    """Validate one table. Counting every column forces a full scan, which surfaces corruption anywhere in a file."""
    path = table.parquet_path(warehouse_folder)
    if not storage.exists(spark, path):
        return _ValidationResult(table.name, MISSING)
    try:
        df = spark.read.parquet(path)
        row_count, *non_null_counts = df.agg(
            F.count("*"), *(F.count(column(name)) for name in df.columns)
        ).first()
    except READ_ERRORS as error:
        if not is_data_error(error):
            raise
        log.warning("%s cannot be read: %s", table.name, summarize_error(error))
        return _ValidationResult(table.name, UNREADABLE)
    null_count = sum(row_count - count for count in non_null_counts)
    return _ValidationResult(
        table.name,
        EMPTY if row_count == 0 else WARNING if null_count else OK,
        row_count,
        null_count,
    )
