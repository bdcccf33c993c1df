"""Extract phase: copy source tables in full to the raw zone, one CSV dataset per source and table."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.execution import map_concurrently, create_small_df
from starmart.operators.columns import union_all
from starmart.sources import storage
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.datasets import POSITIONS_FILE
from starmart.sources.errors import READ_ERRORS, summarize_error
from starmart.sources.raw_zone import dataset_name
from starmart.sources.systems import SourceSystem

# Tables requested from every source system.
TABLES_TO_EXTRACT = (
    "Orders",
    "Order Details",
    "Customers",
    "Employees",
    "EmployeeTerritories",
    "Territories",
    "Region",
    "shippers",
)
# Desktop databases list system tables with this prefix alongside user tables.
SYSTEM_TABLE_PREFIX = "MSys"

EXTRACTED = "extracted"
FAILED = "failed"
NOT_FOUND = "not found"
UNREACHABLE = "unreachable"
REUSED = "reused"

log = logging.getLogger(__name__)


class ExtractionResult(NamedTuple):
    """Outcome of extracting one requested table from one source."""

    source: str
    wanted_name: str
    status: str
    matched_name: str | None = None
    dataset: str | None = None
    error: str | None = None


def extract_listed(
    spark: SparkSession,
    source: SourceSystem,
    raw_folder: str,
    tables: Sequence[str] = TABLES_TO_EXTRACT,
) -> list[ExtractionResult]:
    """Extract tables by exact name. A failed table is reported and does not stop the others."""
    return _extract(
        spark, source, raw_folder, tables, lambda requested, _catalog: requested
    )


def extract_matched(
    spark: SparkSession,
    source: SourceSystem,
    raw_folder: str,
    tables: Sequence[str] = TABLES_TO_EXTRACT,
) -> list[ExtractionResult]:
    """Extract the requested tables found in the source's catalog, ignoring case and spaces in their names."""
    return _extract(spark, source, raw_folder, tables, match_table)


def match_table(requested: str, catalog: Sequence[str]) -> str | None:
    """Look up a table name in the catalog, ignoring case and spaces but preferring an exact match."""

    def normalize(name: str) -> str:
        return "".join(name.lower().split(" "))

    matches = [
        name
        for name in catalog
        if normalize(name) == normalize(requested)
        and not name.startswith(SYSTEM_TABLE_PREFIX)
    ]
    return requested if requested in matches else min(matches, default=None)


def _extract(
    spark: SparkSession,
    source: SourceSystem,
    raw_folder: str,
    tables: Sequence[str],
    resolve_table: Callable[[str, Sequence[str]], str | None],
) -> list[ExtractionResult]:
    try:
        catalog = source.table_names(spark)
    except READ_ERRORS as error:
        log.warning(
            "skipping source %s, which cannot be reached: %s",
            source.name,
            summarize_error(error),
        )
        return [
            ExtractionResult(
                source.name, requested, UNREACHABLE, error=summarize_error(error)
            )
            for requested in tables
        ]

    def extract_table(requested: str) -> ExtractionResult:
        table = resolve_table(requested, catalog)
        dataset = dataset_name(source.name, requested)
        if table is None:
            log.info("source %s has no table %s", source.name, requested)
            return ExtractionResult(source.name, requested, NOT_FOUND)
        try:
            source_data = source.read(spark, table)
            write_csv(
                source_data.rows,
                _path(raw_folder, dataset),
                declare_schema=source_data.has_types,
            )
            if source_data.numbered_by_position:
                storage.write_text(
                    spark, f"{_path(raw_folder, dataset)}/{POSITIONS_FILE}", ""
                )
        except READ_ERRORS as error:
            log.warning(
                "could not extract %s from %s: %s",
                table,
                source.name,
                summarize_error(error),
            )
            return ExtractionResult(
                source.name, requested, FAILED, table, error=summarize_error(error)
            )
        log.info("extracted %s from %s as %s", table, source.name, dataset)
        return ExtractionResult(source.name, requested, EXTRACTED, table, dataset)

    return map_concurrently(spark, extract_table, tables)


def reuse_if_unreachable(
    result: ExtractionResult, existing_datasets: Sequence[str]
) -> ExtractionResult:
    """Fall back to a table's previous extract, if any, when its source is unreachable."""
    dataset = dataset_name(result.source, result.wanted_name)
    if result.status != UNREACHABLE or dataset not in existing_datasets:
        return result
    log.warning("reusing the earlier extract %s", dataset)
    return result._replace(status=REUSED, dataset=dataset)


def extraction_report(
    spark: SparkSession, raw_folder: str, extractions: Sequence[ExtractionResult]
) -> DataFrame:
    """Return the extraction results as a DataFrame, with ``row_count`` read back from each written dataset."""
    report = create_small_df(
        spark,
        extractions,
        ", ".join(f"{name} string" for name in ExtractionResult._fields),
    )

    def count_rows(dataset: str) -> DataFrame:
        return (
            read_csv(spark, _path(raw_folder, dataset))
            .groupBy()
            .count()
            .withColumn("dataset", lit(dataset))
        )

    count_dfs = map_concurrently(
        spark, count_rows, [result.dataset for result in extractions if result.dataset]
    )
    row_counts = union_all(
        [create_small_df(spark, [], "dataset string, count bigint"), *count_dfs]
    )
    return report.join(row_counts, "dataset", "left").select(
        *ExtractionResult._fields, col("count").alias("row_count")
    )


def _path(raw_folder: str, dataset: str) -> str:
    return f"{raw_folder}/{dataset}.csv"
