"""Transform phase: consolidate the raw zone and write the three dimensions and the fact table to staging."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.execution import map_concurrently, scratch_space
from starmart.functions.measures import TOTAL_TYPE, sum_amounts
from starmart.operators.columns import union_all
from starmart.sources import storage
from starmart.sources.datasets import write_parquet
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.star import FACT_SALES, TABLES, Star, Table

SKIPPED_FILE = "_skipped.json"

_STATE_FILE = "_state"
_WRITING, _COMPLETE = "writing", "complete"


def transform(
    raw: RawZone,
    staging_folder: str,
    by_source: bool = False,
    guess_dates: bool = False,
) -> DataFrame:
    """Overwrite the four staging datasets and report the row count, key range and revenue written to each.

    A table missing from every source is treated as empty, and the output schemas stay the same. Corrupt datasets
    skipped by the zone's read options are listed in ``SKIPPED_FILE`` in the staging folder.
    """
    with scratch_space(raw.spark):
        dfs = Star.plan(raw, by_source, guess_dates).tables()
        storage.write_text(raw.spark, f"{staging_folder}/{_STATE_FILE}", _WRITING)
        summaries = map_concurrently(
            raw.spark, lambda table: _stage(table, dfs[table], staging_folder), TABLES
        )
        storage.write_text(
            raw.spark,
            f"{staging_folder}/{SKIPPED_FILE}",
            json.dumps(raw.skipped, indent=2),
        )
        storage.write_text(raw.spark, f"{staging_folder}/{_STATE_FILE}", _COMPLETE)
    return union_all(summaries)


def _stage(table: Table, df: DataFrame, staging_folder: str) -> DataFrame:
    staged_df = write_parquet(df, table.staging_path(staging_folder))
    revenue = (
        sum_amounts("total_amount")
        if table == FACT_SALES
        else lit(None).cast(TOTAL_TYPE)
    )
    return staged_df.agg(
        lit(table.staging_name).alias("dataset"),
        count("*").alias("row_count"),
        F.min(table.primary_key).cast("bigint").alias("min_key"),
        F.max(table.primary_key).cast("bigint").alias("max_key"),
        revenue.alias("revenue"),
    )


def was_interrupted(spark: SparkSession, staging_folder: str) -> bool:
    """Return whether the last transform stopped mid-write, which can leave a mix of datasets from two builds."""
    state_path = f"{staging_folder}/{_STATE_FILE}"
    return (
        storage.exists(spark, state_path)
        and storage.read_text(spark, state_path) != _COMPLETE
    )
