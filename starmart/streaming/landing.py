"""Streaming ingestion of raw order lines into a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starmart.sources.datasets import write_parquet
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import RawZone
from starmart.streaming.live_table import LiveTable, add_to_totals
from starmart.warehouse.consolidation import conform
from starmart.warehouse.entities import ORDER_LINES

_COUNTS_SCHEMA = (
    "source string, column_name string, row_count bigint, null_count bigint"
)


class LandedLines(LiveTable):
    """Raw order lines from all sources, ingested exactly once with a conformed schema and running null counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, ["source", "column_name"]
        )

    def arrivals(self, raw: RawZone) -> DataFrame:
        return conform(raw, ORDER_LINES).select("source", "row_no", *ORDER_LINES.types)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        landed = write_parquet(batch, f"{self.folder}/lines/batch={version}")
        null_counts = [
            count_if(col(name).isNull()).alias(name) for name in ORDER_LINES.types
        ]
        source_counts = landed.groupBy("source").agg(
            count("*").alias("row_count"), *null_counts
        )
        column_counts = source_counts.unpivot(
            ["source", "row_count"], None, "column_name", "null_count"
        )
        add_to_totals(self._counts, column_counts, version)

    def read(self) -> DataFrame:
        """Return row and null counts per source and column."""
        return self._counts.read()

    def lines(self) -> DataFrame:
        """Return the ingested order lines."""
        return self.spark.read.parquet(f"{self.folder}/lines").drop("batch")
