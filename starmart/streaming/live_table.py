"""Shared streaming logic for live tables, with exactly-once processing across restarts.

Arbitrarily late data is accepted, so there is no watermark, and state is stored in Parquet tables instead of
executor memory. Batch n reads those tables as they were before version n and writes version n. Spark replays an
unfinished batch with the same ID and rows, so a retry idempotently rewrites the same version.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.execution import scratch_space
from starmart.operators.aggregates import sum_columns
from starmart.operators.columns import union_all
from starmart.sources.datasets import assign_missing_row_numbers
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import FILES_PER_BATCH, RawZone


class LiveTable(ABC):
    """Base class for a table maintained by a streaming query, with its data and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def arrivals(self, raw: RawZone) -> DataFrame:
        """Return the table's input rows from the raw zone."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch to the table. Reapplying the latest version is idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def catch_up(
        self, raw: RawZone, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all pending files, stop the stream, and return the table."""
        self._start(raw, files_per_batch, availableNow=True).awaitTermination()
        return self.read()

    def follow(
        self,
        raw: RawZone,
        every: str = "1 minute",
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Process new files at the given trigger interval until the returned query is stopped."""
        return self._start(raw, files_per_batch, processingTime=every)

    def _start(
        self, raw: RawZone, files_per_batch: int, **trigger: object
    ) -> StreamingQuery:
        input_df = self.arrivals(raw.as_streams(files_per_batch))
        if not input_df.isStreaming:
            raise FileNotFoundError(
                f"the raw zone has no dataset that {type(self).__name__} could follow"
            )
        writer = input_df.writeStream.foreachBatch(self._run_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _run_batch(self, batch: DataFrame, version: int) -> None:
        with scratch_space(self.spark):
            self.apply_batch(assign_missing_row_numbers(batch), version)


def add_to_totals(totals: KeyedTable, deltas: DataFrame, version: int) -> None:
    """Add signed deltas to the stored totals by key. Rows whose totals reach zero are retained."""
    measures = [name for name in totals.columns if name not in totals.key]
    combined = union_all(
        [totals.read(before=version), deltas.withColumn("_touched", lit(True))]
    )
    updated = combined.groupBy(*totals.key).agg(
        *sum_columns(*measures), bool_or("_touched").alias("_touched")
    )
    totals.commit(updated.filter("_touched"), version)
