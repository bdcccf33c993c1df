"""Incremental loading of orders and order lines from new sources or later extracts into the sales fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import scratch_space
from starmart.functions.dates import date_key
from starmart.incremental.ledger import (
    MEASURES_SCHEMA,
    Ledger,
    extract_line_rows,
    extract_order_rows,
    precedence_order,
)
from starmart.incremental.upsert import CHANGE_COLUMNS, upsert, with_latest_changes
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import scope_key, with_line_amount

_SCHEMA = (
    "fact_id bigint, bk_order_id bigint, productid bigint, customerid string, employeeid bigint, sk_date int, "
    f"{MEASURES_SCHEMA}, delivery_status string"
)


class IncrementalFactTable:
    """A persisted fact table with business keys. After any series of merges, its lines and values match a full rebuild.

    With ``by_source``, order ids are scoped to their source, and the table has a ``source`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = (),
        by_source: bool = False,
    ):
        self._ledger = Ledger(spark, folder, priority, by_source)
        schema = f"{_SCHEMA}, {'source string, ' if by_source else ''}{CHANGE_COLUMNS}"
        self._facts = KeyedTable(
            spark,
            f"{folder}/facts",
            schema,
            ["bk_order_id", "productid", *scope_key(by_source)],
        )
        self._priority = priority

    def merge(self, raw_zone: RawZone) -> None:
        """Merge a raw zone's orders and order lines. The first merge performs the initial load.

        The facts are committed last, so a partially failed merge does not affect the next one.
        Rows without source row numbers rank after all rows from earlier merges.
        """
        version = self._facts.next_version()
        batch = raw_zone.with_each(lambda dataset: dataset.as_delivery(version))
        lines = extract_line_rows(batch)
        initial_row_count = lines.count() if version == 0 else 0
        with scratch_space(raw_zone.spark):
            affected_lines = self._ledger.absorb(
                extract_order_rows(batch), lines, version
            )
            facts = affected_lines.withColumnRenamed(
                "orderid", "bk_order_id"
            ).withColumn("sk_date", date_key("order_ts"))
            updates = facts.drop("order_ts", "total_amount")
            upsert(
                self._facts,
                updates,
                "fact_id",
                version,
                precedence_order(self._priority),
                with_line_amount,
                initial_row_count,
            )

    def read(self) -> DataFrame:
        """Return the facts with each row's change status from the latest merge."""
        return with_latest_changes(self._facts)
