"""Live tables for consolidated orders and daily delivery counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, when

from starmart.functions.dates import date_key
from starmart.functions.measures import is_delivered
from starmart.incremental.ledger import (
    LINEAGE_SCHEMA,
    upsert_by_precedence,
    extract_order_rows,
    orders_table,
    precedence_order,
)
from starmart.sources.datasets import DELIVERY
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import RawZone
from starmart.streaming.live_table import LiveTable, add_to_totals

_STATE_SCHEMA = f"{LINEAGE_SCHEMA}, orderid bigint, sk_date int, delivery_status string"
_COUNTS_SCHEMA = "source string, sk_date int, delivered bigint, not_delivered bigint"


class LiveOrders(LiveTable):
    """Consolidated orders. An incoming row replaces the stored row if it takes precedence and is ignored otherwise."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = (),
        by_source: bool = False,
    ):
        super().__init__(spark, folder)
        self._orders = orders_table(spark, folder, by_source)
        self._priority = priority

    def arrivals(self, raw: RawZone) -> DataFrame:
        return extract_order_rows(raw)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        upsert_by_precedence(
            self._orders, batch, precedence_order(self._priority), version
        )

    def read(self) -> DataFrame:
        return self._orders.read().drop(DELIVERY)


class LiveDailyDelivery(LiveTable):
    """Delivered and undelivered order counts per source and order date, based on each order's latest extract.

    When a later extract changes an order's date or status, its previous contribution is retracted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._states = KeyedTable(
            spark, f"{folder}/orders", _STATE_SCHEMA, ["orderid", "source"]
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, ["source", "sk_date"]
        )

    def arrivals(self, raw: RawZone) -> DataFrame:
        valid_orders = extract_order_rows(raw).filter("orderid IS NOT NULL")
        return valid_orders.withColumn("sk_date", date_key("order_ts")).select(
            *self._states.columns
        )

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        upserted = upsert_by_precedence(
            self._states, batch, [desc(DELIVERY), desc("row_no")], version
        )
        replaced = self._states.read(
            before=version, matching=upserted.select(*self._states.key)
        )
        add_to_totals(
            self._counts, _count(upserted, 1).unionByName(_count(replaced, -1)), version
        )

    def read(self) -> DataFrame:
        return self._counts.read().filter("delivered + not_delivered > 0")


def _count(orders: DataFrame, sign: int) -> DataFrame:
    delivered = when(is_delivered(), sign).otherwise(0)
    return orders.select(
        "source",
        "sk_date",
        delivered.alias("delivered"),
        (sign - delivered).alias("not_delivered"),
    )
