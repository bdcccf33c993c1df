"""Incrementally maintained tables of consolidated orders and order lines.

Deduplication precedence depends only on row contents, never on arrival order, so any split into batches produces
the same tables as one full consolidation. To guarantee this, rows without source row numbers are tagged with their
delivery or file name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.execution import materialize, run_concurrently
from starmart.operators.columns import add_absent_columns
from starmart.operators.joins import null_safe_join
from starmart.operators.ranking import keep_first
from starmart.operators.skew import KeyGroups, skew_aware_lookup
from starmart.sources.datasets import DELIVERY
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    conform,
    scope_key,
    with_line_amount,
    with_order_timestamp_and_status,
)
from starmart.warehouse.entities import ORDER_LINES, ORDERS

LINEAGE_SCHEMA = f"source string, {DELIVERY} string, row_no bigint"
ORDER_SCHEMA = (
    f"{LINEAGE_SCHEMA}, orderid bigint, customerid string, employeeid bigint, "
    "order_ts timestamp_ntz, delivery_status string"
)
_PRICING_SCHEMA = (
    "quantity decimal(10,2), unit_price decimal(19,4), discount decimal(5,4)"
)
MEASURES_SCHEMA = f"{_PRICING_SCHEMA}, total_amount decimal(37,10)"
# total_amount is the widest column and can be derived from the others, so lines are shuffled and stored without it.
LINE_SCHEMA = f"{LINEAGE_SCHEMA}, orderid bigint, productid bigint, {_PRICING_SCHEMA}"


def extract_order_rows(raw_zone: RawZone) -> DataFrame:
    """Return all order rows in a raw zone, including duplicates, with the columns of ``ORDER_SCHEMA``."""
    orders = with_order_timestamp_and_status(
        conform(raw_zone, ORDERS), raw_zone.rules.guess_dates
    )
    return add_absent_columns(orders, {DELIVERY: "string"}).select(
        *ORDER_COLUMNS, DELIVERY
    )


def extract_line_rows(raw_zone: RawZone) -> DataFrame:
    """Return all order lines in a raw zone, including duplicates, with the columns of ``LINE_SCHEMA``."""
    lines = with_line_amount(conform(raw_zone, ORDER_LINES))
    return (
        add_absent_columns(lines, {DELIVERY: "string"})
        .select(*LINE_COLUMNS, DELIVERY)
        .drop("total_amount")
    )


def precedence_order(priority: Sequence[str] = ()) -> list[Column]:
    """Return the sort keys for deduplication: source ``priority``, then source name, delivery and row number.

    Sources are compared by name rather than by rank within a zone, because a later batch may introduce a new source.
    """
    priority_keys = [col("source") != source for source in priority]
    return [*priority_keys, col("source"), col(DELIVERY), col("row_no")]


def upsert_by_precedence(
    table: KeyedTable, candidates: DataFrame, order_by: Sequence[Column], version: int
) -> DataFrame:
    """Upsert the top candidate per key if it outranks any existing row, and return only the upserted rows."""
    existing = table.read_near(
        candidates.select(table.key[0]), before=version
    ).withColumn("_new", lit(False))
    combined = existing.unionByName(
        candidates.select(*table.columns, lit(True).alias("_new"))
    )
    sort_keys = [*order_by, "_new"]
    deduplicated = KeyGroups(candidates, table.key).reduce(
        combined, lambda df: keep_first(df, table.key, sort_keys)
    )
    return table.commit(deduplicated.filter("_new"), version)


def orders_table(
    spark: SparkSession, folder: str, by_source: bool = False
) -> KeyedTable:
    """Return the deduplicated orders table, keyed by order id and, with ``by_source``, also by source."""
    return KeyedTable(
        spark, f"{folder}/orders", ORDER_SCHEMA, [*ORDERS.key, *scope_key(by_source)]
    )


def lines_table(
    spark: SparkSession, folder: str, by_source: bool = False
) -> KeyedTable:
    """Return the deduplicated order lines table, keyed by order and product."""
    return KeyedTable(
        spark, f"{folder}/lines", LINE_SCHEMA, [*ORDER_LINES.key, *scope_key(by_source)]
    )


class Ledger:
    """All deduplicated orders and lines so far, including lines whose order has not arrived yet and vice versa."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = (),
        by_source: bool = False,
    ):
        self._spark = spark
        self._orders = orders_table(spark, folder, by_source)
        self._lines = lines_table(spark, folder, by_source)
        self._priority = priority

    def absorb(
        self,
        orders: DataFrame,
        lines: DataFrame,
        version: int,
        per_order: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert a batch and return the lines that changed or whose order changed, joined to their orders.

        ``per_order`` may add columns to the orders before the join fans them out to one row per line.
        """
        order_by = precedence_order(self._priority)
        new_orders, new_lines = run_concurrently(
            self._spark,
            lambda: upsert_by_precedence(
                self._orders, orders.filter("orderid IS NOT NULL"), order_by, version
            ),
            lambda: upsert_by_precedence(
                self._lines, lines.filter("orderid IS NOT NULL"), order_by, version
            ),
        )
        affected_lines, headers = run_concurrently(
            self._spark,
            lambda: self._beside(new_lines, self._lines, new_orders, version),
            lambda: materialize(
                self._beside(new_orders, self._orders, new_lines, version)
            ),
        )
        headers = per_order(headers) if per_order else headers
        headers = headers.drop(
            *({"source", DELIVERY, "row_no"} - set(self._orders.key))
        )
        return with_line_amount(
            skew_aware_lookup(
                affected_lines, headers, self._orders.key, ["productid"], "inner"
            )
        )

    def _beside(
        self,
        new_rows: DataFrame,
        table: KeyedTable,
        related_rows: DataFrame,
        version: int,
    ) -> DataFrame:
        """Union ``new_rows`` with the table's unchanged rows that share an order key with ``related_rows``."""
        existing = table.read(
            before=version, matching=related_rows.select(*self._orders.key)
        )
        return new_rows.unionByName(
            null_safe_join(
                existing, new_rows.select(*table.key), table.key, "left_anti"
            )
        )
