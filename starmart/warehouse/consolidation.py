"""Consolidate a table's extracts from all sources: union, conform, and deduplicate by key."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.execution import create_small_df
from starmart.functions.dates import parse_timestamp
from starmart.functions.measures import delivery_status, net_amount
from starmart.functions.text import normalize_key
from starmart.operators.columns import (
    add_absent_columns,
    cast_columns,
    normalize_columns,
    resolve_aliases,
    union_aligned,
)
from starmart.operators.date_guessing import guess_timestamps
from starmart.operators.ranking import keep_first
from starmart.sources.datasets import DELIVERY, ROW_NO
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.entities import ORDER_LINES, ORDERS, Entity

# Rows are ordered by source rank, then by position within the extract.
ROW_ORDER = ("source_rank", ROW_NO)
ORIGIN = ("source", *ROW_ORDER)

ORDER_COLUMNS = (
    "source",
    ROW_NO,
    "orderid",
    "customerid",
    "employeeid",
    "order_ts",
    "delivery_status",
)
LINE_COLUMNS = (
    "source",
    ROW_NO,
    "orderid",
    "productid",
    "quantity",
    "unit_price",
    "discount",
    "total_amount",
)

# An extract may have its own "source" column, which would collide with the lineage column.
_SOURCE_COLUMN_ALIASES = {"own_source": ("source",)}

log = logging.getLogger(__name__)


def scope_key(by_source: bool, *key: str) -> list[str]:
    """Return the key columns, prepending ``source`` when IDs are only unique within a source system."""
    return ["source", *key] if by_source else list(key)


def union_sources(raw: RawZone, entity: Entity) -> DataFrame:
    """Union all source extracts under a common schema and add lineage columns. Values are otherwise unchanged."""
    aligned = []
    for source, extract in raw.extracts(entity.table).items():
        normalized = normalize_columns(extract, keep=[ROW_NO, DELIVERY])
        renamed = resolve_aliases(
            normalized, {**entity.aliases, **_SOURCE_COLUMN_ALIASES}
        )
        typed = cast_columns(renamed, {**entity.types, ROW_NO: "bigint"})
        aligned.append(
            typed.withColumns(
                {"source": lit(source), "source_rank": lit(raw.sources.index(source))}
            )
        )
    if not aligned:
        return create_small_df(
            raw.spark, [], f"source string, source_rank int, {ROW_NO} bigint"
        )
    unioned = union_aligned(aligned)
    if missing_columns := [
        name for name in entity.required if name not in unioned.columns
    ]:
        log.warning(
            "ignoring %s, because no source has %s",
            entity.table,
            ", ".join(missing_columns),
        )
        return unioned.filter("false")
    return unioned


def conform(raw: RawZone, entity: Entity) -> DataFrame:
    """Union all sources, normalize the customer key, and add any missing declared columns."""
    return add_absent_columns(
        _normalize_keys(union_sources(raw, entity)), entity.types, entity.defaults
    )


def deduplicate_raw(raw: RawZone, entity: Entity) -> DataFrame:
    """Return the first row per key with all declared columns, without normalizing source values."""
    return first_rows(union_sources(raw, entity), entity, by_source=False)


def consolidate(raw: RawZone, entity: Entity, by_source: bool = False) -> DataFrame:
    """Return the first conformed row per key."""
    return first_rows(_normalize_keys(union_sources(raw, entity)), entity, by_source)


def _normalize_keys(df: DataFrame) -> DataFrame:
    if "customerid" not in df.columns:
        return df
    return df.withColumn("customerid", normalize_key("customerid"))


def first_rows(df: DataFrame, entity: Entity, by_source: bool) -> DataFrame:
    """Keep the first row per key. Deduplication is skipped if a key column is missing from every source."""
    conformed = add_absent_columns(df, entity.types, entity.defaults)
    if not set(entity.key) <= set(df.columns):
        return conformed
    return keep_first(conformed, scope_key(by_source, *entity.key), ROW_ORDER)


def with_order_timestamp_and_status(
    orders: DataFrame, guess_dates: bool = False
) -> DataFrame:
    """Add ``order_ts`` and ``delivery_status`` to conformed orders. ``guess_dates`` enables date format inference."""
    orders = orders.withColumns(
        {
            "order_ts": parse_timestamp("orderdate"),
            "delivery_status": delivery_status("shippeddate"),
        }
    )
    return (
        guess_timestamps(orders, "orderdate", "order_ts", "date_layout")
        if guess_dates
        else orders
    )


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Add ``total_amount`` to conformed order lines and rename ``unitprice`` to ``unit_price``."""
    amount = net_amount(col("unit_price"), col("quantity"), col("discount"))
    return lines.withColumnRenamed("unitprice", "unit_price").withColumn(
        "total_amount", amount
    )


def consolidated_orders(
    raw: RawZone, by_source: bool = False, guess_dates: bool = False
) -> DataFrame:
    """Return one row per order, with its timestamp and delivery status.

    Date formats are inferred if ``guess_dates`` is set here or in the raw zone's rules.
    """
    return with_order_timestamp_and_status(
        consolidate(raw, ORDERS, by_source), guess_dates or raw.rules.guess_dates
    )


def consolidate_lines(raw: RawZone, by_source: bool = False) -> DataFrame:
    """Return one row per order and product, with its net amount."""
    return with_line_amount(consolidate(raw, ORDER_LINES, by_source))
