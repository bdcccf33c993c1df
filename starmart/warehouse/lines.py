"""Consolidated order lines, partitioned for per-order processing.

Order lines are by far the largest table. Partitioning by order lets deduplication, per-order aggregation and the
header join share a single shuffle. Because that would send a very large order to one task, a sample is checked
for skew first. If it contains hot keys, the lines are partitioned by order and product, and those keys are salted.
The sample also determines the number of partitions.
"""

from collections.abc import Callable
from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart.operators.columns import add_absent_columns
from starmart.operators.joins import (
    never_broadcast,
    build_approx_key_filter,
    salted_join,
    drop_null_keys,
)
from starmart.operators.layout import ROWS_PER_SAMPLED_ROW, Sample, number_in_ranges
from starmart.operators.skew import KeyGroups, is_broadcast_size
from starmart.sources.datasets import ROW_NO
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import (
    ROW_ORDER,
    first_rows,
    scope_key,
    union_sources,
)
from starmart.warehouse.entities import ORDER_LINES


class OrderLines:
    """Order lines deduplicated by order and product (``rows``), and unshuffled with duplicates (``with_repeats``).

    Lines with a null order ID are dropped. Pass ``orders`` to apply an approximate key filter that discards most
    lines of other orders at scan time.
    """

    def __init__(
        self, raw: RawZone, by_source: bool = False, orders: DataFrame | None = None
    ):
        self.by_source = by_source
        self.order_key = scope_key(by_source, "orderid")
        self._raw = raw
        self._wanted = (
            (lambda df: df)
            if orders is None
            else build_approx_key_filter(orders, "orderid")
        )
        self.with_repeats = raw_lines = self._wanted(_lines_with_order_id(raw))
        # Skip skew detection for a table small enough to broadcast, since any order fits in one task.
        is_small = is_broadcast_size(raw_lines)
        self._giant_orders = {} if is_small else self._sample.hot_values("orderid")
        self._tasks = None if is_small else self._sample.needed_tasks
        line_key = [
            name
            for name in scope_key(by_source, *ORDER_LINES.key)
            if name in raw_lines.columns
        ]
        self._by_line = (
            KeyGroups(raw_lines, line_key)
            if self._giant_orders and self._tasks
            else None
        )
        self.rows = self._winners(raw_lines)

    def _winners(self, df: DataFrame) -> DataFrame:
        deduplicate = partial(first_rows, entity=ORDER_LINES, by_source=self.by_source)
        if self._giant_orders:
            return (
                self._by_line.reduce(df, deduplicate)
                if self._by_line
                else deduplicate(df)
            )
        if self._tasks:
            return deduplicate(df.repartition(self._tasks, *self.order_key))
        return deduplicate(df.repartition(*self.order_key))

    def extended(self, add_columns: Callable[[DataFrame], DataFrame]) -> "OrderLines":
        """Return a copy with extra columns, added before deduplication so a lookup cannot undo the partitioning."""
        lines = copy(self)
        lines.with_repeats = add_columns(self.with_repeats)
        lines.rows = self._winners(lines.with_repeats)
        return lines

    @cached_property
    def _sample(self) -> Sample:
        sampled_raw = self._raw.with_each(
            lambda dataset: dataset.sampled(1 / ROWS_PER_SAMPLED_ROW)
        )
        return Sample(
            self._wanted(_lines_with_order_id(sampled_raw)).select(
                *self.order_key, *ROW_ORDER
            )
        )

    @cached_property
    def cuts(self) -> list[float]:
        """Range partition boundaries for :meth:`in_source_order`. Can be precomputed while other jobs run."""
        return self._sample.cuts(_approximate_sort_key())

    def with_orders(self, orders: DataFrame) -> DataFrame:
        """Inner join the lines to ``orders``, which must have one row per order."""
        if self._giant_orders:
            return salted_join(
                self.rows,
                orders,
                self.order_key,
                self._giant_orders,
                ROW_NO,
                self._tasks,
            )
        return self.rows.join(never_broadcast(orders), self.order_key)

    def in_source_order(
        self, lines: DataFrame, id_column: str = "fact_id"
    ) -> DataFrame:
        """Sort rows derived from these lines by source rank and extract position, and number them from 1."""
        return number_in_ranges(
            lines, id_column, ROW_ORDER, _approximate_sort_key(), self.cuts
        )


def _approximate_sort_key() -> Column:
    return col("source_rank") * 2.0**64 + col(ROW_NO)


def _lines_with_order_id(raw: RawZone) -> DataFrame:
    return drop_null_keys(
        add_absent_columns(union_sources(raw, ORDER_LINES), {"orderid": "bigint"}),
        ["orderid"],
    )
