"""Live tables for sales facts and monthly revenue."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.dates import year_month
from starmart.functions.measures import sum_amounts
from starmart.incremental.ledger import (
    MEASURES_SCHEMA,
    Ledger,
    upsert_by_precedence,
    extract_line_rows,
    lines_table,
    extract_order_rows,
    precedence_order,
)
from starmart.operators.columns import union_labelled
from starmart.operators.joins import null_safe_join
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import RawZone
from starmart.streaming.live_table import LiveTable, add_to_totals
from starmart.warehouse.consolidation import scope_key, with_line_amount
from starmart.warehouse.fact import with_dimension_keys

_FACT_SCHEMA = (
    "source string, row_no bigint, bk_order_id bigint, productid bigint, sk_client bigint, sk_employee bigint, "
    f"sk_date int, {MEASURES_SCHEMA}, delivery_status string"
)
_TOTALS_SCHEMA = (
    "year_month string, line_count bigint, orders bigint, revenue decimal(38,10)"
)


class LiveFacts(LiveTable):
    """Sales fact table built from order and line streams and static dimensions. Orders or lines may arrive first.

    With ``by_source``, IDs are scoped to their source, and the dimensions must be built with the same setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clients: DataFrame,
        employees: DataFrame,
        priority: Sequence[str] = (),
        by_source: bool = False,
    ):
        super().__init__(spark, folder)
        key = ["bk_order_id", "productid", *scope_key(by_source)]
        self._ledger = Ledger(spark, folder, priority, by_source)
        self._facts = KeyedTable(spark, f"{folder}/facts", _FACT_SCHEMA, key)
        self._with_keys = partial(
            with_dimension_keys,
            clients=clients,
            employees=employees,
            by_source=by_source,
        )

    def arrivals(self, raw: RawZone) -> DataFrame:
        return union_labelled(
            {"order": extract_order_rows(raw), "line": extract_line_rows(raw)}, "kind"
        )

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        orders = batch.filter("kind = 'order'")
        lines = batch.filter("kind = 'line'")
        facts = self._ledger.absorb(orders, lines, version, per_order=self._with_keys)
        self._facts.commit(facts.withColumnRenamed("orderid", "bk_order_id"), version)

    def read(self) -> DataFrame:
        return self._facts.read().drop("productid")


class LiveMonthlyRevenue(LiveTable):
    """Line count, order count and revenue per order month, from line streams joined to static consolidated orders.

    A line is attributed to its order's month regardless of arrival time. When a higher-precedence duplicate
    arrives, the previous line's contribution is retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: DataFrame,
        priority: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self._lines = lines_table(spark, folder)
        self._totals = KeyedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, ["year_month"]
        )
        self._months = orders.select(
            "orderid", year_month(col("order_ts").cast("date")).alias("year_month")
        ).dropna()
        self._priority = priority

    def arrivals(self, raw: RawZone) -> DataFrame:
        return extract_line_rows(raw).filter("orderid IS NOT NULL")

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        upserted = upsert_by_precedence(
            self._lines, batch, precedence_order(self._priority), version
        )
        previous_lines = self._lines.read(
            before=version, matching=upserted.select("orderid")
        )
        retraction_keys = upserted.select(*self._lines.key, lit(-1).alias("sign"))
        signed_lines = null_safe_join(
            previous_lines, retraction_keys, self._lines.key, "left"
        ).fillna({"sign": 0})
        sign = col("sign")
        amount = col("total_amount")
        order_deltas = (
            with_line_amount(
                signed_lines.unionByName(upserted.withColumn("sign", lit(1)))
            )
            .groupBy("orderid")
            .agg(
                F.sum(sign).alias("line_count"),
                (F.min(sign) == 1).cast("bigint").alias("orders"),
                sum_amounts(when(sign == 1, amount).when(sign == -1, -amount)).alias(
                    "revenue"
                ),
            )
        )
        add_to_totals(
            self._totals,
            order_deltas.join(self._months, "orderid").drop("orderid"),
            version,
        )

    def read(self) -> DataFrame:
        return self._totals.read()
