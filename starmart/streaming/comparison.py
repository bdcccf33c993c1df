"""Revenue and delivery metrics per source and month, from raw files read as text. IDs are scoped to each source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from starmart.execution import materialize, run_concurrently, create_small_df
from starmart.functions.dates import year_month
from starmart.functions.measures import sum_amounts, is_delivered
from starmart.incremental.ledger import (
    upsert_by_precedence,
    lines_table,
    orders_table,
    precedence_order,
)
from starmart.operators.columns import add_absent_columns, union_all
from starmart.operators.joins import null_safe_join
from starmart.operators.ranking import keep_first
from starmart.sources.datasets import DELIVERY, ROW_NO
from starmart.sources.keyed_table import KeyedTable
from starmart.sources.raw_zone import RawZone
from starmart.streaming.live_table import LiveTable, add_to_totals
from starmart.warehouse.consolidation import with_line_amount
from starmart.warehouse.entities import ORDER_LINES, ORDERS
from starmart.warehouse.fact import line_aggregates
from starmart.warehouse.text_exports import FLAT_EXPORT, parse_text_rows

COMPARED_TABLES = (ORDERS.table, ORDER_LINES.table, FLAT_EXPORT)
UNDATED = "Undated"

_ORDER_KEY = ["orderid", "source"]
_MEASURES = ("line_count", "revenue", "delivered", "not_delivered")
_SCHEMA = "source string, period string, line_count bigint, revenue decimal(38,10), delivered long, not_delivered long"


def compare_sources(raw: RawZone) -> DataFrame:
    """Compute the :class:`LiveSourceComparison` result as a batch query over the current files."""
    orders, lines = _split_orders_and_lines(_typed_rows(raw))
    return _totals(
        keep_first(orders, _ORDER_KEY, [ROW_NO]),
        keep_first(lines, [*_ORDER_KEY, "productid"], [ROW_NO]),
    )


class LiveSourceComparison(LiveTable):
    """Line count, revenue, and delivered and undelivered order counts per source and order month.

    Orders and lines are deduplicated within each source, keeping the first row. A line is counted once its order
    has arrived. Each batch retracts the previous totals of the affected orders and adds their updated totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tables = orders_table(spark, folder, by_source=True), lines_table(
            spark, folder, by_source=True
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", _SCHEMA, ["source", "period"]
        )

    def arrivals(self, raw: RawZone) -> DataFrame:
        return _typed_rows(raw)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        (orders, lines), (order_rows, line_rows) = (
            self._tables,
            _split_orders_and_lines(materialize(batch)),
        )
        upserted = run_concurrently(
            self.spark,
            lambda: upsert_by_precedence(
                orders, order_rows, precedence_order(), version
            ),
            lambda: upsert_by_precedence(lines, line_rows, precedence_order(), version),
        )
        affected_keys = union_all(df.select(*_ORDER_KEY) for df in upserted)
        # This read may include unaffected orders; their retractions and additions cancel out.
        earlier = [
            table.read_near(affected_keys, before=version) for table in self._tables
        ]
        old_totals = _totals(*earlier)
        new_totals = _totals(*map(_upsert_rows, self._tables, earlier, upserted))
        retractions = old_totals.withColumns({name: -col(name) for name in _MEASURES})
        add_to_totals(self._totals, new_totals.unionByName(retractions), version)

    def read(self) -> DataFrame:
        return self._totals.read().filter("line_count > 0")


def _typed_rows(raw: RawZone) -> DataFrame:
    """Parse and union the extracts of the compared tables, tagging each row with its ``source`` and ``table``."""
    extracts = [
        (source, table, df)
        for table in COMPARED_TABLES
        for source, df in raw.extracts(table).items()
    ]
    typed = union_all(
        parse_text_rows(df).withColumns({"source": lit(source), "table": lit(table)})
        for source, table, df in extracts
        or [("", "", create_small_df(raw.spark, [], f"{ROW_NO} bigint"))]
    )
    pruned = typed.drop("company_name", "employee_name", "unreadable", "written")
    return add_absent_columns(pruned, {DELIVERY: "string"})


def _split_orders_and_lines(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with a non-null order ID into orders and lines. Flat export rows appear in both."""
    df = df.filter("orderid IS NOT NULL")
    return df.filter(col("table") != ORDER_LINES.table), df.filter(
        col("table") != ORDERS.table
    )


def _upsert_rows(
    table: KeyedTable, earlier: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return ``earlier`` with ``updates`` upserted on the table's key."""
    return null_safe_join(
        earlier, updates.select(*table.key), table.key, "left_anti"
    ).unionByName(updates)


def _totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    order_totals = with_line_amount(lines).groupBy(*_ORDER_KEY).agg(*line_aggregates())
    period = coalesce(year_month(col("order_ts").cast("date")), lit(UNDATED)).alias(
        "period"
    )
    sales = orders.select(*_ORDER_KEY, period, "delivery_status").join(
        order_totals, _ORDER_KEY
    )
    return sales.groupBy("source", "period").agg(
        F.sum("fact_rows").alias("line_count"),
        sum_amounts("revenue").alias("revenue"),
        count_if(is_delivered()).alias("delivered"),
        count_if(~is_delivered()).alias("not_delivered"),
    )
