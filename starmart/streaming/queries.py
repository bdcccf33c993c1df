"""Entry points that process all available raw zone files into a live table and return the result.

Each table starts empty unless given the ``table_folder`` of a previous run, in which case only new files are read.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import materialize, new_work_dir
from starmart.sources.raw_zone import RawZone
from starmart.streaming.orders import LiveDailyDelivery, LiveOrders
from starmart.streaming.sales import LiveFacts, LiveMonthlyRevenue
from starmart.warehouse.consolidation import consolidated_orders
from starmart.warehouse.star import build_clients_and_roster


def stream_consolidate_orders(
    spark: SparkSession, raw_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Consolidate orders incrementally, handling duplicate and out-of-order rows."""
    live_table = LiveOrders(spark, table_folder or new_work_dir(spark, "live-orders"))
    return live_table.catch_up(RawZone.at(spark, raw_folder))


def stream_daily_delivery(
    spark: SparkSession, raw_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Count delivered and undelivered orders per source and order date, using each order's latest extract."""
    live_table = LiveDailyDelivery(
        spark, table_folder or new_work_dir(spark, "live-delivery")
    )
    return live_table.catch_up(RawZone.at(spark, raw_folder))


def stream_fact_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the sales fact table from order and order line streams."""
    raw = RawZone.at(spark, raw_folder)
    return LiveFacts(
        spark, new_work_dir(spark, "live-facts"), *build_clients_and_roster(raw)
    ).catch_up(raw)


def stream_monthly_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Aggregate monthly revenue incrementally, handling duplicate and late-arriving order lines."""
    raw = RawZone.at(spark, raw_folder)
    orders = materialize(consolidated_orders(raw).select("orderid", "order_ts"))
    return LiveMonthlyRevenue(
        spark, new_work_dir(spark, "live-revenue"), orders
    ).catch_up(raw)
