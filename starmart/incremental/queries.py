"""Incremental jobs that run on a raw zone directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import new_work_dir
from starmart.incremental.history import ClientHistory, join_client_as_of_order
from starmart.incremental.shipments import (
    apply_shipments,
    fact_table,
    get_shipped_order_ids,
)
from starmart.sources.raw_zone import RawZone, open_dataset
from starmart.warehouse.consolidation import conform, consolidated_orders
from starmart.warehouse.entities import ORDERS
from starmart.warehouse.fact import build_sales_fact
from starmart.warehouse.lines import OrderLines


def apply_late_shipments(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the fact table, then update it with late-arriving shipments from subsequent order extracts."""
    raw_zone = RawZone.at(spark, raw_folder)
    facts = fact_table(spark, new_work_dir(spark, "facts"))
    facts.commit(
        build_sales_fact(consolidated_orders(raw_zone), OrderLines(raw_zone)), version=0
    )
    updated = apply_shipments(facts, get_shipped_order_ids(conform(raw_zone, ORDERS)))
    return updated.select(
        "fact_id",
        "bk_order_id",
        "sk_date",
        "total_amount",
        "delivery_status",
        "changed",
    )


def client_history(
    spark: SparkSession, raw_folder: str, table_folder: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 client history, with validity dates, from the archived customer extracts.

    Given the ``table_folder`` of a previous run, only the extracts added since that run are applied.
    """
    history = ClientHistory(
        spark, table_folder or new_work_dir(spark, "client-history")
    )
    history.extend(open_dataset(spark, raw_folder, "customer_extracts").in_order())
    return history.read()


def point_in_time_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return each fact with its client's name and location as of the order date."""
    raw_zone = RawZone.at(spark, raw_folder)
    return join_client_as_of_order(
        consolidated_orders(raw_zone),
        OrderLines(raw_zone),
        client_history(spark, raw_folder),
    )
