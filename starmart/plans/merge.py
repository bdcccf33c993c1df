"""Incrementally merge a batch of extracts into the stored client dimension and fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starmart.execution import run_concurrently
from starmart.incremental.clients import ClientDimensionTable
from starmart.incremental.facts import IncrementalFactTable
from starmart.operators.columns import union_labelled
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import conform
from starmart.warehouse.entities import CUSTOMERS
from starmart.warehouse.star import DIM_CLIENT, FACT_SALES


def merge(raw: RawZone, folder: str, by_source: bool = False) -> DataFrame:
    """Upsert a raw zone into the tables under ``folder`` and count the inserted, updated and unchanged rows.

    The first merge creates the tables. Merging is idempotent, so a failed run can be retried.
    As in a full rebuild, deduplication keeps the first record of each order or order line. Records are ordered by
    the source's ``row_no``, which should keep increasing across batches, or if it has none, by batch and then by
    position in the file.
    """
    clients = ClientDimensionTable(raw.spark, f"{folder}/{DIM_CLIENT.name}", by_source)
    facts = IncrementalFactTable(
        raw.spark, f"{folder}/{FACT_SALES.name}", raw.priority, by_source
    )
    run_concurrently(
        raw.spark,
        lambda: clients.merge(conform(raw, CUSTOMERS)),
        lambda: facts.merge(raw),
    )
    merged = {DIM_CLIENT.name: clients.read(), FACT_SALES.name: facts.read()}
    changes = union_labelled(
        {name: df.select("change_kind") for name, df in merged.items()}, "table_name"
    )
    return changes.groupBy("table_name", "change_kind").agg(
        count("*").alias("row_count")
    )
