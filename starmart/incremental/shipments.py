"""Mark existing facts as delivered when a later extract shows that their order has shipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.measures import DELIVERED, is_delivered
from starmart.functions.text import has_text
from starmart.incremental.ledger import MEASURES_SCHEMA
from starmart.operators.joins import lookup
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.keyed_table import KeyedTable

FACT_SCHEMA = (
    "fact_id bigint, bk_order_id bigint, sk_client bigint, sk_employee bigint, sk_date int, "
    f"{MEASURES_SCHEMA}, delivery_status string"
)


def fact_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return an updatable sales fact table keyed by ``fact_id``."""
    return KeyedTable(spark, folder, FACT_SCHEMA, ["fact_id"])


def get_shipped_order_ids(orders: DataFrame) -> DataFrame:
    """Return the ids of conformed orders that have a shipped date in any row from their highest-priority source.

    Rows from other sources are ignored, since the same id may refer to a different order there.
    """
    source_ranks = orders.groupBy(col("orderid").alias("bk_order_id")).agg(
        F.min("source_rank").alias("winning"),
        F.min(when(has_text("shippeddate"), col("source_rank"))).alias("shipping"),
    )
    return source_ranks.filter("shipping = winning").select("bk_order_id")


def apply_shipments(facts: KeyedTable, shipped_ids: DataFrame) -> DataFrame:
    """Mark the facts of shipped orders as delivered, writing only the rows whose status changes.

    Returns the full table, with ``changed`` set to true for the updated rows. A delivered status is never reverted.
    """
    version = facts.next_version()
    to_update = skew_aware_lookup(
        facts.read().filter(~is_delivered()),
        shipped_ids,
        ["bk_order_id"],
        ["fact_id"],
        "left_semi",
    )
    updated = facts.commit(
        to_update.withColumn("delivery_status", lit(DELIVERED)), version
    )
    change_flags = updated.select("fact_id", lit(True).alias("changed"))
    return lookup(facts.read(), change_flags, ["fact_id"]).fillna({"changed": False})
