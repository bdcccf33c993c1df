"""Incremental loading of customer extracts into the client dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from starmart.incremental.upsert import (
    CHANGE_COLUMNS,
    INSERTED,
    upsert,
    with_latest_changes,
)
from starmart.sources.keyed_table import KeyedTable
from starmart.warehouse.consolidation import ROW_ORDER, scope_key
from starmart.warehouse.dimensions import CLIENT_ATTRIBUTES, select_client_records

_SCHEMA = "sk_client bigint, bk_customer_id string, company_name string, city string, country string, region string"


class ClientDimensionTable:
    """A persisted SCD Type 1 client dimension. Changed attributes are overwritten, and clients are never deleted."""

    def __init__(self, spark: SparkSession, folder: str, by_source: bool = False):
        schema = f"{_SCHEMA}, {'source string, ' if by_source else ''}{CHANGE_COLUMNS}"
        self._table = KeyedTable(
            spark, folder, schema, ["bk_customer_id", *scope_key(by_source)]
        )

    def initialize(self, dimension: DataFrame) -> None:
        """Commit a fully built dimension as the initial version."""
        self._table.commit(
            dimension.withColumns({"change_kind": lit(INSERTED), "changed_in": lit(0)}),
            0,
        )

    def merge(self, customers: DataFrame) -> None:
        """Upsert the latest conformed customer row per key. New clients get surrogate keys in first-seen order."""
        row_order = struct(*ROW_ORDER)
        latest_records = (
            select_client_records(customers)
            .groupBy(*self._table.key)
            .agg(
                max_by(struct(*CLIENT_ATTRIBUTES), row_order).alias("last"),
                F.min(row_order).alias("arrival"),
            )
            .select(*self._table.key, "last.*", "arrival")
        )
        upsert(self._table, latest_records, "sk_client", self._table.next_version())

    def read(self) -> DataFrame:
        """Return the dimension with each client's change status from the latest merge."""
        return with_latest_changes(self._table)
