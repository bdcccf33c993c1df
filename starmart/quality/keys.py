"""Checks for null, duplicate and orphaned keys in the warehouse and the raw zone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from starmart.execution import map_concurrently
from starmart.functions.text import normalize_key
from starmart.operators.columns import cast_columns, column, find_column, union_all
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.entities import (
    EMPLOYEE_TERRITORIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    REGIONS,
    TERRITORIES,
    Entity,
)
from starmart.warehouse.star import DIM_CLIENT, DIM_EMPLOYEE, FACT_SALES, Star

PRIMARY = "primary"
BUSINESS = "business"
FOREIGN = "foreign"

# Maps each table to the entities that have a foreign key to it.
_REFERENCING_ENTITIES = {
    ORDERS.table: (ORDER_LINES,),
    PRODUCTS.table: (ORDER_LINES,),
    CUSTOMERS.table: (ORDERS,),
    EMPLOYEES.table: (ORDERS, EMPLOYEE_TERRITORIES),
    TERRITORIES.table: (EMPLOYEE_TERRITORIES,),
    REGIONS.table: (TERRITORIES,),
}


@dataclass(frozen=True)
class KeyColumn:
    """A key column, with its values as a single-column DataFrame."""

    table: str
    name: str
    kind: str
    values: DataFrame


def audit_key(columns: Sequence[KeyColumn]) -> DataFrame:
    """Count nulls, duplicates and orphans in each column that holds the same key.

    An orphan is a value found only in foreign keys. All columns are counted in a single group-by on the value,
    which avoids a join that a hot key could skew.
    """
    tagged_df = union_all(
        key.values.toDF("value").withColumn("slot", lit(i))
        for i, key in enumerate(columns)
    )
    counts_df = tagged_df.groupBy("value").agg(
        *(expr(f"count_if(slot = {i}) AS n{i}") for i in range(len(columns)))
    )
    parent_count_sql = (
        " + ".join(f"n{i}" for i, key in enumerate(columns) if key.kind != FOREIGN)
        or "0"
    )
    is_orphan = f"value IS NOT NULL AND {parent_count_sql} = 0"
    reports = [
        struct(
            lit(key.table).alias("table_name"),
            lit(key.name).alias("column_name"),
            lit(key.kind).alias("key_kind"),
            expr(f"coalesce(sum(n{i}), 0) AS row_count"),
            expr(f"coalesce(sum(n{i}) FILTER (WHERE value IS NULL), 0) AS null_rows"),
            expr(f"count_if(value IS NOT NULL AND n{i} > 1) AS duplicate_values"),
            expr(f"coalesce(sum(n{i}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows"),
            expr(f"count_if({is_orphan} AND n{i} > 0) AS orphan_values"),
        )
        for i, key in enumerate(columns)
    ]
    return counts_df.agg(array(*reports).alias("reports")).select(inline("reports"))


def check_key_integrity(star: Star) -> DataFrame:
    """Count a star schema's null keys, duplicate primary and business keys, and orphaned fact rows."""
    table_dfs = star.tables()
    audits = []
    for table, df in table_dfs.items():
        key = table.primary_key
        columns = [KeyColumn(table.name, key, PRIMARY, df.select(key))]
        if table != FACT_SALES:
            columns.append(
                KeyColumn(FACT_SALES.name, key, FOREIGN, star.facts.select(key))
            )
        audits.append(audit_key(columns))
    for table, key in (
        (DIM_CLIENT, "bk_customer_id"),
        (DIM_EMPLOYEE, "bk_employee_id"),
    ):
        audits.append(
            audit_key(
                [
                    KeyColumn(
                        table.name, key, BUSINESS, _business_keys(table_dfs[table], key)
                    )
                ]
            )
        )
    is_foreign_key = col("key_kind") == FOREIGN
    return union_all(audits).select(
        "table_name",
        "column_name",
        "key_kind",
        "null_rows",
        when(~is_foreign_key, col("duplicate_values")).alias("duplicate_values"),
        when(is_foreign_key, col("orphan_rows")).alias("orphan_rows"),
    )


def _business_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Select the business key. In a dimension built by source, it only has to be unique within its source."""
    if "source" not in dimension.columns:
        return dimension.select(key)
    return dimension.select(when(col(key).isNotNull(), struct("source", key)))


def find_orphan_keys(raw: RawZone) -> DataFrame:
    """For each raw foreign key column, count the nulls and the values with no parent row in any source."""

    def get_key_columns(parent: Entity) -> list[KeyColumn]:
        (key,) = parent.key
        roles = [
            (parent, PRIMARY),
            *((entity, FOREIGN) for entity in _REFERENCING_ENTITIES[parent.table]),
        ]
        return [
            key_column
            for entity, kind in roles
            for key_column in _raw_key_columns(raw, entity, key, kind)
        ]

    key_groups = map_concurrently(
        raw.spark,
        get_key_columns,
        (ORDERS, PRODUCTS, CUSTOMERS, EMPLOYEES, TERRITORIES, REGIONS),
    )
    if not any(key_groups):
        raise FileNotFoundError("the raw zone has no dataset with a key to check")
    audits = map_concurrently(raw.spark, audit_key, filter(None, key_groups))
    return (
        union_all(audits)
        .filter(col("key_kind") == FOREIGN)
        .drop("key_kind", "duplicate_values")
    )


def _raw_key_columns(
    raw: RawZone, entity: Entity, key: str, kind: str
) -> list[KeyColumn]:
    """Return the key column of each of the entity's datasets, with its original name and normalized values."""
    columns = []
    for dataset, df in raw.datasets(entity.table).items():
        if name := find_column(df, key, *entity.aliases.get(key, ())):
            values_df = cast_columns(df.select(column(name).alias(key)), entity.types)
            normalized_df = (
                values_df.select(normalize_key(key))
                if key in CUSTOMERS.key
                else values_df
            )
            columns.append(KeyColumn(dataset, name, kind, normalized_df))
    return columns
