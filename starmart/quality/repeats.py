"""Audits of the rows dropped by deduplication and of employee id collisions that misattribute orders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, upper

from starmart.execution import map_concurrently, materialize
from starmart.functions.measures import sum_counts
from starmart.functions.text import strip_text
from starmart.operators.aggregates import scalar_aggregate
from starmart.operators.columns import add_absent_columns, column, union_labelled
from starmart.operators.grids import densify
from starmart.operators.joins import bloom_filter_by_keys
from starmart.operators.skew import KeyGroups
from starmart.sources.datasets import ROW_NO
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import conform, consolidate, union_sources
from starmart.warehouse.dimensions import select_employee_records
from starmart.warehouse.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ORDERS,
    STAR_ENTITIES,
    Entity,
)


def audit_duplicate_keys(raw: RawZone) -> DataFrame:
    """Count kept and dropped rows, and duplicate, cross-source and conflicting keys, for each entity."""
    audits = map_concurrently(raw.spark, partial(_audit_entity, raw), STAR_ENTITIES)
    return union_labelled(
        {
            entity.table: audit
            for entity, audit in zip(STAR_ENTITIES, audits, strict=True)
        },
        "entity",
    )


def _audit_entity(raw: RawZone, entity: Entity) -> DataFrame:
    """Compute duplicate key metrics for one entity.

    A key conflicts when it has more distinct row versions than sources, meaning that some source has at least two.
    Duplicates are found in one aggregation that excludes the payload columns. Full rows are compared only after a
    Bloom filter on the keys duplicated within a source.
    """
    # Normalize only the entity's key. An order's customer id is payload, so its case and padding are significant.
    df = (
        conform(raw, entity)
        if entity is CUSTOMERS
        else add_absent_columns(union_sources(raw, entity), entity.types)
    )
    compare_cols = [
        column(name) for name in df.columns if name not in (ROW_NO, "source")
    ]
    source_flags = [
        F.max((col("source_rank") == rank).cast("int"))
        for rank in range(len(raw.sources))
    ]
    source_count = sum(source_flags, lit(0)).alias("sources")

    def find_duplicate_keys(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*entity.key)
            .agg(count("*").alias("copies"), source_count)
            .filter("copies > 1")
        )

    key_groups = KeyGroups(df, entity.key)
    duplicate_keys = materialize(key_groups.reduce(df, find_duplicate_keys))
    candidates = bloom_filter_by_keys(
        df, duplicate_keys.filter("copies > sources").select(*entity.key)
    )
    versions = key_groups.reduce(
        candidates.select(*compare_cols),
        lambda subset: find_duplicate_keys(subset.distinct()),
    )
    counts = duplicate_keys.agg(
        sum_counts(col("copies") - 1).alias("dropped_rows"),
        count("*").alias("repeated_keys"),
        count_if(col("sources") > 1).alias("cross_source_keys"),
    )
    raw_row_count = lit(df.count()).cast("bigint")
    return counts.select(
        raw_row_count.alias("raw_rows"),
        (raw_row_count - col("dropped_rows")).alias("kept_rows"),
        "*",
        scalar_aggregate(versions, count_if(col("copies") > col("sources"))).alias(
            "conflicting_keys"
        ),
    )


def find_employee_id_conflicts(raw: RawZone, primary: str, secondary: str) -> DataFrame:
    """Find employee ids that refer to different people in two sources, and count the misattributed orders.

    With a shared key, consolidated orders from the ``secondary`` source are attributed to the employee who has that
    id in the ``primary`` source. If there are any such orders, the warehouse should be built with ``by_source``.
    """
    employees = select_employee_records(consolidate(raw, EMPLOYEES, by_source=True))
    primary_employees, secondary_employees = (
        employees.filter(col("source") == source).select(
            col("bk_employee_id").alias("employeeid"),
            col("employee_name").alias(f"{source}_name"),
        )
        for source in (primary, secondary)
    )
    names_differ = upper(strip_text(f"{primary}_name")) != upper(
        strip_text(f"{secondary}_name")
    )
    conflicts = primary_employees.join(secondary_employees, "employeeid").filter(
        names_differ
    )
    orders = consolidate(raw, ORDERS).filter(col("source") == secondary)
    order_counts = orders.groupBy("employeeid").agg(
        count("*").alias("miscredited_orders")
    )
    return densify(conflicts, order_counts, ["employeeid"], {"miscredited_orders": 0})
