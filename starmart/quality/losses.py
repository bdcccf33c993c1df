"""Audits of source values that never reach the warehouse because of parse failures or deduplication."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct, when

from starmart.execution import map_concurrently, create_small_df
from starmart.functions.dates import parse_timestamp
from starmart.functions.text import has_text
from starmart.operators.columns import (
    column,
    find_column,
    lenient_cast,
    union_all,
    union_labelled,
)
from starmart.operators.skew import skew_aware_null_safe_join
from starmart.sources.raw_zone import RawZone, parse_table_name
from starmart.warehouse.consolidation import ROW_ORDER, conform
from starmart.warehouse.entities import PRODUCTS, STAR_ENTITIES, Entity

DATE_COLUMNS = ("orderdate", "shippeddate")


def find_unparseable_values(raw: RawZone) -> DataFrame:
    """Return each non-blank raw value that parses to null, with its row count.

    These are ids and amounts that cannot be cast to their declared type, and dates in an unsupported format.
    """
    entities = {entity.table: entity for entity in (*STAR_ENTITIES, PRODUCTS)}
    unparseable_dfs = [
        create_small_df(
            raw.spark, [], "table_name string, column_name string, value string"
        )
    ]
    for dataset, df in raw.datasets(*entities).items():
        if parse_checks := list(
            _unparseable_fields(df, entities[parse_table_name(dataset)])
        ):
            values_df = df.select(*parse_checks).unpivot(
                [], None, "column_name", "value"
            )
            unparseable_dfs.append(
                values_df.filter(has_text("value")).withColumn(
                    "table_name", lit(dataset)
                )
            )
    return (
        union_all(unparseable_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def _unparseable_fields(df: DataFrame, entity: Entity) -> Iterator[Column]:
    """Yield an expression per column that the build converts: its raw text if conversion fails, otherwise null."""
    source_types = dict(df.dtypes)
    for target_name, target_type in entity.types.items():
        name = find_column(df, target_name, *entity.aliases.get(target_name, ()))
        if name is None or (
            target_type in ("string", source_types[name])
            and target_name not in DATE_COLUMNS
        ):
            continue
        converted = lenient_cast(column(name), source_types[name], target_type)
        if target_name in DATE_COLUMNS:
            converted = parse_timestamp(converted)
        yield when(converted.isNull(), column(name).cast("string")).alias(name)


def discarded_values(raw: RawZone) -> DataFrame:
    """Compare the duplicates that consolidation drops with the retained row, per entity and warehouse column.

    Of the ``dropped_rows``, ``differing_rows`` have a different value, and ``filling_rows`` are non-null where the
    retained row is null. For example, many ``filling_rows`` for the shipped date mean the warehouse misses deliveries.
    """
    entities = {
        entity.table: entity
        for entity in STAR_ENTITIES
        if set(entity.types) != set(entity.key)
    }
    audits = map_concurrently(
        raw.spark, partial(_compare_with_retained_rows, raw), entities.values()
    )
    return union_labelled(dict(zip(entities, audits, strict=True)), "entity")


def _compare_with_retained_rows(raw: RawZone, entity: Entity) -> DataFrame:
    """Count differences between dropped and retained rows. Only the few duplicate keys are joined back to their rows."""
    non_key_columns = [name for name in entity.types if name not in entity.key]
    df = conform(raw, entity).select(
        *entity.key, struct(*ROW_ORDER, *non_key_columns).alias("own")
    )
    retained_df = df.groupBy(*entity.key).agg(
        F.min("own").alias("kept"), count("*").alias("copies")
    )
    dropped_df = skew_aware_null_safe_join(
        df, retained_df.filter("copies > 1"), entity.key, spread_by=["own"]
    ).filter("own > kept")
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("dropped_rows"),
            expr(
                f"count_if(own.{name} IS DISTINCT FROM kept.{name}) AS differing_rows"
            ),
            expr(
                f"count_if(own.{name} IS NOT NULL AND kept.{name} IS NULL) AS filling_rows"
            ),
        )
        for name in non_key_columns
    ]
    return dropped_df.agg(array(*counts).alias("counts")).select(inline("counts"))
