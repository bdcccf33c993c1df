"""Upserts into a table with stable surrogate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starmart.execution import materialize, run_concurrently, scratch_space
from starmart.operators.columns import union_all
from starmart.operators.joins import null_safe_join, split_by_bloom_filter
from starmart.operators.running import number_rows
from starmart.sources.keyed_table import KeyedTable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# The table's two trailing audit columns: the type and version of each row's last change.
CHANGE_COLUMNS = "change_kind string, changed_in bigint"


def upsert(
    table: KeyedTable,
    source_df: DataFrame,
    surrogate_key: str,
    version: int,
    order_by: Sequence[Column | str] = ("arrival",),
    derive: Callable[[DataFrame], DataFrame] | None = None,
    expected_rows: int = 0,
) -> None:
    """Merge ``source_df``, which must have at most one row per key, writing only new or changed rows.

    Existing rows keep their surrogate key. New rows get the next values in ``order_by`` order. ``derive`` may add
    derived columns, which are written without being compared or shuffled. ``expected_rows`` sizes the sort for the
    initial load; a rough estimate is enough.
    """
    with scratch_space(table.spark):
        if table.is_empty(before=version):
            numbered_df = number_rows(
                source_df, surrogate_key, order_by, expected_rows=expected_rows
            )
            changes_df = numbered_df.withColumn("change_kind", lit(INSERTED))
        else:
            changes_df = _build_change_set(
                table, source_df, surrogate_key, version, order_by
            )
        changes_df = derive(changes_df) if derive else changes_df
        table.commit(changes_df.withColumn("changed_in", lit(version)), version)


def _find_changed_rows(
    table: KeyedTable, source_df: DataFrame, surrogate_key: str, version: int
) -> DataFrame:
    """Return new and changed rows with their existing surrogate key, if any. Unrelated stored rows are not shuffled."""
    target_df = table.read(before=version, matching=source_df.select(*table.key))
    values = struct(*(name for name in table.columns if name in source_df.columns))
    existing_df = materialize(
        target_df.select(*table.key, surrogate_key, values.alias("_stored"))
    )
    # Only rows whose key may already exist are shuffled for the comparison.
    candidates_df, new_df = split_by_bloom_filter(
        source_df, existing_df.select(*table.key)
    )
    joined_df = null_safe_join(candidates_df, existing_df, table.key, "left")
    return union_all(
        [
            materialize(
                joined_df.filter(~values.eqNullSafe(col("_stored"))).drop("_stored")
            ),
            new_df,
        ]
    )


def _build_change_set(
    table: KeyedTable,
    source_df: DataFrame,
    surrogate_key: str,
    version: int,
    order_by: Sequence[Column | str],
) -> DataFrame:
    source_df = materialize(source_df)
    changed_df, max_key = run_concurrently(
        table.spark,
        lambda: _find_changed_rows(table, source_df, surrogate_key, version),
        lambda: table.highest_ever(surrogate_key, before=version) or 0,
    )
    is_new = col(surrogate_key).isNull()
    inserts_df = number_rows(
        changed_df.filter(is_new),
        surrogate_key,
        order_by,
        max_key + 1,
        source_df.count(),
    )
    updates_df = changed_df.filter(~is_new).withColumn("change_kind", lit(UPDATED))
    return updates_df.unionByName(inserts_df.withColumn("change_kind", lit(INSERTED)))


def with_latest_changes(table: KeyedTable) -> DataFrame:
    """Return the current rows, with ``change_kind`` showing how each one changed in the latest version."""
    changed_in_latest = col("changed_in") == table.next_version() - 1
    change_kind = when(changed_in_latest, col("change_kind")).otherwise(UNCHANGED)
    return table.read().withColumn("change_kind", change_kind).drop("changed_in")
