"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Each version is a folder containing only its inserted or updated rows, and is committed by writing a marker file.
A failed write leaves nothing visible, and rewriting a version supersedes its previous attempt.
This makes merges and streams safe to retry. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit
from pyspark.sql.types import StructType

from starmart.execution import materialize, create_small_df
from starmart.operators.joins import (
    null_safe_join,
    bloom_filter_by_keys,
    split_by_bloom_filter,
)
from starmart.operators.ranking import keep_first
from starmart.operators.skew import is_broadcast_size
from starmart.sources import storage

# Changes are compacted into a new snapshot when they exceed the last snapshot's size or reach this many versions.
MAX_PENDING_VERSIONS = 200
MAX_BROADCAST_KEYS = 2_000_000

_CHANGES, _SNAPSHOT = "changes", "snapshot"

log = logging.getLogger(__name__)


class _Part(NamedTuple):
    version: int
    kind: str
    attempt: int

    @classmethod
    def named(cls, name: str) -> "_Part":
        version, kind, attempt = name.split("-")
        return cls(int(version), kind, int(attempt))

    @property
    def name(self) -> str:
        return f"{self.version:010}-{self.kind}-{self.attempt}"


class KeyedTable:
    """A table with a declared schema and one row per ``key``. Key comparisons are null-safe."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._schema = schema

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((part.version + 1 for part in self._parts()), default=0)

    def is_empty(self, before: int) -> bool:
        """Return whether the table has no commits before the given version."""
        return not self._live_parts(before)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version ``before``.

        ``matching`` has some or all of the key columns and filters the result to those values.
        """
        parts = self._live_parts(before)
        if not parts:
            return create_small_df(self.spark, [], self._schema)
        return self._newest_rows(
            parts, None if matching is None else _build_key_filter(matching)
        )

    def read_near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows for the given keys using a Bloom filter.

        This is cheaper than :meth:`read`, but may return false positives, which are the same in every version.
        """
        parts = self._live_parts(before)
        if not parts:
            return create_small_df(self.spark, [], self._schema)
        return self._newest_rows(parts, lambda df: bloom_filter_by_keys(df, keys_df))

    def highest_ever(self, column_name: str, before: int) -> int | None:
        """Return a column's maximum using one single-column scan. Updates must preserve the column's value."""
        parts = self._live_parts(before)
        return self._scan(parts).agg(F.max(column_name)).first()[0] if parts else None

    def commit(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert rows, at most one per key, as the next version or a retry of the latest. Return the stored rows."""
        if any(part[:2] > (version, _CHANGES) for part in self._parts()):
            raise ValueError(
                f"version {version} of {self.folder} already has successors"
            )
        self._fold_changes(before=version)
        stored_df = self._write(rows, version, _CHANGES).drop("_version")
        if obsolete := self.obsolete_folders():
            log.info(
                "%s no longer needs %d folders, which a retention job may remove",
                self.folder,
                len(obsolete),
            )
        return stored_df

    def obsolete_folders(self) -> list[str]:
        """List folders a retention job can delete without affecting current rows or a retry of the latest version."""
        live_parts = self._live_parts(None)
        return [self._path(part) for part in self._parts() if part not in live_parts]

    def _newest_rows(
        self,
        parts: Sequence[_Part],
        key_filter: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        def scan(selected_parts: Sequence[_Part]) -> DataFrame:
            return (
                key_filter(self._scan(selected_parts))
                if key_filter
                else self._scan(selected_parts)
            )

        base_df = scan(parts[:1]).drop("_version")
        if len(parts) == 1:
            return base_df
        changes_df = scan(parts[1:])
        latest_df = (
            keep_first(changes_df, self.key, [desc("_version")])
            if len(parts) > 2
            else changes_df
        ).drop("_version")
        changed_keys_df = latest_df.select(*self.key)
        if key_filter or is_broadcast_size(changed_keys_df):
            return null_safe_join(
                base_df, changed_keys_df, self.key, "left_anti"
            ).unionByName(latest_df)
        # Shuffle only the rows that may have been updated.
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, changes_df.select(self.key[0])
        )
        return unchanged_df.unionByName(
            null_safe_join(candidates_df, changed_keys_df, self.key, "left_anti")
        ).unionByName(latest_df)

    def _fold_changes(self, before: int) -> None:
        parts = self._live_parts(before)
        if len(parts) < 3:
            return
        base_size, *pending_sizes = (
            storage.size_in_bytes(self.spark, self._path(part)) for part in parts
        )
        if sum(pending_sizes) > base_size or len(pending_sizes) >= MAX_PENDING_VERSIONS:
            self._write(self.read(before), parts[-1].version, _SNAPSHOT)

    def _write(self, rows: DataFrame, version: int, kind: str) -> DataFrame:
        part = _Part(
            version,
            kind,
            attempt=sum(existing[:2] == (version, kind) for existing in self._parts()),
        )
        typed_df = rows.to(StructType.fromDDL(self._schema)).withColumn(
            "_version", lit(version).cast("bigint")
        )
        typed_df.write.mode("overwrite").parquet(self._path(part))
        storage.write_text(self.spark, f"{self.folder}/_committed/{part.name}", "")
        return self._scan([part])

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self.spark.read.schema(f"{self._schema}, _version bigint").parquet(
            *map(self._path, parts)
        )

    def _live_parts(self, before: int | None) -> list[_Part]:
        """Return the latest snapshot (or the first version if none), then the last attempt of each later version."""
        parts_by_version = {
            part.version: part
            for part in self._parts()
            if before is None or part.version < before
        }
        base_version = max(
            (
                part.version
                for part in parts_by_version.values()
                if part.kind == _SNAPSHOT
            ),
            default=0,
        )
        return [
            part for part in parts_by_version.values() if part.version >= base_version
        ]

    def _parts(self) -> list[_Part]:
        return sorted(
            map(
                _Part.named, storage.list_names(self.spark, f"{self.folder}/_committed")
            )
        )

    def _path(self, part: _Part) -> str:
        return f"{self.folder}/{part.name}"


def _build_key_filter(matching: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a table scan to the given keys.

    A key range predicate lets Parquet skip files and pages. Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, so a
    typical batch does not shuffle the table. Above that limit, only rows that pass a Bloom filter are shuffled.
    """
    keys_df = materialize(matching.distinct())
    key_column = matching.columns[0]
    key_count, non_null_count, min_key, max_key = keys_df.agg(
        count("*"), count(key_column), F.min(key_column), F.max(key_column)
    ).first()
    in_range = col(key_column).between(min_key, max_key) | (
        col(key_column).isNull() & lit(non_null_count < key_count)
    )
    if key_count <= MAX_BROADCAST_KEYS:
        return lambda df: null_safe_join(
            df.filter(in_range), broadcast(keys_df), keys_df.columns, "left_semi"
        )
    return lambda df: null_safe_join(
        bloom_filter_by_keys(df.filter(in_range), keys_df.select(key_column)),
        keys_df,
        keys_df.columns,
        "left_semi",
    )
