"""Source systems for order data: JDBC databases and folders of exported files."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from starmart.sources import storage
from starmart.sources.datasets import ROW_NO, Dataset
from starmart.sources.errors import UnreadableDatasetError
from starmart.sources.raw_zone import RawZone, dataset_name, source_of, parse_table_name

# TINYINT, SMALLINT, INTEGER and BIGINT in java.sql.Types.
_JDBC_INTEGER_TYPES = {"-6", "5", "4", "-5"}
_FETCH_ROWS = "10000"
# Split oversized key ranges more finely than needed, so one count query is enough unless the keys are clustered.
_SPLITS_PER_TASK = 4


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class SourceSystem(Protocol):
    """A source system with named tables. ``name`` is the prefix of its datasets in the raw zone."""

    name: str

    def table_names(self, spark: SparkSession) -> list[str]:
        """List the tables in the system's catalog. Raise if the system is unreachable."""

    def read(self, spark: SparkSession, table: str) -> Dataset:
        """Read all rows and columns of a table."""


@dataclass(frozen=True)
class ExportFolder:
    """A source system that exports its tables as Parquet or CSV datasets named ``<name>_<table>``.

    ``null_values`` are the strings, such as ``NULL`` or ``N/A``, that the system writes for missing values.
    """

    name: str
    folder: str
    null_values: Sequence[str] = ()

    @classmethod
    def all_in(cls, spark: SparkSession, folder: str) -> list["ExportFolder"]:
        """Return one source system per source prefix found in the folder."""
        return [cls(source, folder) for source in RawZone.at(spark, folder).sources]

    def table_names(self, spark: SparkSession) -> list[str]:
        if not storage.exists(spark, self.folder):
            raise UnreadableDatasetError(f"{self.folder} does not exist")
        source_datasets = (
            name
            for name in RawZone.at(spark, self.folder).names
            if source_of(name) == self.name
        )
        return [parse_table_name(name).replace("_", " ") for name in source_datasets]

    def read(self, spark: SparkSession, table: str) -> Dataset:
        dataset = RawZone.at(spark, self.folder).open(dataset_name(self.name, table))
        return dataset.numbered().with_null_words(self.null_values)


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds the credentials and any other Spark JDBC reader options.

    Tables with more than ``rows_per_task`` rows are read in parallel, using at most ``max_connections`` each. Without
    an index every query is a full table scan, so larger tables get wider key ranges rather than more partitions.
    """

    name: str
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    rows_per_task: int = 1_000_000
    max_connections: int = 16

    def table_names(self, spark: SparkSession) -> list[str]:
        with closing(self._connect(spark)) as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), self.schema, "%", None
            )
            return [
                name
                for name, table_type in _rows(result_set, "TABLE_NAME", "TABLE_TYPE")
                if table_type in ("TABLE", "BASE TABLE")
            ]

    def read(self, spark: SparkSession, table: str) -> Dataset:
        with closing(self._connect(spark)) as connection:
            qualified_name = ".".join(
                _quote_identifier(connection, part)
                for part in (self.schema, table)
                if part
            )
            key, is_unique = self._split_column(connection, table)
            predicates = (
                self._ranges(
                    connection,
                    qualified_name,
                    _quote_identifier(connection, key),
                    is_unique,
                )
                if key
                else None
            )
        options = {
            "fetchsize": _FETCH_ROWS,
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        df = spark.read.jdbc(
            self.url, qualified_name, predicates=predicates, properties=options
        )
        return Dataset(df.coalesce(self.max_connections))

    def _connect(self, spark: SparkSession) -> JavaObject:
        if driver_class := self.properties.get("driver"):
            # A driver supplied with --jars is not visible to DriverManager until Spark registers it.
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        java_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(
            self.url, java_properties
        )

    def _split_column(
        self, connection: JavaObject, table: str
    ) -> tuple[str | None, bool]:
        """Return an integer partition column, preferring a unique one, and whether it is known to be unique."""
        metadata = connection.getMetaData()
        columns = _rows(
            metadata.getColumns(None, self.schema, table, "%"),
            "TABLE_NAME",
            "COLUMN_NAME",
            "DATA_TYPE",
        )
        integer_columns = [
            name
            for table_name, name, data_type in columns
            if table_name == table and data_type in _JDBC_INTEGER_TYPES
        ]
        primary_key = [
            name
            for (name,) in _rows(
                metadata.getPrimaryKeys(None, self.schema, table), "COLUMN_NAME"
            )
        ]
        key = next(
            (
                name
                for name in (ROW_NO, *primary_key, *integer_columns)
                if name in integer_columns
            ),
            None,
        )
        return key, key == ROW_NO or primary_key == [key]

    def _ranges(
        self, connection: JavaObject, table: str, key: str, is_unique: bool
    ) -> list[str] | None:
        """Build partition predicates that match each row exactly once, including null keys and concurrent inserts."""
        boundaries = list(self._cuts(connection, table, key, is_unique))
        if not boundaries:
            return None
        inner_predicates = [
            f"{key} > {low} AND {key} <= {high}"
            for low, high in zip(boundaries, boundaries[1:], strict=False)
        ]
        return [
            f"{key} <= {boundaries[0]}",
            *inner_predicates,
            f"{key} > {boundaries[-1]}",
            f"{key} IS NULL",
        ]

    def _cuts(
        self, connection: JavaObject, table: str, key: str, is_unique: bool
    ) -> Iterator[int]:
        """Yield partition boundaries by splitting oversized key ranges, then merging adjacent ones.

        Equal-width ranges would produce skewed partitions when IDs are clustered.
        """
        spans = _spans(
            connection,
            f"SELECT MIN({key}), MAX({key}), COUNT(*) FROM {table} WHERE {key} IS NOT NULL",
        )
        # Any two adjacent ranges together exceed the limit, so there are no more ranges than connections.
        row_limit = max(
            self.rows_per_task,
            math.ceil(2 * sum(span.rows for span in spans) / self.max_connections),
        )
        if is_unique and spans:
            low, high, row_count = spans[0]
            # With unique keys, a range's width bounds its row count. Skip counting if key density is at least 50%.
            if row_limit < row_count <= high - low + 1 <= 2 * row_count:
                yield from range(low + row_limit - 1, high, row_limit)
                return
        while oversized := [
            span for span in spans if span.rows > row_limit and span.low < span.high
        ]:
            spans = sorted(
                [
                    *(set(spans) - set(oversized)),
                    *_split_key_ranges(connection, table, key, oversized, row_limit),
                ]
            )
        partition_row_count = 0
        for span in spans:
            if partition_row_count and partition_row_count + span.rows > row_limit:
                yield span.low - 1
                partition_row_count = 0
            partition_row_count += span.rows


def _split_key_ranges(
    connection: JavaObject,
    table: str,
    key: str,
    spans: Sequence[_KeyRange],
    row_limit: int,
) -> list[_KeyRange]:
    """Split the ascending key ranges into equal-width buckets and fetch their bounds and row counts in one query."""
    upper_bounds = set()
    for low, high, row_count in spans:
        num_buckets = _SPLITS_PER_TASK * math.ceil(row_count / row_limit)
        upper_bounds.update(
            low + (high - low) * bucket // num_buckets
            for bucket in range(1, num_buckets + 1)
        )
    when_clauses = " ".join(
        f"WHEN {key} <= {bound} THEN {bucket}"
        for bucket, bound in enumerate(sorted(upper_bounds))
    )
    range_predicate = " OR ".join(
        f"{key} BETWEEN {span.low} AND {span.high}" for span in spans
    )
    bucket_query = f"SELECT {key} AS split_key, CASE {when_clauses} END AS piece FROM {table} WHERE {range_predicate}"
    return _spans(
        connection,
        f"SELECT MIN(split_key), MAX(split_key), COUNT(*) FROM ({bucket_query}) placed GROUP BY piece",
    )


def _spans(connection: JavaObject, query: str) -> list[_KeyRange]:
    with closing(connection.createStatement()) as statement:
        return [
            _KeyRange(*map(int, row))
            for row in _rows(statement.executeQuery(query), 1, 2, 3)
            if row[0] is not None
        ]


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return quote + name.replace(quote, quote * 2) + quote


def _rows(result_set: JavaObject, *columns: str | int) -> list[tuple[str, ...]]:
    """Fetch the given columns of a small JDBC result set as strings."""
    rows = []
    with closing(result_set):
        while result_set.next():
            rows.append(tuple(result_set.getString(name) for name in columns))
    return rows
