"""The raw zone: one dataset per source system and table, named ``<source>_<table>``."""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.execution import map_concurrently, create_small_df
from starmart.operators.columns import union_all
from starmart.sources import storage
from starmart.sources.datasets import ROW_NO, Dataset
from starmart.sources.errors import (
    READ_ERRORS,
    UnreadableDatasetError,
    summarize_error,
    is_data_error,
)
from starmart.sources.manifest import Manifest

FILES_PER_BATCH = 10_000
SOURCE_TABLES = (
    *("orders", "order_details", "customers", "employees", "products"),
    *("employeeterritories", "territories", "region", "shippers"),
)

_ENTRY = re.compile(r"(?P<name>[^\W_]+_[^.]+)(\.parquet|\.csv(\.gz|\.bz2)?)?")

log = logging.getLogger(__name__)


def dataset_name(source: str, table: str) -> str:
    """The name under which a source's table is kept, such as ``sql_order_details`` for ``Order Details``."""
    if not source.isalnum():
        raise ValueError(
            f"a source's name may hold only letters and digits, unlike {source!r}"
        )
    return "_".join([source, *table.lower().split(" ")])


def source_of(name: str) -> str:
    """Return the source system prefix of a dataset name."""
    return name.partition("_")[0]


def parse_table_name(name: str) -> str:
    """Return the table part of a dataset name."""
    return name.partition("_")[2]


def list_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the paths of folder entries that match the dataset naming pattern, keyed by dataset name."""
    paths = {}
    for match in filter(None, map(_ENTRY.fullmatch, storage.list_names(spark, folder))):
        if match["name"] in paths:
            raise ValueError(f"{folder} holds {match['name']} in more than one form")
        paths[match["name"]] = f"{folder}/{match[0]}"
    return paths


def open_dataset(spark: SparkSession, folder: str, name: str) -> Dataset:
    """Open a dataset in a folder by name, whether or not it belongs to a source."""
    if (path := list_datasets(spark, folder).get(name)) is None:
        raise FileNotFoundError(f"{folder} has no dataset {name}")
    return Dataset.open(spark, path)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a zone, shared by all reports, merges and streams.

    ``null_values`` are strings, such as ``NULL`` or ``N/A``, that represent a missing value. With ``guess_dates``,
    order dates may have any format. With ``skip_damaged``, a dataset too corrupt to open is logged, recorded in the
    zone's ``skipped`` and treated as missing. Otherwise it raises, because incomplete totals would look plausible.
    """

    null_values: Sequence[str] = ()
    guess_dates: bool = False
    skip_damaged: bool = False


STRICT = ReadOptions()


class RawZone:
    """The datasets extracted from all source systems, opened lazily.

    Sources are ordered by ``priority``, then alphabetically. When sources share a key, the first takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        openers: Mapping[str, Callable[[], Dataset]],
        priority: Sequence[str] = (),
        rules: ReadOptions = STRICT,
    ):
        self.spark = spark
        self.priority = tuple(priority)
        self.rules = rules
        self.sources = [
            *priority,
            *sorted({source_of(name) for name in openers} - set(priority)),
        ]
        self.names = sorted(
            openers, key=lambda name: (self.sources.index(source_of(name)), name)
        )
        self.skipped: dict[str, str] = {}
        self._openers = openers
        self._opened: dict[str, Dataset] = {}

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        priority: Sequence[str] = (),
        rules: ReadOptions = STRICT,
        source_tables: Sequence[str] = SOURCE_TABLES,
    ) -> "RawZone":
        """Create a zone from the source datasets in a folder, excluding those the last extract did not refresh.

        If any prefixes have one of the ``source_tables``, only those count as sources and other files are ignored.
        """
        manifest = Manifest.read(spark, folder) or Manifest(complete=True)
        if not manifest.complete:
            raise UnreadableDatasetError(
                f"the last extract into {folder} did not finish; start again from that phase"
            )
        paths = {
            name: path
            for name, path in list_datasets(spark, folder).items()
            if name not in manifest.left_over
        }
        sources = set(
            map(
                source_of,
                [name for name in paths if parse_table_name(name) in source_tables]
                or paths,
            )
        )
        openers = {
            name: partial(Dataset.open, spark, paths[name])
            for name in paths
            if source_of(name) in sources
        }
        if not openers:
            log.warning("%s holds no dataset, so every table counts as empty", folder)
        return cls(spark, openers, priority, rules)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        dfs: Mapping[str, DataFrame],
        priority: Sequence[str] = (),
        rules: ReadOptions = STRICT,
    ) -> "RawZone":
        """Create a zone from existing DataFrames, keyed by dataset name."""
        return cls(
            spark,
            {name: partial(Dataset, df) for name, df in dfs.items()},
            priority,
            rules,
        )

    def only(self, names: Iterable[str]) -> "RawZone":
        """Return a zone restricted to the named datasets. A missing dataset is treated as unreadable."""
        return RawZone(
            self.spark,
            {name: partial(self.open, name) for name in names},
            self.priority,
            self.rules,
        )

    def with_each(self, transform: Callable[[Dataset], Dataset]) -> "RawZone":
        """Return a zone that applies ``transform`` to each dataset when it is opened."""

        def open_and_transform(name: str) -> Dataset:
            return transform(self.open(name))

        return RawZone(
            self.spark,
            {name: partial(open_and_transform, name) for name in self.names},
            self.priority,
            self.rules,
        )

    def as_streams(self, files_per_batch: int = FILES_PER_BATCH) -> "RawZone":
        """Return a zone that reads each dataset as a file stream."""
        return self.with_each(lambda dataset: dataset.as_stream(files_per_batch))

    def open(self, name: str) -> Dataset:
        """Open a dataset by name. Raise if it is missing or unreadable, regardless of the read options."""
        if name not in self._openers:
            raise UnreadableDatasetError(f"there is no dataset {name}")
        if name not in self._opened:
            self._opened[name] = self._openers[name]().with_null_words(
                self.rules.null_values
            )
        return self._opened[name]

    def datasets(self, *tables: str) -> dict[str, DataFrame]:
        """Return the unmodified datasets of the given tables (all by default), in source priority order."""
        return {name: dataset.rows for name, dataset in self._readable(tables).items()}

    def extracts(self, table: str) -> dict[str, DataFrame]:
        """Return a table's rows with ``row_no``, keyed by source in priority order."""
        return {
            source_of(name): dataset.in_order()
            for name, dataset in self._readable([table]).items()
        }

    def first_available(self, *tables: str) -> dict[str, DataFrame]:
        """Return each table's dataset from the highest-priority source that has it."""
        datasets = self.datasets(*tables)
        preferred_names = {parse_table_name(name): name for name in reversed(datasets)}
        return {
            name: df
            for name, df in datasets.items()
            if name in preferred_names.values()
        }

    def inventory(self) -> DataFrame:
        """Return the row count and column count (excluding ``row_no``) of every dataset."""
        empty_df = create_small_df(
            self.spark, [], "dataset string, row_count bigint, column_count int"
        )
        count_dfs = [
            df.agg(
                lit(name).alias("dataset"),
                count("*").alias("row_count"),
                lit(len(set(df.columns) - {ROW_NO})).alias("column_count"),
            )
            for name, df in self.datasets().items()
        ]
        return union_all([empty_df, *count_dfs])

    def _readable(self, tables: Iterable[str]) -> dict[str, Dataset]:
        requested_names = [
            name
            for name in self.names
            if not tables or parse_table_name(name) in tables
        ]
        pending_names = [
            name
            for name in requested_names
            if name not in self._opened and name not in self.skipped
        ]
        map_concurrently(self.spark, self._try_to_open, pending_names)
        return {
            name: self._opened[name] for name in requested_names if name in self._opened
        }

    def _try_to_open(self, name: str) -> None:
        try:
            self.open(name)
        except READ_ERRORS as error:
            if not is_data_error(error):
                raise
            if not self.rules.skip_damaged:
                raise UnreadableDatasetError(
                    f"{name} cannot be read: {summarize_error(error)}"
                ) from error
            self.skipped[name] = summarize_error(error)
            log.warning("skipping unreadable dataset %s: %s", name, self.skipped[name])
