"""Tables stored as a single Parquet or CSV file, or as a folder of such files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, input_file_name, lit

from starmart.execution import create_small_df
from starmart.operators.columns import cast_columns, replace_with_null
from starmart.operators.running import position_in_partition
from starmart.sources import storage
from starmart.sources.csv_files import (
    READ_OPTIONS,
    read_declared_schema,
    read_csv,
    sample_csv,
)

ROW_NO = "row_no"
# Positional row numbers restart in each delivery or file, so this string column orders the deliveries or files.
DELIVERY = "_delivery"
# Marker file written by an extract when a dataset's row numbers are positional rather than source-provided.
POSITIONS_FILE = "_numbered_by_position"

_MAX_ROW_NO = 2**63 - 1
# By default a file stream ignores files that are a week older than the newest one it has seen.
_NEVER_TOO_OLD = "36500d"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """A table's rows with their storage path and file format. CSV without a declared schema is read as strings."""

    rows: DataFrame
    path: str | None = None
    file_format: str | None = None
    has_types: bool = True
    numbered_by_position: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Dataset":
        """Open a file or folder, inferring the format from its extension or from those of its files."""
        if not _contains_csv(spark, path):
            return cls(spark.read.parquet(path), path, "parquet")
        declared_schema = read_declared_schema(spark, path)
        df = cast_columns(read_csv(spark, path, declared_schema), {ROW_NO: "bigint"})
        has_marker = storage.is_folder(spark, path) and storage.exists(
            spark, f"{path}/{POSITIONS_FILE}"
        )
        return cls(
            df,
            path,
            "csv",
            has_types=declared_schema is not None,
            numbered_by_position=has_marker,
        )

    def with_null_words(self, null_values: Sequence[str]) -> "Dataset":
        """Return a copy in which strings equal to any of ``null_values`` are replaced with null."""
        return replace(self, rows=replace_with_null(self.rows, null_values))

    def numbered(self) -> "Dataset":
        """Return the dataset numbered by :meth:`in_order`, recording whether the row numbers are positional."""
        return (
            self
            if ROW_NO in self.rows.columns
            else replace(self, rows=self.in_order(), numbered_by_position=True)
        )

    def as_delivery(self, delivery_number: int) -> "Dataset":
        """Tag positionally numbered rows with a delivery number, so that they sort after earlier deliveries."""
        dataset = self.numbered()
        if not dataset.numbered_by_position:
            return dataset
        return replace(
            dataset,
            rows=dataset.rows.withColumn(DELIVERY, lit(f"{delivery_number:010}")),
        )

    def sampled(self, fraction: float) -> "Dataset":
        """Sample the numbered rows for job planning. For CSV with ``row_no``, only the sampled lines are parsed."""
        if self.file_format == "csv" and ROW_NO in self.rows.columns:
            return replace(
                self,
                rows=sample_csv(
                    self.rows.sparkSession, self.path, self.rows.schema, fraction
                ),
            )
        return replace(self, rows=self.in_order().sample(fraction, seed=0))

    def in_order(self) -> DataFrame:
        """Return the rows with ``row_no`` increasing in extract order, derived from file name and line if missing."""
        if ROW_NO in self.rows.columns:
            return self.rows
        if self.path is None:
            raise ValueError(
                f"rows that are not read from files need a {ROW_NO} column"
            )
        position = self._position_in_file()
        files = sorted(self.rows.inputFiles())
        if len(files) < 2:
            return self.rows.withColumn(ROW_NO, position)
        file_offsets = [
            (name, index * (_MAX_ROW_NO // len(files)))
            for index, name in enumerate(files)
        ]
        return (
            self.rows.withColumns({"_file": input_file_name(), ROW_NO: position})
            .join(
                create_small_df(
                    self.rows.sparkSession, file_offsets, "_file string, _start bigint"
                ),
                "_file",
                "left",
            )
            .withColumn(ROW_NO, col("_start") + col(ROW_NO))
            .drop("_file", "_start")
        )

    def _position_in_file(self) -> Column:
        if self.file_format == "parquet":
            return col("_metadata.row_index")
        # A CSV block has fewer records than bytes, so numbering from its byte offset never overlaps the next block.
        return col("_metadata.file_block_start") + position_in_partition()

    def as_stream(self, files_per_batch: int) -> "Dataset":
        """Return the dataset as a stream of its existing and new files, using its current schema.

        Rows without a ``row_no`` are ordered by file name, then by position. A stream cannot number the lines of a
        CSV file, so CSV rows are numbered per micro-batch by :func:`assign_missing_row_numbers`.
        """
        spark = self.rows.sparkSession
        reader = spark.readStream.format(self.file_format).schema(self.rows.schema)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_NEVER_TOO_OLD
        )
        if self.file_format == "csv":
            reader = reader.options(**READ_OPTIONS)
        # A file stream requires a folder or a glob, so a single file is given as a glob that matches only that file.
        pattern = (
            self.path
            if storage.is_folder(spark, self.path)
            else f"{self.path[:-1]}[{self.path[-1]}]"
        )
        stream_df = reader.load(pattern)
        if ROW_NO not in stream_df.columns:
            position = (
                col("_metadata.row_index")
                if self.file_format == "parquet"
                else lit(None).cast("bigint")
            )
            stream_df = stream_df.withColumns(
                {DELIVERY: col("_metadata.file_name"), ROW_NO: position}
            )
        return replace(self, rows=stream_df)


def assign_missing_row_numbers(batch_df: DataFrame) -> DataFrame:
    """Fill null ``row_no`` values in a micro-batch with numbers that increase within each file."""
    return batch_df.withColumn(ROW_NO, coalesce(ROW_NO, position_in_partition()))


def _contains_csv(spark: SparkSession, path: str) -> bool:
    name = path.rstrip("/").rpartition("/")[2]
    names = [name] if "." in name else storage.list_names(spark, path)
    return any("csv" in name.split(".")[1:] for name in names)
