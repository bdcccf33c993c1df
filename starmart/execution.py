"""Utilities for materializing intermediate results and running independent Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

Item = TypeVar("Item")
Result = TypeVar("Result")

# Paths written by materialize() in the innermost active scratch_space(), if any.
_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)
# Maps each DataFrame returned by materialize() to the path of its backing table.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, packed: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so the result survives executor loss.

    The table is compact, supports column pruning and gives the optimizer accurate size statistics. It is deleted by
    :func:`release`, on exit from a :func:`scratch_space`, or at the latest when the application ends.

    ``packed`` enables delta encoding of numbers, which suits sorted rows. The file size then understates the data size,
    so do not use it for a table that Spark might broadcast.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "intermediate")
    df.write.mode("errorifexists").options(
        **(_PARQUET_WRITE_OPTIONS if packed else {})
    ).parquet(path)
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if (scratch_paths := _scratch_tables.get()) is not None:
        scratch_paths.append(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(materialize, compute())


def release(*dfs: DataFrame) -> None:
    """Delete the tables backing DataFrames returned by :func:`materialize`. Raise ``KeyError`` for any other."""
    for df in dfs:
        _delete_scratch_table(df.sparkSession, _materialized_paths.pop(df))


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` writes inside the block and delete only those on exit.

    Intended for jobs that write out their results. DataFrames created in the block cannot be used after it exits.
    """
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            _delete_scratch_table(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning. Faster than :func:`materialize` for small DataFrames.

    Avoid in loops: a checkpoint inherits the optimizer's size estimate, which every join multiplies. After a
    dozen iterations the estimate has millions of digits, and query planning stalls.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so that small Spark jobs do not leave the cluster idle.

    Results are returned in input order, and the jobs inherit the caller's job group and scratch space.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a status report, whose exact size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
