"""Helpers for applying vectorized functions to a column in chunks of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.tables import append_fields

DEFAULT_CHUNK_BYTES = 2 << 20


def add_columns_in_chunks(
    df: DataFrame,
    values: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``values``, without a shuffle.

    Task memory scales with ``chunk_bytes`` or the largest single value, not with partition size.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    @arrow_udf(struct_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return append_fields(df, process_chunks(values), struct_type.names)


def iter_chunks(values: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each at most ``chunk_bytes`` excluding its last value."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets in a flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the segments at ``indices`` from a flat array and return their concatenated values and new offsets."""
    lengths = np.diff(offsets)[indices]
    new_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(offsets[indices] - new_offsets[:-1], lengths)
    positions += np.arange(new_offsets[-1])
    return values[positions], new_offsets
