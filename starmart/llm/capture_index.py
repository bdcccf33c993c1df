"""A global index of web archive captures, ordered by URL and time using an external merge sort.

Each task sorts its captures into a run, and the runs are materialized. The key space is then partitioned into ranges
of bounded size. Each range receives its slice of every run, still sorted, and merges the slices with a loser tree.
Range boundaries can fall between captures of the same URL, so a hot URL is spread over many ranges instead of
skewing one.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    unix_micros,
    when,
)

from starmart.execution import materialize, release, create_small_df
from starmart.operators.skew import broadcast_if_small

Item = TypeVar("Item")

# Broadcast the offsets for up to this many ranges (about 30 MB). Above that, the join shuffles the index entries.
MAX_BROADCAST_RANGES = 1_000_000

_SORT_COLUMNS = ("url_key", "micros", "page_order", "archive", "offset")
_PASSTHROUGH_COLUMNS = "url captured_at page_id record_type payload_bytes payload_digest refers_to stored_bytes".split()
# Regex groups: host, non-default port, path and query.
_URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(?::(?:80|443)|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``org,example)/page?a=1&b=2``.

    The key is lowercased, with host labels reversed and query parameters sorted. The scheme, user info, ``www``,
    default ports, trailing slash and fragment are dropped. A null URL produces an empty key.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = when(
        query != "", concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    )
    key = concat(
        reversed_host,
        port,
        lit(")/"),
        btrim(path, lit("/")),
        coalesce(sorted_query, lit("")),
    )
    return coalesce(key, lit(""))


def build_capture_index(
    captures_df: DataFrame, captures_per_range: int = 100_000
) -> DataFrame:
    """Number the captures from :func:`read_archives` in global sort order, dropping payloads and extra columns.

    Captures are ordered by ``url_key``, capture time, page id (nulls first), archive and offset. ``position`` is the
    0-based global row number, and ``capture_no`` is the 1-based row number within a URL key. The index has one row per
    capture, so empty input produces an empty index. Each task holds at most about ``captures_per_range`` entries.
    """
    spark = captures_df.sparkSession
    keyed_df = captures_df.select(
        url_key(col("url")).alias("url_key"),
        unix_micros("captured_at").alias("micros"),
        coalesce("page_id", lit(-(1 << 63))).alias("page_order"),
        "archive",
        "offset",
        *_PASSTHROUGH_COLUMNS,
    )
    run_columns = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    runs_df = materialize(
        keyed_df.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_columns)
    )
    n_ranges = max(
        math.ceil(runs_df.count() / captures_per_range),
        spark.sparkContext.defaultParallelism,
    )
    slices_df = runs_df.repartitionByRange(
        n_ranges, *_SORT_COLUMNS
    ).sortWithinPartitions("place")
    slices_df = slices_df.drop("place").withColumn("range", spark_partition_id())
    schema = (
        slices_df.schema.toNullable().add("position", "long").add("capture_no", "long")
    )
    merged_df = materialize(slices_df.mapInArrow(_merge_range, schema))
    release(runs_df)
    return merged_df.join(
        broadcast_if_small(_compute_range_offsets(merged_df), MAX_BROADCAST_RANGES),
        "range",
    ).selectExpr(
        "position + captures_before AS position",
        "url_key",
        "capture_no + if(capture_no = position + 1, of_first_key_before, 0) AS capture_no",
        *_PASSTHROUGH_COLUMNS,
        "archive",
        "offset",
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted slices of one range and number its captures relative to the start of that range."""
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches)
    indices = np.arange(len(entries))
    keys = list(
        zip(*(entries[name].to_pylist() for name in _SORT_COLUMNS), indices.tolist())
    )
    run_boundaries = np.flatnonzero(
        np.diff(entries["run"].to_numpy(), prepend=-1, append=-1)
    )
    merged_keys = list(
        merge_runs([keys[start:end] for start, end in pairwise(run_boundaries)])
    )
    is_first_capture = [
        True,
        *(previous[0] != current[0] for previous, current in pairwise(merged_keys)),
    ]
    capture_no = (
        indices - np.maximum.accumulate(np.where(is_first_capture, indices, 0)) + 1
    )
    ordered = entries.take([key[-1] for key in merged_keys])
    yield from ordered.append_column("position", [indices]).append_column(
        "capture_no", [capture_no]
    ).to_batches()


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Count the captures that precede each range, both in total and for the range's first URL key.

    One row per merge task is collected to the driver. Keys are hashed, so row size does not depend on URL length.
    """
    range_stats_df = merged_df.groupBy("range").agg(
        count("*"),
        sha2(F.min("url_key"), 256),
        sha2(F.max("url_key"), 256),
        max_by("capture_no", "position"),
    )
    rows = []
    total = 0
    prev_key = None
    prev_key_count = 0
    for range_id, size, first_key, last_key, last_key_count in sorted(
        range_stats_df.collect()
    ):
        carry = prev_key_count if first_key == prev_key else 0
        rows.append((range_id, total, carry))
        total = total + size
        prev_key = last_key
        prev_key_count = last_key_count + (carry if first_key == last_key else 0)
    return create_small_df(
        merged_df.sparkSession,
        rows,
        "range int, captures_before bigint, of_first_key_before bigint",
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level for each item. Items must not be ``None``.

    Each internal node stores the run that lost the comparison there. When the winning run advances to its next item,
    only the comparisons on the path from its leaf to the root are repeated.
    """
    if not runs:
        return
    cursors = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(cursor, None) for cursor in cursors]

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = winner + k
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
