"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. Packing is best-fit: each piece goes into the fullest bin that has
enough capacity and no conflict. Bins are sorted by residual capacity and track their sources and duplicate
clusters in bitmaps, so the search starts at the first bin that is large enough and scans forward until the bitmaps
show no conflict.

Pieces are packed largest first, with a priority boost for those from a dominant source. If packed last, that
source's small pieces would find every bin either full or at its per-source limit.

Pieces are hash-partitioned into independent shards. This spreads large sources and clusters across all shards and
lets each bin draw from the whole corpus. The only cost over global packing is each shard's last, underfilled bins.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    md5,
    sort_array,
)

from starmart.execution import materialize
from starmart.llm.bpe import Tokenizer, count_tokens, encode
from starmart.llm.tables import named, sanitize_text_column
from starmart.operators.skew import skew_aware_lookup

CAPACITY = 2048
MAX_PER_SOURCE = 2

_BIN_BITS = 32
# Exact duplicate rows are assigned to shards in batches of this size.
_COPIES_PER_BUNDLE = 256


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    max_per_source: int | None = MAX_PER_SOURCE,
) -> DataFrame:
    """Run :func:`pack_sequences` on documents with ``doc_id``, ``source`` and ``text`` columns.

    ``n_tokens`` includes an end-of-text token, so even a null or empty text is assigned to a bin.
    Documents with identical text form a ``cluster``.
    """
    clustered = docs.select(
        "doc_id", "source", "text", md5(sanitize_text_column("text")).alias("cluster")
    )
    token_counts = count_tokens(clustered, tokenizer)
    return pack_sequences(
        token_counts.withColumn("n_tokens", col("n_tokens") + 1),
        capacity,
        max_per_source,
    )


def fill_sequences(
    pieces: DataFrame, docs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    """Build the ``token_ids`` and piece start offsets (``boundaries``) for each bin from :func:`pack_documents`.

    ``end_id`` is appended to every document. Each distinct text is encoded once, and sequences are not padded.
    """
    texts = docs.select(sanitize_text_column("text").alias("text")).distinct()
    encoded = encode(texts, tokenizer).select(
        md5("text").alias("cluster"), array_append("token_ids", end_id)
    )
    slices = skew_aware_lookup(
        pieces, encoded.toDF("cluster", "ids"), ["cluster"], ["bin_id"], "inner"
    ).selectExpr(
        "bin_id",
        "struct(bin_offset, slice(ids, int(token_start) + 1, int(piece_tokens)) AS ids) AS part",
    )
    sorted_slices = slices.groupBy("bin_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    return sorted_slices.selectExpr(
        "bin_id", "flatten(parts.ids) AS token_ids", "parts.bin_offset AS boundaries"
    )


def pack_sequences(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int | None = MAX_PER_SOURCE,
    pieces_per_shard: int = 4096,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    source_column: str = "source",
    cluster_column: str = "cluster",
) -> DataFrame:
    """Return one row per document piece, with its assigned bin and offset.

    No bin holds more than ``capacity`` tokens, one piece per duplicate cluster, or ``max_per_source`` pieces per
    source. A null source or cluster never conflicts, and ``max_per_source=None`` disables the per-source limit.

    The output has only the four named input columns, followed by ``piece`` (zero-based), ``token_start`` within
    the document, ``piece_tokens``, ``bin_id`` and ``bin_offset``. Bin ids are unique but not consecutive. A
    document whose length is null, zero or negative gets one row with no tokens and a null bin. Duplicate rows are
    each packed, and ties are broken by id, so the result does not depend on partitioning. Empty input produces
    empty output.
    """
    if capacity < 1 or (max_per_source is not None and max_per_source < 1):
        raise ValueError("capacity and max_per_source must be at least 1")
    column_map = {
        "id": id_column,
        "source": source_column,
        "cluster": cluster_column,
        "length": length_column,
    }
    items = docs.select(
        *(named(column).alias(name) for name, column in column_map.items())
    )
    items = materialize(items.groupBy(*column_map).agg(count("*").alias("copies")))

    length_expr = "greatest(bigint(length), 0)"
    last_piece_expr = f"greatest({length_expr} - 1, 0) div {capacity}"
    n_pieces = (
        items.selectExpr(f"sum(copies * ({last_piece_expr} + 1))").first()[0] or 1
    )
    batches = items.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BUNDLE})) AS first_copy"
    )
    batches = batches.selectExpr(
        "*", f"explode(sequence(0, {last_piece_expr})) AS piece"
    )
    pieces = batches.selectExpr(
        f"pmod(xxhash64({', '.join(column_map)}, piece, first_copy), {math.ceil(n_pieces / pieces_per_shard)}) AS shard",
        *column_map,
        "piece",
        f"piece * {capacity} AS token_start",
        f"least({length_expr} - piece * {capacity}, {capacity}) AS piece_tokens",
        f"explode(sequence(1, least(copies - first_copy, {_COPIES_PER_BUNDLE}))) AS copy",
    ).drop("copy")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_by_packing_difficulty(
            shard.sort_by([(name, "ascending") for name in (*column_map, "piece")]),
            capacity,
        )
        sources, clusters = (
            shard[name].combine_chunks().dictionary_encode().indices
            for name in ("source", "cluster")
        )
        bin_indices, offsets = pack_best_fit(
            shard["piece_tokens"].to_pylist(),
            sources.to_pylist(),
            clusters.to_pylist(),
            capacity,
            max_per_source,
        )
        base_bin_id = shard["shard"][0].as_py() << _BIN_BITS
        bin_ids = pa.array(
            [None if index is None else base_bin_id + index for index in bin_indices],
            pa.int64(),
        )
        assigned = shard.append_column("bin_id", bin_ids).append_column(
            "bin_offset", pa.array(offsets, pa.int64())
        )
        return assigned.drop_columns("shard")

    schema = (
        pieces.drop("shard")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    packed = pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.toDF(*column_map.values(), *packed.columns[len(column_map) :])


def _sort_by_packing_difficulty(shard: pa.Table, capacity: int) -> pa.Table:
    """Sort by descending size, adding ``share * capacity`` for sources with over twice the average piece count."""
    sources = (
        shard["source"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    shares = np.bincount(sources[sources >= 0]) / len(shard)
    priority_boosts = np.append(
        np.where(shares * len(shares) > 2, shares * capacity, 0), 0
    )
    return shard.take(
        np.argsort(
            -(shard["piece_tokens"].to_numpy() + priority_boosts[sources]),
            kind="stable",
        )
    )


@dataclass(slots=True)
class _Bin:
    """A bin's conflict bitmaps: ``clusters`` marks its clusters, and ``sources[n]`` its sources with over n pieces."""

    sources: list[int]
    clusters: int = 0

    def admits(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources[-1] & source_bit or self.clusters & cluster_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        level = next(
            level
            for level, bitmap in enumerate(self.sources)
            if not bitmap & source_bit
        )
        self.sources[level] |= source_bit
        self.clusters |= cluster_bit


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int | None],
    clusters: Sequence[int | None],
    capacity: int,
    max_per_source: int | None,
) -> tuple[list[int | None], list[int | None]]:
    """Pack pieces in input order and return their bin indices and offsets. Sources and clusters are small integers."""
    bins: list[_Bin] = []
    bins_by_residual: list[tuple[int, int]] = []
    bin_indices = [None] * len(sizes)
    offsets = [None] * len(sizes)
    for piece, (size, source, cluster) in enumerate(
        zip(sizes, sources, clusters, strict=True)
    ):
        if not size:
            continue
        source_bit = 0 if source is None or max_per_source is None else 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        for position in range(
            bisect_left(bins_by_residual, (size, 0)), len(bins_by_residual)
        ):
            if bins[bins_by_residual[position][1]].admits(source_bit, cluster_bit):
                residual, bin_index = bins_by_residual.pop(position)
                break
        else:
            residual, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * (max_per_source or 1)))
        bins[bin_index].add(source_bit, cluster_bit)
        bin_indices[piece], offsets[piece] = bin_index, capacity - residual
        if residual > size:
            insort(bins_by_residual, (residual - size, bin_index))
    return bin_indices, offsets
