"""Read and write WARC archives of web pages, with payload deduplication.

Each task writes its archives directly to shared storage, using file names unique to the task attempt. Spark commits
the manifest table that lists them, so files from failed or duplicate attempts never become part of the dataset.
"""

import gzip
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substr,
    timestamp_add,
    timestamp_seconds,
    translate,
    unhex,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.execution import materialize, scratch_space
from starmart.llm.batches import DEFAULT_CHUNK_BYTES
from starmart.llm.tables import named, sanitize_text_column
from starmart.llm.warc_records import (
    build_capture_record,
    build_warcinfo_record,
    members,
    parse_capture,
)
from starmart.operators.skew import skew_aware_lookup
from starmart.sources import storage

MANIFEST = "manifest.parquet"
# Broadcast the digests and URLs of duplicate payloads up to this size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 16 << 20

_BATCH_ROWS = 64
_MANIFEST_SCHEMA = "archive string, captures bigint, stored_bytes bigint"
_CAPTURES = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_CAPTURES_SCHEMA = from_arrow_schema(_CAPTURES)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> None:
    """Write one WARC record per row to ``folder``, which must not already contain archives. Extra columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the lowest id is written as a response and the rest as revisits. Rows tied
    for that id are all responses, and null ids sort last. Spaces and control characters in URLs are percent-encoded.
    A missing capture time defaults to 1970-01-01. The writer rolls over to a new archive once the current one reaches
    ``archive_bytes``. Empty input produces no archives.
    """
    spark = pages.sparkSession
    page = struct(
        named(id_column).isNull().alias("unnumbered"),
        named(id_column).cast("bigint").alias("id"),
        _format_warc_date(named(time_column) if time_column else lit(None)).alias(
            "date"
        ),
        make_valid_utf8(named(url_column).cast("string")).alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        sanitize_text_column(html_column).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    folder_uri = _resolve_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        records = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first in records:
            yield _write_archive(
                folder_uri,
                chain([first], records),
                first["page"]["date"],
                archive_bytes,
            )

    with scratch_space(spark):
        records_df = _with_originals(rows, min_revisit_bytes).selectExpr(
            "page",
            "original",
            "unhex(sha1(payload)) AS sha1",
            "length(payload) AS size",
            "if(original IS NULL, payload, NULL) AS payload",
        )
        records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.mode(
            "errorifexists"
        ).parquet(f"{folder}/{MANIFEST}")


def _format_warc_date(timestamp: Column) -> Column:
    instant = coalesce(timestamp.cast("timestamp"), timestamp_seconds(lit(0)))
    utc_time = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(translate(utc_time.cast("string"), " ", "T"), lit("Z"))


def _with_originals(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page that each revisit refers to, or null for responses."""
    eligible = rows.where(length("payload") >= min_revisit_bytes)
    originals = eligible.groupBy("content").agg(
        F.min("page").alias("original"), count("*").alias("copies")
    )
    duplicated = materialize(originals.where("copies > 1").drop("copies"))
    estimated_bytes = (
        duplicated.selectExpr(
            "sum(128 + coalesce(octet_length(original.url), 0))"
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(duplicated), "content", "left")
    else:
        joined = skew_aware_lookup(rows, duplicated, ["content"], spread_by=["page"])
    return joined.withColumn(
        "original", expr("if(original.id <=> page.id, NULL, original)")
    )


def _write_archive(
    address: str, records: Iterator[dict], date: str, archive_bytes: int
) -> pa.RecordBatch:
    """Write records until the iterator is exhausted or the archive is full, and return the archive's manifest row."""
    file_system, path = FileSystem.from_uri(address)
    name = f"{uuid.uuid4().hex}.warc.gz"
    n_captures = 0
    with file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=DEFAULT_CHUNK_BYTES
    ) as archive:
        bytes_written = archive.write(build_warcinfo_record(name, date))
        for record in records:
            bytes_written += archive.write(build_capture_record(**record))
            n_captures += 1
            if bytes_written >= archive_bytes:
                break
    return pa.record_batch(
        {"archive": [name], "captures": [n_captures], "stored_bytes": [bytes_written]}
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the archives in the folder's manifest, one task per archive, returning one row per response or revisit.

    Each row has the record's location (``archive``, ``offset``, ``stored_bytes``), its ``page_id``, ``url``,
    ``captured_at`` and ``record_type``, and the full payload's ``payload_bytes`` and base32 SHA-1 ``payload_digest``.
    Revisits have the original page in ``refers_to``, and responses have a ``payload``. Payload digests are verified
    even if ``with_payloads`` is false. A missing, corrupt or truncated archive fails the job.
    """
    return _read_listed_archives(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}"),
        folder,
        with_payloads,
    )


def read_crawl(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Like :func:`read_archives`, but recursively read every ``*.warc.gz`` in crawler output that has no manifest.

    These records have no page ids. Request, metadata and similar records are skipped, and payloads are returned as
    transferred. A folder without archives returns no rows.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    relative_path = substr(
        "path", lit(len(_qualify_path(spark, folder).toString().rstrip("/")) + 2)
    )
    manifest = files.select(
        relative_path.alias("archive"), lit(None).cast("bigint").alias("captures")
    )
    return _read_listed_archives(manifest, folder, with_payloads)


def fetch_captures(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the given capture index entries with byte-range reads, using the :func:`read_archives` schema.

    Duplicate entries produce duplicate rows. Entries with a null ``archive``, ``offset`` or ``stored_bytes`` are
    skipped.
    """
    folder_uri = _resolve_uri(entries.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        locations = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for name, group in groupby(locations, key=lambda location: location[0]):
            with file_system.open_input_file(f"{path}/{name}") as archive:
                records = (
                    (offset, size, gzip.decompress(archive.read_at(size, offset)))
                    for _, offset, size in group
                )
                yield from _iter_capture_batches(name, records, with_payloads=True)

    locations_df = (
        entries.select("archive", "offset", "stored_bytes")
        .dropna()
        .repartitionByRange("archive", "offset")
    )
    return locations_df.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_partition, _CAPTURES_SCHEMA
    )


def _read_listed_archives(
    manifest: DataFrame, folder: str, with_payloads: bool
) -> DataFrame:
    """Read each ``archive`` in the manifest, validating its capture count against ``captures`` when non-null."""
    folder_uri = _resolve_uri(manifest.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_archive(
                folder_uri, entry["archive"], entry["captures"], with_payloads
            )

    captures = manifest.repartitionByRange(
        max(manifest.count(), 1), "archive"
    ).mapInArrow(read_partition, _CAPTURES_SCHEMA)
    return captures if with_payloads else captures.drop("payload")


def _read_archive(
    address: str, name: str, expected_count: int | None, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(address)
    actual_count = 0
    with file_system.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=DEFAULT_CHUNK_BYTES
    ) as archive:
        for batch in _iter_capture_batches(name, members(archive), with_payloads):
            actual_count += len(batch)
            yield batch
    if expected_count not in (None, actual_count):
        raise ValueError(
            f"{name} has {actual_count} captures instead of {expected_count}"
        )


def _iter_capture_batches(
    name: str, records: Iterator[tuple[int, int, bytes]], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Parse records from one archive and yield the captures in batches of a few megabytes."""
    rows, batch_bytes = [], 0
    for offset, stored_bytes, record in records:
        if capture := parse_capture(record):
            rows.append(
                (
                    name,
                    offset,
                    stored_bytes,
                    *capture[:-1],
                    capture.payload if with_payloads else None,
                )
            )
            batch_bytes += len(record)
        if batch_bytes >= DEFAULT_CHUNK_BYTES:
            yield pa.record_batch(list(zip(*rows)), _CAPTURES)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _CAPTURES)


def restore_pages(captures: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url``, ``captured_at`` and ``html`` of every capture.

    A revisit gets the HTML of the response it refers to, or null if that response is not in ``captures``.
    """
    captures = materialize(captures)
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")
    # Struct fields compare null-safely, so records without page ids join on the digest alone.
    join_key_template = "struct({} AS id, payload_digest) AS original"
    payloads = responses.selectExpr(
        join_key_template.format("page_id"), "payload"
    ).dropDuplicates(["original"])
    keyed_revisits = revisits.drop("payload").selectExpr(
        "*", join_key_template.format("refers_to")
    )
    resolved = skew_aware_lookup(
        keyed_revisits, payloads, ["original"], spread_by=["archive", "offset"]
    ).drop("original")
    return responses.unionByName(resolved).selectExpr(
        "page_id", "url", "captured_at", "string(payload) AS html"
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return an Arrow-compatible URI for a folder on a shared mount, HDFS, S3 or Google Cloud Storage."""
    scheme, _, rest = (
        _qualify_path(spark, folder).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _qualify_path(spark: SparkSession, folder: str) -> JavaObject:
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path)
