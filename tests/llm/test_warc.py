"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import desc, unix_micros

from starmart.execution import materialize, create_small_df
from starmart.llm import warc
from starmart.llm.capture_index import build_capture_index, merge_runs, url_key
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
# Pairs of (page row, ID of the original page if this one is a revisit).
PAGES = [
    ((5, "http://a.example/", "<p>é😀</p>"), 2),
    ((2, "http://b.example/é", "<p>é😀</p>"), None),
    ((2, "http://b.example/é", "<p>é😀</p>"), None),
    ((None, "http://c.example/", "<p>é😀</p>"), 2),
    ((7, None, None), None),
    ((8, "", ""), 7),
    ((9, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), None),
    ((10, "http://e.example/", prose(1, 600_000)), None),
]


@pytest.fixture
def archives(spark, tmp_path):
    archive_dir = tmp_path / "my archives"
    warc.write_archives(
        create_small_df(spark, [page for page, _ in PAGES[:-1]], SCHEMA).coalesce(1),
        str(archive_dir),
    )
    return archive_dir


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_pages_round_trip(cluster_like, tmp_path, monkeypatch, max_broadcast):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", max_broadcast)
    pages = create_small_df(cluster_like, [page for page, _ in PAGES], SCHEMA)
    warc.write_archives(
        with_conflicting_columns(pages, "page", "payload", "content", "original"),
        str(tmp_path),
    )
    captures = warc.read_archives(cluster_like, str(tmp_path))
    expected = []
    for (page_id, _, html), original_id in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    metadata_df = captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(collect_rows(metadata_df), expected)
    assert_same_rows(
        collect_rows(warc.restore_pages(captures).drop("captured_at")),
        collect_rows(pages.fillna({"html": ""})),
    )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (n, "http://a.example/x y\r\nWARC-Type: revisit", html)
        for n, html in enumerate(["é", "é", "abc", "abc"])
    ]
    warc.write_archives(
        create_small_df(spark, rows, SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    captures = warc.read_archives(spark, str(tmp_path))
    assert collect_rows(
        captures.filter("record_type = 'revisit'").select("page_id", "refers_to")
    ) == [(3, 2)]
    assert captures.first().url == "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"


def test_index_entries_point_to_standalone_gzip_records(spark, archives):
    headers_by_page = {}
    for entry in build_capture_index(
        warc.read_archives(spark, str(archives))
    ).collect():
        compressed = (archives / entry.archive).read_bytes()[
            entry.offset : entry.offset + entry.stored_bytes
        ]
        header, _, block = gzip.decompress(compressed).partition(b"\r\n\r\n")
        fields = headers_by_page[entry.page_id] = dict(
            re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            entry.record_type,
            "1970-01-01T00:00:00Z",
        )
    assert (
        headers_by_page[5]["WARC-Refers-To"]
        == headers_by_page[2]["WARC-Record-ID"]
        != headers_by_page[5]["WARC-Record-ID"]
    )


def test_fetch_captures_reads_only_selected_records(spark, archives):
    captures = materialize(warc.read_archives(spark, str(archives)))
    selected_df = materialize(build_capture_index(captures).filter("page_id IN (5, 9)"))
    # Deliberately corrupt the archive outside the selected records.
    archive = next(archives.glob("*.warc.gz"))
    archive.write_bytes(bytes(20) + archive.read_bytes()[20:])
    assert_same_rows(
        collect_rows(warc.fetch_captures(selected_df, str(archives))),
        collect_rows(captures.filter("page_id IN (5, 9)")),
    )
    assert warc.fetch_captures(selected_df.filter("false"), str(archives)).isEmpty()


def make_warc_record(
    record_type,
    url,
    day,
    block,
    content_type="application/http;msgtype=response",
    digest="",
):
    """Build a gzipped WARC/1.0 record without using the writer under test."""
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:made-up:{record_type}{day}>\r\nWARC-Target-URI: <{url}>\r\n"
        f"WARC-Date: 2024-05-0{day}T10:00:00Z\r\nWARC-Payload-Digest: {digest}\r\nContent-Type: {content_type}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_indexes_external_crawl_and_restores_revisits(spark, tmp_path):
    crawl_dir = tmp_path / "a crawl é"
    url = "http://a.example/"
    http_ok = b"HTTP/1.1 200 OK\r\n\r\n"
    (crawl_dir / "later").mkdir(parents=True)
    assert warc.read_crawl(spark, str(crawl_dir)).isEmpty()
    (crawl_dir / "notes.txt").write_text("no archive")
    (crawl_dir / "first.warc.gz").write_bytes(
        make_warc_record("request", url, 1, b"GET / HTTP/1.1\r\n\r\n")
        + make_warc_record("response", url, 1, http_ok + b"old")
        + make_warc_record(
            "response", "ftp://b.example/", 1, b"one\r\n\r\ntwo", "text/plain"
        )
    )
    (crawl_dir / "later" / "second.warc.gz").write_bytes(
        make_warc_record("response", url, 3, http_ok + b"new")
        + make_warc_record(
            "revisit",
            url,
            2,
            http_ok,
            digest=f"sha1:{hashlib.sha1(b'old').hexdigest()}",
        )
    )
    index = build_capture_index(
        warc.read_crawl(spark, f"{crawl_dir}/", with_payloads=False)
    )
    history = (
        index.filter(index.url == url)
        .orderBy("position")
        .select("capture_no", "record_type")
    )
    assert collect_rows(history) == [(1, "response"), (2, "revisit"), (3, "response")]
    restored_df = warc.restore_pages(
        warc.fetch_captures(index, str(crawl_dir))
    ).orderBy("url", "captured_at")
    assert [page.html for page in restored_df.collect()] == [
        "one\r\n\r\ntwo",
        "old",
        "old",
        "new",
    ]


def test_ignores_orphan_files_and_never_overwrites_archives(spark, archives):
    (archives / "lost-attempt.warc.gz").write_bytes(
        next(archives.glob("*.warc.gz")).read_bytes()[:500]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(
            create_small_df(spark, [(1, "", "")], SCHEMA), str(archives)
        )
    assert warc.read_archives(spark, str(archives)).count() == len(PAGES) - 1


@pytest.mark.parametrize("damage", ["breaks off", "instead of", "does not match"])
def test_reading_corrupt_archive_raises(spark, archives, damage):
    last_capture = (
        warc.read_archives(spark, str(archives)).orderBy(desc("offset")).first()
    )
    content = (archives / last_capture.archive).read_bytes()
    # Deliberately truncate, drop or alter the last record.
    altered = gzip.compress(
        gzip.decompress(content[last_capture.offset :]).replace(
            b"Length: 3\r", b"Length: 4\r"
        )
    )
    tail = {
        "breaks off": content[last_capture.offset : -9],
        "instead of": b"",
        "does not match": altered,
    }[damage]
    (archives / last_capture.archive).write_bytes(content[: last_capture.offset] + tail)
    with pytest.raises(PythonException, match=damage):
        warc.read_archives(spark, str(archives)).collect()


def test_index_is_sorted_across_runs_and_ranges_with_skewed_urls(spark, tmp_path):
    pages = spark.range(0, 3000, 1, 5).selectExpr(
        "id AS page_id",
        "concat('https://www.', if(id % 3 = 0, 'm', hex(id % 200)), '.example/') AS url",
        "string(id % 700) AS html",
        "timestamp_micros(1636261200000000 + pmod(hash(id), 500) * 20000001L) AS fetched",
    )
    warc.write_archives(
        pages, str(tmp_path), archive_bytes=100_000, time_column="fetched"
    )
    index = build_capture_index(
        warc.read_archives(spark, str(tmp_path)), captures_per_range=200
    )
    sort_keys = ("url_key", unix_micros("captured_at"), "page_id")
    reference_df = pages.select(
        url_key(pages.url).alias("url_key"),
        pages.fetched.alias("captured_at"),
        "page_id",
    )
    expected, capture_counts = [], Counter()
    for position, entry in enumerate(
        sorted(collect_rows(reference_df.select(*sort_keys)))
    ):
        capture_counts[entry[0]] += 1
        expected.append((position, *entry, capture_counts[entry[0]]))
    assert_same_rows(
        collect_rows(index.select("position", *sort_keys, "capture_no")), expected
    )
    assert index.select("archive").distinct().count() > 10


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected = {
        "HTTPS://user@WWW.Shop.Example:443/A/b/?z=1&a=2#top": "example,shop)/a/b?a=2&z=1",
        "shop.example/a/b?a=2&z=1": "example,shop)/a/b?a=2&z=1",
        "http://m.shop.example:8080": "example,shop,m:8080)/",
        "not a\nurl": "not a\nurl)/",
        None: "",
    }
    urls = create_small_df(spark, [[url] for url in expected], "url string")
    assert dict(collect_rows(urls.select("url", url_key(urls.url)))) == expected


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 64, 100])
def test_loser_tree_merges_with_one_comparison_per_level(k):
    comparisons = Counter()

    class ComparisonCountingInt(int):
        def __lt__(self, other):
            comparisons["made"] += 1
            return int(self) < int(other)

    rng = random.Random(k)
    runs = [sorted(rng.choices(range(50), k=rng.randint(0, 30))) for _ in range(k)]
    merged = list(merge_runs([map(ComparisonCountingInt, run) for run in runs]))
    assert merged == sorted(item for run in runs for item in run)
    assert comparisons["made"] <= k + len(merged) * (k - 1).bit_length()


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    warc.write_archives(create_small_df(spark, [], SCHEMA), str(tmp_path))
    assert build_capture_index(warc.read_archives(spark, str(tmp_path))).isEmpty()
    assert not list(tmp_path.glob("*.gz"))
