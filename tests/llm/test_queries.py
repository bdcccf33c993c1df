"""Tests for each corpus query on the full sample tables, checked against brute-force results or held-out labels."""

import base64
import hashlib
import html
import os
import re
import time
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql.functions import coalesce, col, when

from starmart.llm import bpe, queries
from starmart.llm.__main__ import main
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import in_order
from tests.llm.test_packing import assert_valid_bins
from tests.test_lost_executors import EXECUTOR_LOSSES, remove_shuffle_output


def column(data_dir, table_name, column_name):
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(medium_zone):
    return column(medium_zone, "documents", "text")


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.personal_data, brute_force.PERSONAL_DATA_RULES),
        (queries.secrets, brute_force.SECRET_RULES),
    ],
)
def test_span_counts_and_digests_match_brute_force(
    spark, medium_zone, texts, query, rules
):
    rows = query(spark, medium_zone).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (doc_id, *brute_force.summarize_spans(text, rules))
            for doc_id, text in texts.items()
        ],
    )
    for row in rows:
        base_spans = {
            ":".join(map(str, span))
            for span in brute_force.find_rule_spans(texts[row.doc_id], rules)
        }
        assert base_spans <= set(row.spans.split(","))


def test_quality_metrics_and_classifier_accuracy(spark, medium_zone, texts):
    rows = queries.quality_verdicts(spark, medium_zone).collect()
    labels = column(medium_zone, "labels", "quality")
    assert_same_rows(
        [row[:7] for row in rows],
        [
            (doc_id, *brute_force.compute_quality_metrics(text))
            for doc_id, text in texts.items()
        ],
    )
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.95
    )


def test_predicts_language_of_held_out_docs_without_label_leakage(
    spark, medium_zone, tmp_path
):
    rows = in_order(queries.languages(spark, medium_zone))
    labels = column(medium_zone, "documents", "lang")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    corrupted_label = when(
        col("doc_id").isin([row.doc_id for row in rows if row.held_out]), "xx"
    )
    docs_df = spark.read.parquet(f"{medium_zone}/documents.parquet").withColumn(
        "lang", coalesce(corrupted_label, "lang")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(collect_rows(queries.languages(spark, str(tmp_path))), rows)


def test_token_digests_and_packed_lengths_match_reference_tokenizer(
    spark, medium_zone, texts
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )
    token_ids = {
        doc_id: np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )
        for doc_id, text in texts.items()
    }
    digests = [
        (
            doc_id,
            len(token_ids[doc_id]),
            *(
                hashlib.sha256(x).hexdigest()
                for x in (token_ids[doc_id], texts[doc_id].encode())
            ),
        )
        for doc_id in texts
    ]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, medium_zone)), digests
    )
    packed_df = queries.packed_sequences(spark, medium_zone)
    assert dict(collect_rows(packed_df.groupBy("doc_id").sum("piece_tokens"))) == {
        doc_id: len(tokens) + 1 for doc_id, tokens in token_ids.items()
    }
    assert (
        assert_valid_bins(packed_df.collect(), 2048, 2)
        < 1.02 * sum(map(len, token_ids.values())) / 2048
    )


def test_near_duplicate_texts_match_brute_force_after_shuffle_output_loss(
    cluster_like, medium_zone, texts
):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(queries.near_duplicate_texts, cluster_like, medium_zone)
        for _ in range(EXECUTOR_LOSSES):
            time.sleep(0.5)
            remove_shuffle_output(cluster_like)
    fingerprints = list(map(brute_force.fingerprint, texts.values()))
    groups = brute_force.label_connected_components(
        list(texts), brute_force.hamming_adjacency_matrix(fingerprints)
    )
    assert_same_rows(
        collect_rows(future.result()),
        zip(texts, (f"{bits:016x}" for bits in fingerprints), groups),
    )


def test_near_duplicate_embeddings_match_brute_force(spark, medium_zone):
    vectors, labels = (
        column(medium_zone, "embeddings", name) for name in ("embedding", "label")
    )
    adjacency = brute_force.cosine_adjacency_matrix(
        list(vectors.values()), list(labels.values())
    )
    expected = zip(
        vectors,
        adjacency.sum(axis=1),
        brute_force.label_connected_components(list(vectors), adjacency),
    )
    assert_same_rows(
        collect_rows(
            queries.near_duplicate_embeddings(spark, medium_zone).drop("kept")
        ),
        expected,
    )


def test_page_texts_match_article_elements(spark, medium_zone):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in column(medium_zone, "pages", "html").items()
    ]
    assert_same_rows(
        collect_rows(
            queries.page_texts(spark, medium_zone).select("page_id", "text", "n_chars")
        ),
        expected,
    )


def test_pages_round_trip_through_archive(spark, medium_zone):
    expected, first_id_by_html = [], {}
    for page_id, page in sorted(column(medium_zone, "pages", "html").items()):
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        original_id = first_id_by_html.setdefault(page, page_id)
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(page.encode()), digest, *record))
    assert_same_rows(
        [row[:5] for row in queries.archived_captures(spark, medium_zone).collect()],
        expected,
    )


def test_cli_writes_query_result(spark, medium_zone, texts, tmp_path):
    main(["secrets", medium_zone, f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(texts)
