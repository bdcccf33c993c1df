"""Queries that run each corpus operator on its full table and return results compact enough to store and compare."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, size

from starmart.execution import new_work_dir
from starmart.llm import (
    bpe,
    embedding_dedup,
    language,
    main_text,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    warc,
)
from starmart.llm.capture_index import build_capture_index
from starmart.llm.pii_candidates import BASE_KINDS, KINDS
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.tables import read_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the strict rules."""
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    pii_df = pii.find_personal_data(read_table(spark, folder, "documents"), model)
    return pii_df.select(
        "doc_id", *_summarize_spans("personal_data", KINDS, BASE_KINDS)
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), bpe.Tokenizer.load()
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the spans matched by the fixed patterns."""
    secrets_df = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return secrets_df.select(
        "doc_id",
        *_summarize_spans("secrets", secret_scan.KINDS, secret_scan.BASE_KINDS),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality probability and filter decision."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).drop("text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and not used for training."""
    is_holdout = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", is_holdout.alias("held_out"), "text", "lang"
    )
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", size("segments").alias("n_segments")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokens_df = bpe.encode(
        read_table(spark, folder, "documents"),
        bpe.Tokenizer.load(),
        packed=True,
        with_decoded=True,
    )
    return tokens_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group's minimum ID, and whether it is the group representative."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main content as plain text."""
    pages = read_table(spark, folder, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.fit_block_weights(pages)
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return their capture index."""
    archive_dir = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    index_df = build_capture_index(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index_df.select(*record_columns, "url_key", "capture_no", "position")


def _summarize_spans(
    spans: str, kinds: Sequence[str], base_kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of base spans, then all spans as ``kind:start:end`` by start and kind."""

    def serialize_spans(spans_expr: str) -> str:
        rank = f"array_position(array{tuple(kinds)}, s.kind)"
        entry = f"struct(s.start, {rank} AS rank, s.end, concat_ws(':', s.kind, s.start, s.end) AS label)"
        return (
            f"array_join(sort_array(transform({spans_expr}, s -> {entry})).label, ',')"
        )

    counts = (
        f"bigint(size(filter({spans}, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in base_kinds
    )
    digest = (
        f"sha2({serialize_spans(f'filter({spans}, s -> s.base)')}, 256) AS base_sha256"
    )
    return [
        F.expr(expr) for expr in (*counts, digest, f"{serialize_spans(spans)} AS spans")
    ]
