"""Build training sequences from raw documents: quality filtering, language ID, deduplication, redaction and packing.

Each stage takes the session, the previous stage's output and the corpus directory. Stage output is written as
Parquet to the shared directory and read back, so losing an executor recomputes at most part of one stage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from starmart.execution import scratch_space, new_work_dir
from starmart.llm import bpe, language, packing, quality, secret_scan, simhash
from starmart.llm.tables import read_table
from starmart.sources import storage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.4


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that are null or empty, or fail the heuristic rules or the classifier trained on ``labels``."""
    model = quality.fit_quality_model(docs, read_table(spark, corpus_dir, "labels"))
    return quality.score_quality(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents with no letters or no language covering 40% of their words, and impute null ``lang`` values.

    The model is trained on documents that have a ``lang`` label. If there are none, all documents are kept.
    """
    model = language.fit_language_model(docs)
    if model.languages:
        identified = language.identify_languages(docs, model).filter(
            col("score") >= MIN_LANGUAGE_SHARE
        )
        docs = identified.withColumn("lang", coalesce("lang", "lang_pred"))
    return docs.select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove duplicate rows and SimHash near-duplicates, keeping the document with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Redact secrets as ``[SECRET]`` and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = secret_scan.redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, returning one row per document chunk."""
    return packing.pack_documents(docs, bpe.Tokenizer.load())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, corpus_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output, which is empty for empty input.

    Stage outputs are written to ``output_folder``, or to a new directory by default. Nothing is overwritten: given
    the directory of a previous run, the pipeline skips the completed stages and resumes.
    """
    folder = output_folder or new_work_dir(spark, "corpus")
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        if not storage.list_names(spark, f"{folder}/_finished/{name}"):
            attempt_id = uuid.uuid4().hex
            with scratch_space(spark):
                stage(spark, docs, corpus_dir).write.parquet(
                    f"{folder}/{name}/{attempt_id}"
                )
            storage.write_text(spark, f"{folder}/_finished/{name}/{attempt_id}", "")
        docs = read_stage_output(spark, folder, name)
    return docs


def read_stage_output(spark: SparkSession, output_folder: str, name: str) -> DataFrame:
    """Read a completed stage's output. Packed sequences reference the documents in the ``secret_scans`` output."""
    (attempt_id,) = storage.list_names(spark, f"{output_folder}/_finished/{name}")
    return spark.read.parquet(f"{output_folder}/{name}/{attempt_id}")
