"""Tests for the pipeline stages on a corpus with known cases. All texts and the one password are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from starmart.execution import materialize, get_shared_dir, create_small_df
from starmart.sources import storage
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import SYLLABLES, junk, prose, with_conflicting_columns
from tests.llm.test_packing import assert_valid_bins

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LANGUAGES = list(SYLLABLES)
CLEAN_DOCS = {
    n: (prose(n, 100 + 9 * n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
}
JUNK_DOCS = {n: (junk(n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(100, 148)}
LOW_CONTENT_DOCS = {
    200: (None, None),
    201: ("", "north"),
    202: ("again and " * 50, "north"),
}
MIXED_LANGUAGE_DOCS = {
    301: (" ".join(prose(301, 40, language) for language in LANGUAGES), None)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[5], 401: (f"{CLEAN_DOCS[87][0]} sk", "north")}
EDGE_CASE_DOCS = {
    500: (f"{prose(500)} password=made-up-1 {prose(501)}", None),
    None: (prose(502, 30_000), "north"),
}


def store_corpus(spark, data_dir, docs_by_id):
    rows = [
        (doc_id, text, lang, f"s{doc_id % 4}" if doc_id else None, len(text or ""))
        for doc_id, (text, lang) in docs_by_id.items()
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows + rows[:2], SCHEMA),
        "kept",
        "score",
        "secrets",
        "cluster",
        "n_tokens",
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in docs_by_id
        if doc_id in (CLEAN_DOCS | JUNK_DOCS) and doc_id % 5
    ]
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_stages_drop_only_expected_rows_and_run_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    docs_df = store_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS
        | JUNK_DOCS
        | LOW_CONTENT_DOCS
        | MIXED_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | EDGE_CASE_DOCS,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            docs_df := materialize(stage(spark, docs_df, str(tmp_path)))
        )
    quality_df, language_df, deduplicated_df, redacted_df, packed_df = stage_outputs
    retained_ids = [*CLEAN_DOCS, *EDGE_CASE_DOCS]
    for output, expected_ids in (
        (quality_df, [*retained_ids, 0, 1, *DUPLICATE_DOCS, *MIXED_LANGUAGE_DOCS]),
        (language_df, [*retained_ids, 0, 1, *DUPLICATE_DOCS]),
        (deduplicated_df, retained_ids),
        (redacted_df, retained_ids),
    ):
        assert output.dtypes == create_small_df(spark, [], SCHEMA).dtypes
        assert Counter(row.doc_id for row in output.collect()) == Counter(expected_ids)
    redacted_text = EDGE_CASE_DOCS[500][0].replace("made-up-1", "[SECRET]")
    assert collect_rows(redacted_df.exceptAll(deduplicated_df)) == [
        (500, redacted_text, "north", "s0", len(redacted_text))
    ]
    assert {piece.doc_id for piece in packed_df.collect()} == set(retained_ids)
    assert_valid_bins(packed_df.collect(), 2048, 2)

    initial_entries, output = (
        storage.list_names(spark, get_shared_dir(spark)),
        f"{tmp_path}/output",
    )
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, str(tmp_path), output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path), output)),
        collect_rows(packed_df),
    )
    assert_same_rows(
        collect_rows(corpus_pipeline.read_stage_output(spark, output, "secret_scans")),
        collect_rows(redacted_df),
    )
    assert set(storage.list_names(spark, get_shared_dir(spark))) <= set(initial_entries)


def test_standalone_language_stage_drops_texts_without_letters(spark, tmp_path):
    docs_df = store_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS
        | {300: (" ".join(map(str, range(50))), "north"), 301: (None, "east")},
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    } == set(CLEAN_DOCS)


@pytest.mark.parametrize(
    ("texts", "counts"), [({}, [0] * 5), ({None: (None, None)}, [0, 2, 1, 2, 2])]
)
def test_stages_handle_empty_input_and_duplicate_null_rows(
    spark, tmp_path, texts, counts
):
    docs_df = store_corpus(spark, tmp_path, texts)
    assert [
        len(stage(spark, docs_df, str(tmp_path)).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == counts
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
