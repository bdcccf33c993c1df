"""Tests for the heuristic quality rules and the quality classifier."""

import random

import numpy as np
import pytest

from starmart.execution import create_small_df
from starmart.llm.fitting import Calibration, sigmoid
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.sampling import collect_texts
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    junk,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [*map(prose, range(200)), *map(junk, range(80)), None])
    labels = [
        *((n, int(n < 200)) for n in range(281)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))


def test_quality_metrics_match_brute_force(spark, model):
    rng = random.Random(1)
    parts = ["a", "b", "é#", " ", " ", "\n", "\t", "\xa0", "<&>", "a b a b a ", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)),
        prose(1, 500_000),
    ]
    for row in in_order(score_quality(documents(spark, texts), model)):
        assert row[2:8] == compute_quality_metrics(row.text)
        assert not (row.base_failed and row.kept)


def test_repetition_ratio_of_exactly_20_percent_passes(spark, model):
    texts = [
        " ".join(["a b c d e", *map(str, range(n_filler_words)), "a b c d e"])
        for n_filler_words in (40, 39)
    ]
    assert [
        row.base_failed
        for row in in_order(score_quality(documents(spark, texts), model))
    ] == [False, True]


def test_classifier_keeps_prose_and_rejects_unseen_junk_that_passes_rules(spark, model):
    prose_df = score_quality(
        documents(spark, (prose(seed, 15 + seed % 300) for seed in range(1000, 1200))),
        model,
    )
    junk_df = score_quality(
        documents(spark, map(junk, range(1000, 1200))), model
    ).filter("NOT base_failed")
    assert prose_df.filter("kept AND grade = 'high'").count() == 200
    assert junk_df.count() > 150 and junk_df.filter("kept OR grade <> 'low'").isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_falls_back_to_rules_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, [junk(1), "too short"])
    scored_rows = in_order(
        score_quality(
            docs_df,
            fit_quality_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA)),
        )
    )
    assert [(row.kept, row.quality_probability) for row in scored_rows] == [
        (True, 0.5),
        (False, 0.5),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", " "], ["one"]])
def test_handles_empty_or_short_input_and_conflicting_columns(spark, model, texts):
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, texts), "KEPT", "n_words", "quality"),
        model,
    )
    assert [(row.kept, row.quality) for row in scored_df.collect()] == [
        (False, "mine")
    ] * len(texts)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    calibration = Calibration.fit(
        margins, rng.random(len(margins)) < sigmoid(margins / 3 + 1)
    )
    assert calibration == pytest.approx((1 / 3, 1), rel=0.08)


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    texts_df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, 'copy', lpad(id, 50, 'x')) AS text", "id < 30 AS rare"
    )
    samples = [
        collect_texts(texts_df.repartition(n), 40, 10**6, balanced_by="rare")
        for n in (1, 7)
    ]
    assert (
        samples[0] == samples[1]
        and len(samples[0]) == 40
        and sum(samples[0]["rare"].to_pylist()) == 20
    )
    assert (
        450 < sum(map(len, collect_texts(texts_df, 40, 500)["text"].to_pylist())) <= 500
    )


def test_class_with_only_duplicates_is_sampled_once(spark):
    texts_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'copy', string(id)) AS text", "id % 2 AS label"
    )
    assert (
        collect_texts(texts_df, 20, 10**6, balanced_by="label")["text"]
        .to_pylist()
        .count("copy")
        == 1
    )
