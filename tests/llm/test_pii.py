"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starmart.execution import create_small_df
from starmart.llm.boosting import fit_boosted_trees
from starmart.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from starmart.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_examples
from tests.llm.brute_force import PERSONAL_DATA_RULES, find_rule_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    with_conflicting_columns,
)
from tests.query_runs import get_physical_plan


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def find_pii_spans(spark, model, texts):
    return [
        row.personal_data
        for row in in_order(find_personal_data(documents(spark, texts), model))
    ]


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in in_order(redact_personal_data(documents(spark, texts), model))
    ]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    parts = [
        *"@.. -+()\n😀é_0",
        "a",
        "b.c",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "007",
        "+49 30",
        "4111111111111111",
        "1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)),
    ]
    texts += [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.1.1",
        "0" * 12,
        "0" * 19,
        "0" * 20,
        "1.2.3.4.5.6.7.8",
    ]
    for text, spans in zip(texts, find_pii_spans(spark, model, texts), strict=True):
        base_spans = sorted(
            (span.kind, span.start, span.end) for span in spans if span.base
        )
        assert base_spans == sorted(find_rule_spans(text, PERSONAL_DATA_RULES)), text


def test_context_disambiguates_pii_from_similar_values(spark, model):
    expected = {
        "Please call 4155550134 today": "Please call [PHONE] today",
        "Your order 4155550134 has left": None,
        "She was born 12/03/1984 in town": "She was born [BIRTHDATE] in town",
        "It was published 12/03/1984 in town": None,
        "Card number 4111 1111 1111 1112.": "Card number [CARD].",
        "Tracking 4111 1111 1111 1112.": None,
        "Ask jo [at] example [dot] org or (415) 555-0134": "Ask [EMAIL] or [PHONE]",
        "From 2001:db8::8a2e:7334 at 12:30:45": "From [IP] at 12:30:45",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        "so +1 (415) 555-0134 4111111111111111 and": "so [PHONE] [CARD] and",
        "Version 3.10.4096.2 of 1999-2024 holds 12345678 bytes": None,
    }
    assert redact_texts(spark, model, expected) == [
        redacted or original for original, redacted in expected.items()
    ]


def test_precision_recall_and_calibration_on_held_out_examples(spark, model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=99), model
    ).collect()
    expected = {
        (n, span.kind, span.start, span.end)
        for n, row in enumerate(rows)
        for span in row.spans
    }
    predicted = {
        (n, span.kind, span.start, span.end): span
        for n, row in enumerate(rows)
        for span in row.personal_data
    }
    model_probabilities = {
        key: span.probability for key, span in predicted.items() if not span.base
    }
    precision = len(expected & set(model_probabilities)) / len(model_probabilities)
    assert len(expected & set(predicted)) / len(expected) > 0.93 and precision > 0.93
    assert np.mean(list(model_probabilities.values())) == pytest.approx(
        precision, abs=0.04
    )


def test_custom_training_labels_change_predictions(spark):
    rows = [
        (f"note {n}: 415555{n:04}", [("phone", 8 + (n > 9), 18 + (n > 9))])
        for n in range(100)
    ]
    custom_model = fit_span_model(create_small_df(spark, rows, LABELLED_SCHEMA))
    untrained_model = fit_span_model(
        create_small_df(spark, [(None, None)], LABELLED_SCHEMA)
    )
    texts = ["note: 4155559999 or a@b.example"]
    assert redact_texts(spark, custom_model, texts) == ["note: [PHONE] or [EMAIL]"]
    assert redact_texts(spark, untrained_model, texts) == [
        "note: 4155559999 or [EMAIL]"
    ]


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark, model):
    texts = [
        "😀 a@b.example﻿ é 10.0.0.1",
        "x 10.0.0.1@host.example y",
        *EDGE_CASE_TEXTS,
    ]
    assert redact_texts(spark, model, texts) == [
        "😀 [EMAIL]﻿ é [IP]",
        "x [EMAIL] y",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    repetitive_texts = [
        "a" * 10**6 + "@",
        "1 " * 300_000,
        "7" * 500_000,
        "+1" + "(" * 500_000,
        "ab:" * 200_000,
    ]
    redacted = redact_texts(
        spark,
        model,
        [*repetitive_texts, "x@" + "b." * 200_000 + "c", "é a@b.example " * 30_000],
    )
    assert redacted == [*repetitive_texts, "[EMAIL]", "é [EMAIL] " * 30_000]


def test_scan_avoids_python_udfs_and_shuffles_and_preserves_other_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, ["a@b.example"]),
        "personal_data",
        "whole",
        "hit",
        "span",
        "i",
        "x",
        "found",
    )
    result_df = find_personal_data(docs_df, model)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD", get_physical_plan(result_df)
    )
    assert (
        result_df.first().personal_data[0].kind == "email"
        and result_df.first().whole == "mine"
    )
    assert (
        redact_personal_data(docs_df, model).drop("text").first()
        == docs_df.drop("text").first()
    )
    assert find_personal_data(docs_df.where("false"), model).isEmpty()


def test_boosted_trees_learn_xor_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = fit_boosted_trees(features, labels, n_trees=10, depth=3, rate=0.5)
    margins = sum(tree.margins(features) for tree in trees)
    features_df = create_small_df(
        spark, [[row] for row in features.tolist()], "x array<int>"
    )
    assert ((margins > 0) == labels).all()
    sql_margins = features_df.select(
        expr(" + ".join(tree.sql("x") for tree in trees))
    ).collect()
    assert [row[0] for row in sql_margins] == pytest.approx(margins)
