"""Tests for the forward-backward algorithm and for word- and document-level language identification."""

from itertools import product

import numpy as np
import pytest

from starmart.execution import create_small_df
from starmart.llm.chains import LinearChainPosterior
from starmart.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    in_order,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 80, language), language)
        for seed in range(40)
        for language in SYLLABLES
    ]
    edge_case_rows = [(None, "north"), ("123", "digits"), (prose(1), None)]
    return fit_language_model(
        create_small_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
    )


def test_posterior_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, True, True, False])
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    total_weight = 0.0
    for labels in product(range(3), repeat=6):
        label_pairs = [
            (labels[position - 1], labels[position])
            for position in np.flatnonzero(~start_mask)
        ]
        weight = np.exp(
            emissions[labels, range(6)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        total_weight += weight
        marginals[labels, range(6)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    posterior = LinearChainPosterior(emissions, transitions, start_mask)
    assert posterior.log_partition() == pytest.approx(np.log(total_weight))
    assert posterior.marginals == pytest.approx(marginals / total_weight)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / total_weight
    )


@pytest.mark.parametrize("noise", [0.0, 0.05, 3.0])
def test_blockwise_marginals_match_sequential_for_slow_mixing_chain(noise):
    emissions = np.random.default_rng(2).normal(0, noise, (2, 1500))
    transitions = 9 * np.eye(2)
    emissions[0, 0] = 5
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for position in range(1, 1500):
        forward[:, position] += np.logaddexp.reduce(
            forward[:, position - 1, None] + transitions, axis=0
        )
        backward[:, -position - 1] = np.logaddexp.reduce(
            transitions + (backward + emissions)[:, -position], axis=1
        )
    expected = np.exp(forward + backward - np.logaddexp.reduce(forward[:, -1]))
    assert LinearChainPosterior(
        emissions, transitions, np.arange(1500) == 0
    ).marginals == pytest.approx(expected, abs=1e-8)


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = [
        (prose(seed, 8, language).title(), language)
        for seed in range(1000, 1100)
        for language in SYLLABLES
    ]
    result_df = identify_languages(create_small_df(spark, rows, LABELLED_SCHEMA), model)
    assert model.languages == sorted(SYLLABLES)
    assert result_df.filter(
        "lang_pred = lang AND score BETWEEN 0.8 AND 1"
    ).count() == len(rows)


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    text = f"1. {prose(1, 29, 'north')} skfj malo {prose(2, 9, 'south')} ? {prose(3, 10, 'east')}"
    row = identify_languages(documents(spark, [text]), model).first()
    assert [tuple(segment) for segment in row.segments] == [
        ("north", 1, 30),
        ("south", 31, 40),
        ("east", 42, 51),
    ]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(0.6, abs=0.02))


@pytest.mark.parametrize("refrain", ["sktr fjud", "anel elan", "漢 字"])
def test_repeated_phrase_does_not_dominate_prediction(spark, model, refrain):
    text = " ".join([prose(1, 60, "south"), *[refrain] * 300, prose(2, 60, "south")])
    row = identify_languages(documents(spark, [text]), model).first()
    assert row.lang_pred == "south" and row.score > 0.8


def test_learned_transitions_disambiguate_word_shared_by_two_languages(spark, model):
    rows = in_order(
        identify_languages(
            documents(spark, ["sktr fjud anel vitr", "malo piña anel ceru"]), model
        )
    )
    assert [[segment.lang for segment in row.segments] for row in rows] == [
        ["north"],
        ["south"],
    ]
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        "12 ?! 😀",
        "漢",
        prose(1, 400_000, "south"),
        "sktr" * 200_000,
        prose(2),
        prose(2),
    ]
    rows = in_order(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score", "lang"), model
        )
    )
    assert [(row.lang_pred, row.score, row.segments) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert rows[3].lang_pred in SYLLABLES and rows[3].score == 0
    assert [row.lang_pred for row in rows[4:6]] == ["south", "north"]
    assert (
        rows[6][1:] == rows[7][1:]
        and identify_languages(documents(spark, []), model).isEmpty()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("word", "only")], ("only", 1))]
)
def test_handles_models_trained_on_zero_or_one_language(spark, rows, expected):
    result_df = identify_languages(
        documents(spark, ["row word"]),
        fit_language_model(create_small_df(spark, rows, LABELLED_SCHEMA)),
    )
    assert result_df.first()[2:4] == expected
