"""Finding and redacting personal data with built-in SQL functions alone.

Generators with high recall propose overlapping spans. Boosted trees judge each by its format and its context, and
a threshold per kind on the calibrated probability selects the redactions. The trees are compiled into the query,
so the scan is one projection, without a shuffle and without Python on the executors.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, struct

from starmart.execution import scratch_space
from starmart.llm.boosting import Tree, fit_boosted_trees
from starmart.llm.fitting import Calibration
from starmart.llm.pii_candidates import FEATURES, KINDS, candidates_sql
from starmart.llm.sampling import draw, sample_rows
from starmart.llm.spans import let, redact, text_sql, with_running_max_end
from starmart.llm.tables import append_fields

_TREES, _DEPTH, _LEARNING_RATE = 30, 4, 0.4
_HOLDOUT_FRACTION = 0.3
_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)


class SpanModel(NamedTuple):
    """The trees, the calibration of their sum, and for each kind the probability from which a span is taken."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]


def fit_span_model(
    labelled: DataFrame, max_examples: int = 50_000, cost_of_miss: float = 2.0
) -> SpanModel:
    """Learn from rows with a ``text`` and the ``spans`` (``kind``, ``start``, ``end``) of all personal data in it.

    A proposal is right if a labelled span has its kind, start and end. At most ``max_examples`` texts are
    drawn, and at most as many of their proposals are used. Those of three texts in ten are held out, to calibrate
    the trees and to choose the cheapest thresholds when a miss costs ``cost_of_miss`` needless redactions.
    Without any proposal to learn from, the model adds nothing to the base spans.
    """
    with scratch_space(labelled.sparkSession):
        rows = _label_candidates(
            sample_rows(labelled.select("text", "spans"), max_examples)
        ).take(max_examples)
    features = np.array([row.features for row in rows], int).reshape(-1, len(FEATURES))
    positive = np.array([row.right for row in rows], bool)
    kinds = np.array([row.kind for row in rows], str)
    held_out = np.arange(len(rows)) < _HOLDOUT_FRACTION * len(rows)
    trees = fit_boosted_trees(
        features[~held_out], positive[~held_out], _TREES, _DEPTH, _LEARNING_RATE
    )
    margins = sum(tree.margins(features) for tree in trees)
    calibration = Calibration.fit(margins[held_out], positive[held_out])
    probabilities = calibration.probability(margins)

    def cost(kind: str, threshold: float) -> float:
        wrong = held_out & (kinds == kind) & ((probabilities > threshold) != positive)
        return np.where(positive[wrong], cost_of_miss, 1.0).sum()

    thresholds = {
        kind: _THRESHOLDS[np.argmin([cost(kind, each) for each in _THRESHOLDS])]
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _label_candidates(texts: DataFrame) -> DataFrame:
    """The proposals that need a classifier, with whether they are ``right``, text by text in random order."""
    proposals = texts.select(
        "spans",
        draw("text").alias("draw"),
        inline(expr(candidates_sql(text_sql("text")))),
    )
    right = expr(
        "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end) IS TRUE"
    )
    doubtful = proposals.filter("NOT base").select(
        "kind", "features", right.alias("right"), "draw", "start"
    )
    return doubtful.orderBy("draw", "start", "features")


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add ``personal_data``, the spans of each whole text in order, replacing a column of that name.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``probability``. It is ``base``
    if a strict rule found it: a plain email address, an IPv4 address, a card number with a right check digit or an
    international phone number. Those always stay, even where they overlap. The model's spans stay unless they lie
    inside another span. A null or empty text has none, repeated rows get equal results, and an empty table stays empty.
    """
    found = expr(_selected_spans_sql(model, text_column)).alias("personal_data")
    return append_fields(docs, struct(found), ["personal_data"])


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Replace the spans of :func:`find_personal_data` by labels such as ``[EMAIL]``. No other column changes."""
    return redact(docs, _selected_spans_sql(model, text_column), text_column)


def _selected_spans_sql(model: SpanModel, text_column: str) -> str:
    margin = " + ".join(tree.sql("x") for tree in model.trees)
    calibrated = f"1 / (1 + exp(-({model.calibration.slope!r}D * ({margin}) + {model.calibration.intercept!r}D)))"
    # The fields are in the order of precedence: earlier, then longer, then more certain.
    scored = f"""transform({candidates_sql(text_sql(text_column))}, proposal -> named_struct(
        'start', proposal.start, 'shortness', -proposal.end, 'added', NOT proposal.base,
        'doubt', if(proposal.base, 0D, 1 - {let("x", "proposal.features", calibrated)}),
        'end', proposal.end, 'kind', proposal.kind))"""
    thresholds = ", ".join(
        f"{kind!r}, {threshold}D" for kind, threshold in model.thresholds.items()
    )
    accepted = f"sort_array(filter({scored}, span -> NOT span.added OR 1 - span.doubt > map({thresholds})[span.kind]))"
    uncovered = with_running_max_end(
        "accepted",
        "filter(accepted, (span, i) -> NOT span.added OR span.end > reach[i])",
    )
    return f"""transform({let("accepted", accepted, uncovered)}, span -> named_struct(
        'start', span.start, 'end', span.end, 'kind', span.kind,
        'probability', 1 - span.doubt, 'base', NOT span.added))"""
