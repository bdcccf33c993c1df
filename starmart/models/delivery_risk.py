"""Predict the risk of non-delivery from features available when an order is placed."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from starmart.execution import map_concurrently, materialize
from starmart.functions.measures import is_delivered
from starmart.operators.columns import add_absent_columns, resolve_aliases
from starmart.operators.skew import skew_aware_lookup

CATEGORICAL_COLUMNS = (
    "paymenttype",
    "shipcountry",
    "shipcity",
    "employeeid",
    "customerid",
)

_ALIASES = {"shipcountry": ("shipcountryregion", "shipcountry/region")}
_NUM_FOLDS = 5
# Smoothing strength: at this many orders, a category's own rate and the base rate have equal weight.
_PRIOR_ORDERS = 30
_REGULARIZATION = 0.001
# Training sums floats in a nondeterministic order; rounding the weights makes scores reproducible.
_WEIGHT_DIGITS = 6


def predict_undelivered(orders: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on consolidated orders before ``cutoff`` and score those on or after it with a ``risk`` from 0 to 1.

    Each categorical column is target-encoded using its smoothed non-delivery rate, which scales to high-cardinality
    columns such as customer or city. A logistic regression is then fitted on the encoded features.
    """
    examples = materialize(_build_examples(orders, cutoff))
    labeled_count, undelivered_count = examples.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (undelivered_count + 1) / (labeled_count + 2)
    if undelivered_count in (0, labeled_count):
        return examples.filter("label IS NULL").select(
            "order_id", "undelivered", lit(base_rate).alias("risk")
        )

    # Wrap the join keys in structs to make the joins null-safe.
    encoded = keyed = examples.withColumns(
        {col_name: struct(col_name, "fold") for col_name in CATEGORICAL_COLUMNS}
    )
    encodings = map_concurrently(
        orders.sparkSession,
        lambda name: _out_of_fold_log_odds(examples, name, base_rate),
        CATEGORICAL_COLUMNS,
    )
    for col_name, log_odds in zip(CATEGORICAL_COLUMNS, encodings, strict=True):
        encoded = skew_aware_lookup(
            encoded, log_odds, [col_name], ["order_id"], "inner", counted_in=keyed
        )
    features = array(*(f"{col_name}_odds" for col_name in CATEGORICAL_COLUMNS)).alias(
        "features"
    )
    encoded = materialize(encoded.select("order_id", "undelivered", "label", features))

    training = encoded.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector(col("features"))
    )
    model = LogisticRegression(regParam=_REGULARIZATION).fit(training)
    intercept, *weights = (
        round(float(value), _WEIGHT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (get("features", index) * weight for index, weight in enumerate(weights)),
        lit(intercept),
    )
    return encoded.filter("label IS NULL").select(
        "order_id", "undelivered", (1 / (1 + exp(-margin))).alias("risk")
    )


def _build_examples(orders: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Select dated orders with their categorical features. ``label`` and ``fold`` are null for orders to be scored."""
    conformed = add_absent_columns(
        resolve_aliases(orders, _ALIASES), dict.fromkeys(CATEGORICAL_COLUMNS, "string")
    )
    is_training = col("order_ts").cast("date") < cutoff
    return conformed.filter("orderid IS NOT NULL AND order_ts IS NOT NULL").select(
        col("orderid").alias("order_id"),
        (~is_delivered()).alias("undelivered"),
        when(is_training, (~is_delivered()).cast("int")).alias("label"),
        when(is_training, pmod(xxhash64("orderid"), _NUM_FOLDS)).alias("fold"),
        *CATEGORICAL_COLUMNS,
    )


def _out_of_fold_log_odds(
    examples: DataFrame, col_name: str, base_rate: float
) -> DataFrame:
    """Compute smoothed log odds per category and fold, using only the other folds to avoid target leakage."""
    fold_counts = examples.groupBy(col_name, "fold").agg(
        count_if(col("label") == 1).alias("failed"),
        count_if(col("label") == 0).alias("shipped"),
    )
    failed, shipped = (
        F.sum(name).over(Window.partitionBy(col_name)) - col(name)
        for name in ("failed", "shipped")
    )
    odds = (failed + _PRIOR_ORDERS * base_rate) / (
        shipped + _PRIOR_ORDERS * (1 - base_rate)
    )
    return materialize(
        fold_counts.select(
            struct(col_name, "fold").alias(col_name),
            log(odds).alias(f"{col_name}_odds"),
        )
    )
