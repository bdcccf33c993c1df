"""Bounded samples for model training. Sampling by content hash is deterministic across partitionings and retries."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from starmart.execution import materialize, release, scratch_space

MAX_CLASSES = 1000

_OVERSAMPLING, _WIDENING = 2, 16


def draw(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def sample_rows(df: DataFrame, max_rows: int, n_rows: int | None = None) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows in pseudorandom order. Pass the input's ``n_rows`` to skip a count."""
    candidates_df = _oversample_candidates(
        df.withColumn("_class", lit(0)), {0: n_rows or df.count()}, max_rows
    )
    return candidates_df.select(*df.columns).orderBy(draw(*df.columns)).limit(max_rows)


def collect_texts(
    df: DataFrame, max_rows: int, max_bytes: int, balanced_by: str | None = None
) -> pa.Table:
    """Collect distinct rows in pseudorandom order, up to ``max_rows`` rows and ``max_bytes`` of ``text``.

    ``balanced_by`` stratifies the sample: each value of that column gets an equal share of both limits, so rare
    classes are represented. Texts are never truncated; those exceeding their class's byte budget are excluded.
    """
    stratified_df = df.withColumn(
        "_class", xxhash64(balanced_by) if balanced_by else lit(0)
    )
    class_counts = dict(
        stratified_df.groupBy("_class").count().take(MAX_CLASSES + 1)
    ) or {0: 0}
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{balanced_by} has more than {MAX_CLASSES} different values")
    rows_per_class = max(1, max_rows // len(class_counts))
    bytes_per_class = max_bytes // len(class_counts)
    sample_key = draw(*df.columns)
    text_bytes = octet_length("text")
    window = (
        Window.partitionBy("_class")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_budget = (F.count("*").over(window) <= rows_per_class) & (
        F.sum(text_bytes).over(window) <= bytes_per_class
    )
    with scratch_space(df.sparkSession):
        candidates_df = _oversample_candidates(
            stratified_df.filter(text_bytes <= bytes_per_class),
            class_counts,
            rows_per_class,
        ).coalesce(1)
        sample_df = (
            candidates_df.withColumn("_fits", within_budget)
            .filter("_fits")
            .select(*df.columns, sample_key.alias("_chance"))
        )
        return (
            sample_df.toArrow()
            .sort_by("_chance")
            .drop_columns("_chance")
            .slice(0, max_rows)
        )


def _oversample_candidates(
    df: DataFrame, class_counts: Mapping[int, int], target_rows: int
) -> DataFrame:
    """Return the distinct rows with the lowest sample keys, about twice ``target_rows`` per ``_class``.

    Only these rows are shuffled, regardless of table size. Duplicates share a sample key, so a class made up mostly
    of duplicates may yield too few rows; it is then resampled with a larger fraction.
    """
    sample_key = draw(*df.drop("_class").columns)
    fractions = {
        key: _OVERSAMPLING * target_rows / max(count, 1)
        for key, count in class_counts.items()
    }
    while True:
        fraction = create_map(
            *(lit(value) for entry in fractions.items() for value in entry)
        )[col("_class")]
        candidates_df = materialize(df.filter(sample_key < fraction).distinct())
        n_sampled = (
            dict(candidates_df.groupBy("_class").count().collect())
            if min(fractions.values()) < 1
            else {}
        )
        if not (
            undersampled := [
                key
                for key in fractions
                if fractions[key] < 1 and 4 * n_sampled.get(key, 0) < target_rows
            ]
        ):
            return candidates_df
        release(candidates_df)
        fractions |= {key: fractions[key] * _WIDENING for key in undersampled}
