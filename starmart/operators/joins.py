"""Join utilities that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    try_element_at,
)

from starmart.execution import materialize
from starmart.operators.columns import column, quote_name

MAX_BROADCAST_ID_RANGES = 1_000_000
MAX_BROADCAST_WORDS = 2_000_000


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality. The key columns appear once in the result."""
    return _join(left_df, right_df, join_keys, how, "{ours} <=> {theirs}")


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys``. Null keys never match.

    No broadcast hint is added, so Spark broadcasts ``lookup_df`` only if it estimates it to be small. Otherwise AQE
    splits skewed partitions, but only if the join shares its partitioning with no upstream or downstream operator.
    Joining on the equivalent expression ``greatest(key, key)`` forces the join to use its own shuffles.
    """
    if how in ("inner", "left_semi"):
        df = drop_null_keys(df, join_keys)
    return _join(
        df,
        drop_null_keys(lookup_df, join_keys),
        join_keys,
        how,
        "greatest({ours}, {ours}) = greatest({theirs}, {theirs})",
    )


def repartition_for_lookup(
    df: DataFrame, join_keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition one side of a :func:`lookup` by its join expressions, if ``num_partitions`` is given."""
    return repartition_by_key(
        df,
        num_partitions,
        *(greatest(column(name), column(name)) for name in join_keys),
    )


def repartition_by_key(
    df: DataFrame, num_partitions: int | None, *key_cols: Column | str
) -> DataFrame:
    """Hash-partition by ``key_cols``. If ``num_partitions`` is None, leave any shuffle to downstream operators."""
    return df.repartition(num_partitions, *key_cols) if num_partitions else df


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_counts: Mapping[object, int],
    salt_by: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner join two large tables, salting known hot keys regardless of the session's skew join settings.

    ``salt_counts`` maps hot values of the last join key to their number of salt buckets. Their rows in ``left_df``
    are salted by hashing the ``salt_by`` column, and their rows in ``right_df`` are replicated to every bucket.
    """
    salt_count_map = create_map(
        *(lit(entry) for pair in salt_counts.items() for entry in pair)
    )
    num_salts = coalesce(try_element_at(salt_count_map, col(join_keys[-1])), lit(1))
    salted_df = left_df.withColumn("_part", pmod(F.hash(salt_by), num_salts))
    replicated_df = right_df.withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        repartition_by_key(salted_df, num_partitions, *join_keys, "_part")
        .join(never_broadcast(replicated_df), [*join_keys, "_part"])
        .drop("_part")
    )


def build_approx_key_filter(
    keys_df: DataFrame, key_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter for rows whose integer ``key_col`` is in ``keys_df``, allowing false positives.

    IDs are bucketed into ranges that widen as ``keys_df`` grows, and the ranges are broadcast. If the IDs are so
    sparse that there are more than ``MAX_BROADCAST_ID_RANGES`` ranges, the filter keeps every row.
    """
    id_range = shiftright(
        key_col, (16 * keys_df.count() // MAX_BROADCAST_ID_RANGES).bit_length()
    )
    ranges_df = materialize(keys_df.select(id_range.alias("_id_range")).distinct())
    if ranges_df.count() > MAX_BROADCAST_ID_RANGES:
        return lambda df: df
    return lambda df: df.join(
        broadcast(ranges_df), id_range == col("_id_range"), "left_semi"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Uses a broadcast Bloom filter of bounded size, in which each key sets three bits of one word. More keys raise the
    false positive rate. Rows with equal keys end up in the same output, and matching is null-safe.
    """
    dtypes = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(map(quote_name, keys_df.columns))})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {MAX_BROADCAST_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    # Cast to matching types, since equal keys of different types hash differently.
    cast_keys_df = keys_df.select(
        *(column(name).try_cast(dtypes[name]).alias(name) for name in keys_df.columns)
    )
    bloom_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows matching ``keys_df``, plus all rows of false positive keys. See :func:`split_by_bloom_filter`."""
    return split_by_bloom_filter(df, keys_df)[0]


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition_template: str,
) -> DataFrame:
    right_aliases = {name: f"_their_{name}" for name in join_keys}
    conditions = (
        condition_template.format(ours=quote_name(name), theirs=quote_name(alias))
        for name, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join between two large tables, whose size Spark underestimates from compressed files."""
    return df.hint("merge")


def drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(
        " AND ".join(f"{quote_name(name)} IS NOT NULL" for name in key_cols)
    )
