"""Exact frequent item pair counts, without enumerating every pair in large baskets.

Four optimizations limit the work without missing any frequent pair:

* Items below the minimum support cannot be part of a frequent pair and are pruned.
* A frequent pair can be generated from the smallest basket containing it. Each item therefore skips its
  ``min_support - 1`` largest baskets (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A single huge basket
  thus generates no candidates; it is only probed for the candidates generated by other baskets.
* A frequent pair that shares no small basket shares two large ones. Items with few large baskets are therefore
  paired within the intersections of two such baskets, which hold far fewer items. A *widespread* item would have too
  many basket pairs, so it is paired with other items directly in the large baskets.
* Large pairing groups are split into blocks that are distributed across tasks.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from starmart.execution import materialize
from starmart.operators.joins import (
    repartition_by_key,
    lookup,
    bloom_filter_by_keys,
    never_broadcast,
)
from starmart.operators.ranking import top_k
from starmart.operators.skew import skew_aware_lookup, shuffle_partitions_for

BLOCK_SIZE = 64
# An item is widespread if its large basket count exceeds the minimum support by at least this much.
WIDESPREAD_ITEM_THRESHOLD = 6
# Target replicated rows per task. Each task sorts both sides of the self-join and counts their pairs in memory.
VISITORS_PER_TASK = 400_000
# A pair can only occur often enough to skew a task if both items are in at least this many baskets.
POPULAR_FROM = 100_000


def frequent_pairs(
    basket_items_df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items_df`` must hold distinct, non-null (``basket``, ``item``) rows and is read several times. The result
    has the pair's basket count in ``shared``, and each item's own basket count in ``baskets_a`` and ``baskets_b``.
    """
    if min_support < 1:
        raise ValueError("a pair must share at least one basket")
    sized_df = _with_large_basket_size(basket_items_df, ["basket"], block_size)
    items_df = materialize(_frequent_items(sized_df, min_support))
    occurrences_df = materialize(
        skew_aware_lookup(
            sized_df,
            items_df,
            ["item"],
            ["basket"],
            "inner",
            counted_in=basket_items_df,
        )
    )

    pair_counts_df = _count_pairs(
        _assign_pairing_groups(occurrences_df, min_support, block_size), block_size
    )
    candidates_df = materialized_df = materialize(
        pair_counts_df.filter(col("shared") + col("uncounted") >= min_support)
    )
    for side, other_side in ("ab", "ba"):
        item_stats_df = items_df.toDF(*(f"{name}_{side}" for name in items_df.columns))
        candidates_df = skew_aware_lookup(
            candidates_df,
            item_stats_df,
            [f"item_{side}"],
            [f"item_{other_side}"],
            counted_in=materialized_df,
        )
    num_partitions = shuffle_partitions_for(
        basket_items_df.sparkSession, materialized_df.count()
    )
    return _add_skipped_basket_counts(
        candidates_df, sized_df.filter("size IS NOT NULL"), num_partitions
    ).filter(col("shared") >= min_support)


def _with_large_basket_size(
    df: DataFrame, group_cols: list[str], block_size: int
) -> DataFrame:
    large_groups_df = (
        df.groupBy(*group_cols)
        .agg(count("*").alias("size"))
        .filter(col("size") > block_size)
    )
    return skew_aware_lookup(
        df, materialize(large_groups_df), group_cols, spread_by=["item"]
    )


def _frequent_items(sized_df: DataFrame, min_support: int) -> DataFrame:
    """Return frequent items with their support (``baskets``), ``large`` baskets and skipped baskets (``sat_out``).

    The list of large baskets is sorted by descending size, and is complete unless the item is ``widespread``.
    """
    frequent_df = (
        sized_df.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    # With a minimum support of one, a frequent pair need not share two baskets.
    widespread_cutoff = (
        min_support + WIDESPREAD_ITEM_THRESHOLD if min_support > 1 else 1
    )
    largest_baskets_df = top_k(
        sized_df.filter("size IS NOT NULL"),
        widespread_cutoff,
        ["item"],
        [desc("size"), "basket"],
        "rank",
    )
    basket_lists_df = largest_baskets_df.groupBy("item").agg(
        expr("sort_array(collect_list(struct(rank, basket))).basket AS large")
    )
    items_df = frequent_df.join(basket_lists_df, "item", "left").withColumn(
        "large", coalesce("large", array())
    )
    return items_df.withColumns(
        {
            "sat_out": F.slice("large", 1, min_support - 1),
            "widespread": size("large") == widespread_cutoff,
        }
    )


def _assign_pairing_groups(
    occurrences_df: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Assign items to pairing groups: a single ``basket``, or its intersection with a different ``second`` basket.

    Only rows flagged with ``visits`` generate candidate pairs.
    """
    item_exprs = (
        "item",
        "baskets",
        "widespread",
        "size(large) AS n_large",
        "size(sat_out) AS n_sat_out",
    )
    single_baskets_df = occurrences_df.filter(
        "NOT array_contains(sat_out, basket)"
    ).selectExpr(
        "basket",
        "basket AS second",
        *item_exprs,
        "size IS NULL OR widespread AS visits",
        "size",
    )
    # The two smallest baskets of a frequent pair are not among either item's ``min_support - 2`` largest.
    larger_baskets_sql = f"filter(large, (other, place) -> place >= {min_support - 2} AND place < array_position(large, basket) - 1)"
    basket_pairs_df = occurrences_df.filter(
        "size IS NOT NULL AND NOT widespread"
    ).selectExpr(
        "basket",
        f"explode({larger_baskets_sql}) AS second",
        *item_exprs,
        "true AS visits",
    )
    return single_baskets_df.unionByName(
        _with_large_basket_size(basket_pairs_df, ["basket", "second"], block_size)
    )


def _count_pairs(groups_df: DataFrame, block_size: int) -> DataFrame:
    """Return candidate pairs with a partial basket count (``shared``) and an upper bound on the rest (``uncounted``).

    Each group is self-joined in blocks of roughly ``block_size`` items, with rows flagged ``visits`` replicated to
    every block. Pairs are aggregated with the same partition count as the join, except that pairs of popular items
    are pre-aggregated before the shuffle.
    """
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    replicated_df = groups_df.filter("visits").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    blocked_df = groups_df.withColumn("block", pmod(xxhash64("item"), num_blocks))
    join_keys = ["basket", "second", "block"]
    num_partitions = math.ceil(replicated_df.count() / VISITORS_PER_TASK)
    if num_partitions > 1:
        num_partitions = max(
            num_partitions, groups_df.sparkSession.sparkContext.defaultParallelism
        )
        replicated_df = replicated_df.repartition(num_partitions, *join_keys)
        blocked_df = blocked_df.repartition(num_partitions, *join_keys)
    joined_df = replicated_df.alias("v").join(
        never_broadcast(blocked_df.alias("r")), join_keys
    )
    max_uncounted = expr(
        "if(v.widespread AND r.widespread, v.n_sat_out + r.n_sat_out, least(v.n_large, r.n_large))"
    )

    def aggregate_pairs(df: DataFrame, agg_partitions: int | None = None) -> DataFrame:
        pairs_df = df.filter("v.item < r.item OR NOT r.visits").select(
            least("v.item", "r.item").alias("item_a"),
            greatest("v.item", "r.item").alias("item_b"),
            expr("basket = second AS counts"),
            max_uncounted.alias("uncounted"),
        )
        grouped = repartition_by_key(
            pairs_df, agg_partitions, "item_a", "item_b"
        ).groupBy("item_a", "item_b")
        return grouped.agg(
            count_if("counts").alias("shared"), F.max("uncounted").alias("uncounted")
        )

    if num_partitions <= 1:
        return aggregate_pairs(joined_df)
    both_popular = (col("v.baskets") >= POPULAR_FROM) & (
        col("r.baskets") >= POPULAR_FROM
    )
    return aggregate_pairs(joined_df.filter(~both_popular), num_partitions).unionByName(
        aggregate_pairs(joined_df.filter(both_popular))
    )


def _add_skipped_basket_counts(
    candidates_df: DataFrame,
    large_basket_items_df: DataFrame,
    num_partitions: int | None,
) -> DataFrame:
    """Add to each pair's count the large baskets that contain both items but were skipped during pairing.

    If both basket lists are complete, they are intersected. If either item is widespread, the baskets skipped by
    either item are probed instead. Probe rows omit the lists, and a Bloom filter drops most misses before the shuffle.
    """
    needs_probe = col("widespread_a") | col("widespread_b")
    intersection_size = when(needs_probe, 0).otherwise(
        size(array_intersect("large_a", "large_b"))
    )
    skipped_baskets = when(
        needs_probe & (col("uncounted") > 0), array_union("sat_out_a", "sat_out_b")
    )
    other_item = when(
        array_contains("sat_out_a", col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    pair_cols = ("item_a", "item_b", "baskets_a", "baskets_b")
    probes_df = candidates_df.withColumn("basket", explode(skipped_baskets)).select(
        *pair_cols, "basket", other_item.alias("item")
    )
    keys_df = large_basket_items_df.select("basket", "item")
    matched_df = lookup(
        bloom_filter_by_keys(probes_df, keys_df),
        keys_df,
        ["basket", "item"],
        "left_semi",
    )
    base_counts_df = candidates_df.select(
        *pair_cols, (col("shared") + intersection_size).alias("shared")
    )
    all_counts_df = base_counts_df.unionByName(
        matched_df.select(*pair_cols, lit(1).alias("shared"))
    )
    return (
        repartition_by_key(all_counts_df, num_partitions, "item_a", "item_b")
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
    )
