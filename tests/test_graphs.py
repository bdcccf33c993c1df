"""Tests for connected components and frequent pairs against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import pytest

from starmart.execution import get_shared_dir, create_small_df
from starmart.operators import components
from starmart.operators.components import connected_components, group_by_shared_links
from starmart.operators.pairs import _count_pairs, frequent_pairs
from starmart.sources import storage
from tests.comparison import assert_same_rows, collect_rows


def collect_components(df):
    groups = defaultdict(set)
    for node, component in df.collect():
        groups[component].add(node)
    assert all(component in nodes for component, nodes in groups.items())
    return sorted(map(sorted, groups.values()))


def test_group_by_shared_links_matches_brute_force(spark):
    rng = random.Random(3)
    memberships = [(rng.randrange(400), rng.randrange(300)) for _ in range(350)] + [
        (n, -1) for n in range(300, 450)
    ]
    groups = []
    for link in {link for _, link in memberships}:
        members = {member for member, member_link in memberships if member_link == link}
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    actual = group_by_shared_links(
        create_small_df(spark, memberships, "member int, link int"), "member", "link"
    )
    assert collect_components(actual) == sorted(
        sorted(group) for group in groups if len(group) > 1
    )


def test_long_chain_forms_single_component(spark):
    edges = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_components(connected_components(edges)) == [list(range(2001))]


def test_grouping_with_skewed_link_converges_in_one_iteration(spark, monkeypatch):
    iteration_spy = Mock(wraps=components._lowest_within_two_steps)
    monkeypatch.setattr(components, "_lowest_within_two_steps", iteration_spy)
    memberships = spark.range(120_000).selectExpr(
        "id AS member", "if(id % 3 = 0, -1, id) AS link"
    )
    sizes = (
        group_by_shared_links(memberships, "member", "link")
        .groupBy("component")
        .count()
    )
    assert [size for _, size in sizes.collect()] == [
        40_000
    ] and iteration_spy.call_count == 1


@pytest.mark.parametrize("minimum", [1, 3, 5])
def test_frequent_pairs_match_brute_force(spark, minimum):
    rng = random.Random(minimum)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 4, 9, 30])))
        for _ in range(30)
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, support[a], support[b], count)
        for (a, b), count in pair_counts.items()
        if count >= minimum
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_pairs(
        create_small_df(spark, rows, "basket int, item int"), minimum, block_size=4
    )
    assert_same_rows(collect_rows(actual), expected)


def test_oversized_baskets_are_counted_without_pair_expansion(spark):
    """Every item is frequent, so expanding the two oversized baskets would generate ten billion pairs."""
    items = spark.range(100_000)
    large_baskets = items.selectExpr("explode(array(-1L, -2L)) AS basket", "id AS item")
    small_baskets = items.selectExpr("if(id < 3, 0, id) AS basket", "id AS item")
    pairs = frequent_pairs(large_baskets.union(small_baskets), 3).select(
        "item_a", "item_b", "shared"
    )
    assert_same_rows(collect_rows(pairs), [(0, 1, 3), (0, 2, 3), (1, 2, 3)])


def test_candidate_pairs_of_rare_items_require_two_shared_baskets(spark, monkeypatch):
    """Expanding these baskets would generate 1.5 million candidate pairs."""
    rng = random.Random(3)
    baskets_by_item = {
        item: tuple(sorted(rng.sample(range(60), 3))) for item in range(10_000)
    }
    rows = [
        (basket, item)
        for item, baskets in baskets_by_item.items()
        for basket in baskets
    ]
    count_pairs_spy = Mock(wraps=_count_pairs)
    monkeypatch.setattr("starmart.operators.pairs._count_pairs", count_pairs_spy)
    actual = frequent_pairs(
        create_small_df(spark, rows, "basket int, item int"), 3
    ).collect()
    assert len(actual) == sum(
        n * (n - 1) // 2 for n in Counter(baskets_by_item.values()).values()
    )
    assert all(
        baskets_by_item[pair.item_a] == baskets_by_item[pair.item_b]
        and pair.shared == 3
        for pair in actual
    )
    assert _count_pairs(*count_pairs_spy.call_args.args).count() < 50_000


@pytest.mark.parametrize("minimum", [2, 3, 4])
def test_pair_counts_are_exact_for_rare_and_common_items(spark, minimum):
    rng = random.Random(minimum)
    baskets = [
        [item for item in range(50) if rng.random() < density / (1 + item / 6)]
        for density in [0.15, 0.9] * 25
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_pairs(
        create_small_df(spark, rows, "basket int, item int"), minimum, block_size=3
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= minimum
    ]
    assert_same_rows(
        collect_rows(actual.select("item_a", "item_b", "shared")), expected
    )


def test_connected_components_cleans_up_intermediate_tables(spark):
    tables_before = storage.list_names(spark, get_shared_dir(spark))
    actual = components.connected_components(
        spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        len(set(storage.list_names(spark, get_shared_dir(spark))) - set(tables_before))
        == 1
    )
    assert collect_rows(actual.groupBy("component").count().select("count")) == [(201,)]
