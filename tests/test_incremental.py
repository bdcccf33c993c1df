"""Tests for upserts into keyed tables, the client dimension and the fact table."""

import random
from pathlib import Path

import pytest

from starmart.execution import create_small_df
from starmart.incremental import facts as facts_module
from starmart.incremental.clients import ClientDimensionTable
from starmart.incremental.facts import IncrementalFactTable
from starmart.incremental.shipments import (
    apply_shipments,
    fact_table,
    get_shipped_order_ids,
)
from starmart.sources import keyed_table
from starmart.sources.errors import READ_ERRORS
from starmart.sources.keyed_table import KeyedTable
from starmart.warehouse.consolidation import conform, consolidate
from starmart.warehouse.dimensions import build_client_dimension
from starmart.warehouse.entities import CUSTOMERS, ORDERS
from starmart.warehouse.star import Star
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import line, make_raw_zone

SCHEMA = "key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_keyed_table_supports_upserts_and_time_travel(spark, table):
    rng, snapshots = random.Random(5), [{}]
    for version in range(6):
        changes = {key: version for key in rng.sample([None, *range(12)], 5)}
        table.commit(create_small_df(spark, changes.items(), SCHEMA), version)
        snapshots.append(snapshots[-1] | changes)
    assert [
        dict(table.read(before_version).collect()) for before_version in range(7)
    ] == snapshots
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete_folders = {Path(folder).name for folder in table.obsolete_folders()}
    assert obsolete_folders and not obsolete_folders & active_folders


@pytest.mark.parametrize("broadcast_limit", [0, 100])
@pytest.mark.parametrize("keys", [[], [None], [None, 3, 3, 5, 99]])
def test_rows_can_be_looked_up_by_key(spark, table, monkeypatch, broadcast_limit, keys):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", broadcast_limit)
    stored = dict.fromkeys([None, *range(9)], 0)
    table.commit(create_small_df(spark, stored.items(), SCHEMA), 0)
    actual = table.read(
        matching=create_small_df(spark, [[key] for key in keys], "key int")
    )
    assert_same_rows(collect_rows(actual), [(key, 0) for key in stored if key in keys])


def test_commit_is_atomic_and_recommit_overwrites_latest_version(spark, table):
    table.commit(create_small_df(spark, [(1, 0)], SCHEMA), 0)
    table.commit(create_small_df(spark, [(2, 0)], SCHEMA), 1)
    with pytest.raises(READ_ERRORS):
        table.commit(
            spark.range(9).selectExpr("int(id) AS key", "int(1 / (id - 8)) AS value"), 1
        )
    assert dict(table.read().collect()) == {1: 0, 2: 0}
    table.commit(create_small_df(spark, [(3, 0)], SCHEMA), 1)
    assert dict(table.read().collect()) == {1: 0, 3: 0}
    with pytest.raises(ValueError, match="successors"):
        table.commit(create_small_df(spark, [], SCHEMA), 0)


def test_client_merge_preserves_surrogate_keys_and_applies_latest_values(
    spark, tmp_path
):
    def make_customer_zone(*rows):
        return make_raw_zone(
            spark, a_customers=[(key, name, None, None) for key, name in rows]
        )

    clients = ClientDimensionTable(spark, str(tmp_path))
    clients.initialize(
        build_client_dimension(
            consolidate(
                make_customer_zone(("a", "A"), (None, "N"), ("b", "B")), CUSTOMERS
            )
        )
    )
    batch = conform(
        make_customer_zone(
            ("z", "Z1"), ("y", "Y"), (" Z", "Z2"), ("A", None), (" ", "N")
        ),
        CUSTOMERS,
    )
    expected = [
        (1, "A", None),
        (2, None, "N"),
        (3, "B", "B"),
        (4, "Z", "Z2"),
        (5, "Y", "Y"),
    ]
    for change_kinds in (
        ["updated", "unchanged", "unchanged", "inserted", "inserted"],
        ["unchanged"] * 5,
    ):
        clients.merge(batch)
        rows = clients.read().orderBy("sk_client").collect()
        assert [row[:3] for row in rows] == expected and [
            row.change_kind for row in rows
        ] == change_kinds


def test_fact_merge_of_second_source_is_idempotent(spark, tmp_path, monkeypatch):
    def make_orders(customer, *order_ids):
        return [(order_id, customer, None, None, None) for order_id in order_ids]

    facts = IncrementalFactTable(spark, str(tmp_path))
    facts.merge(
        make_raw_zone(
            spark,
            b_orders=make_orders("old", 1, 2, 3, 5),
            b_order_details=[line(n) for n in (1, 2, 3, 4)],
        )
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(facts_module, "upsert", lambda *_: 1 / 0)
        facts.merge(
            make_raw_zone(
                spark, a_orders=make_orders("lost", 3, 5), a_order_details=[line(4, 99)]
            )
        )

    second_source = make_raw_zone(
        spark,
        a_orders=make_orders("new", 1, 4),
        a_order_details=[line(2, 20), line(5, 50)],
    )
    expected = [
        (1, "NEW", 10),
        (2, "OLD", 20),
        (3, "OLD", 10),
        (5, "OLD", 50),
        (4, "NEW", 10),
    ]
    for change_kinds in (
        ["updated", "updated", "unchanged", "inserted", "inserted"],
        ["unchanged"] * 5,
    ):
        facts.merge(second_source)
        rows = facts.read().orderBy("fact_id").collect()
        assert [
            (row.bk_order_id, row.customerid, row.total_amount) for row in rows
        ] == expected
        assert [(row.fact_id, row.change_kind) for row in rows] == list(
            enumerate(change_kinds, 1)
        )


def test_late_shipments_respect_source_priority_and_apply_idempotently(spark, tmp_path):
    def make_orders(*rows):
        return [(order_id, None, None, None, shipped) for order_id, shipped in rows]

    raw = make_raw_zone(
        spark,
        a_orders=make_orders(
            (1, None),
            (2, None),
            (3, "sent"),
            (1, "sent"),
            (1, None),
            (2, " "),
            (3, None),
        ),
        b_orders=make_orders((2, "sent")),
        a_order_details=[line(1), line(2), line(3)],
    )
    facts = fact_table(spark, str(tmp_path))
    facts.commit(Star.build(raw).facts, 0)
    for changed in (True, False):
        updated = apply_shipments(
            facts, get_shipped_order_ids(conform(raw, ORDERS))
        ).orderBy("fact_id")
        expected = [
            ("Delivered", changed),
            ("Not Delivered", False),
            ("Delivered", False),
        ]
        assert collect_rows(updated.select("delivery_status", "changed")) == expected
