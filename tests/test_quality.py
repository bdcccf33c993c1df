"""Tests for audits of data lost or changed by a build, using small, hand-checkable inputs. All names are fictional."""

import pytest

from starmart.execution import create_small_df
from starmart.quality.comparison import compare_warehouses
from starmart.quality.losses import discarded_values, find_unparseable_values
from starmart.quality.repeats import audit_duplicate_keys, find_employee_id_conflicts
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.star import Star
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import line, make_raw_zone


def order(number, customer="ASH", shipped=None):
    return number, customer, None, "2024-01-05", shipped


def test_compare_warehouses_uses_business_keys_not_surrogate_keys(spark):
    ash = ("ASH", "Ash Foods", None, None)
    elm = ("ELM", "Elm Foods", None, None)
    before = make_raw_zone(
        spark,
        a_customers=[ash, elm],
        a_orders=map(order, [1, 2, 3]),
        a_order_details=map(line, [1, 2, 3]),
    )
    after = make_raw_zone(
        spark,
        a_customers=[elm, ash],
        a_orders=[order(1), order(2, "ELM", "sent"), order(4)],
        a_order_details=[line(4, 7), line(2), line(1)],
    )
    assert_same_rows(
        collect_rows(compare_warehouses(Star.build(before), Star.build(after))),
        [
            ("unchanged", 1, 10, 10),
            ("client", 1, 10, 10),
            ("delivery_status", 1, 10, 10),
            ("removed", 1, 10, 0),
            ("added", 1, 0, 7),
        ],
    )


def test_compare_warehouses_rejects_mismatched_id_scopes(spark):
    raw = make_raw_zone(spark, a_orders=[order(1)], a_order_details=[line(1)])
    with pytest.raises(ValueError, match="by source"):
        compare_warehouses(Star.build(raw), Star.build(raw, by_source=True))


def test_unparseable_values_are_reported_with_original_column_names(spark):
    rows = [("A-7", "1,5", "12"), ("A-7", " ", "0.1"), ("2.0", "3", None)]
    lines_df = create_small_df(
        spark, rows, "`Order ID` string, `Unit Price` string, Discount string"
    )
    invalid_df = find_unparseable_values(
        RawZone.of(spark, {"a_order_details": lines_df})
    ).drop("table_name")
    assert_same_rows(
        collect_rows(invalid_df),
        [("Order ID", "A-7", 2), ("Unit Price", "1,5", 1), ("Discount", "12", 1)],
    )


def test_shipped_date_present_only_in_duplicate_counts_as_null_fill(spark):
    raw = make_raw_zone(
        spark,
        a_orders=[
            order(1),
            order(1),
            order(1, shipped="sent"),
            order(2, shipped="sent"),
            order(2),
        ],
    )
    shipped_df = discarded_values(raw).filter("column_name = 'shippeddate'")
    assert collect_rows(shipped_df) == [("orders", "shippeddate", 3, 2, 1)]


def test_customer_id_case_mismatch_conflicts_in_orders_but_not_customers(spark):
    customers = [(key, "Ash Foods", None, None) for key in ("ASH", " ash")]
    raw = make_raw_zone(
        spark, a_orders=[order(1, "ASH"), order(1, " ash")], a_customers=customers
    )
    duplicates_df = (
        audit_duplicate_keys(raw)
        .filter("repeated_keys = 1")
        .select("entity", "conflicting_keys")
    )
    assert dict(duplicates_df.collect()) == {"orders": 1, "customers": 0}


def test_employee_id_conflicts_flag_blank_names_but_ignore_case_and_padding(spark):
    raw = make_raw_zone(
        spark,
        a_employees=[(1, " ", None), (2, "ada", "Rook "), (3, None, None)],
        b_employees=[(1, "Bo", "Wren"), (2, "Ada", "Rook"), (3, "Cy", "Lark")],
    )
    assert collect_rows(find_employee_id_conflicts(raw, "a", "b")) == [
        (1, " ", "Bo Wren", 0)
    ]
