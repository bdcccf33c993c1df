"""Tests for aligning columns by name and type."""

from datetime import datetime

import pytest

from starmart.execution import create_small_df
from starmart.operators import columns
from tests.comparison import collect_rows


def test_normalize_names_lowercases_and_removes_only_spaces_and_underscores():
    names = [" Order ID ", "unit_price", "Country/Region", "E-mail", "row_no"]
    assert columns.normalize_names(names, ["row_no"]) == [
        "orderid",
        "unitprice",
        "country/region",
        "e-mail",
        "row_no",
    ]


def test_normalize_names_raises_on_collision():
    with pytest.raises(columns.ColumnClashError, match="order_id"):
        columns.normalize_names(["Order ID", "order_id"])


def test_alias_is_used_only_when_canonical_column_is_missing(spark):
    df = create_small_df(
        spark, [], "id int, customerid int, company string, firm string"
    )
    aliases = {
        "customerid": ["id"],
        "name": ["label", "company", "firm"],
        "city": ["town"],
    }
    assert columns.resolve_aliases(df, aliases).columns == [
        "id",
        "customerid",
        "name",
        "firm",
    ]


def test_float_formatted_ids_cast_without_precision_loss(spark):
    df = create_small_df(
        spark, [["9007199254740993.0"], ["20"], ["2.5"], ["x"]], "id string"
    )
    assert collect_rows(columns.cast_columns(df, {"id": "bigint"})) == [
        (9007199254740993,),
        (20,),
        (None,),
        (None,),
    ]


def test_timestamps_cast_to_supported_order_date_format(spark):
    df = create_small_df(
        spark, [[datetime(2021, 3, 9, 14, 5, 0, 123)]], "moment timestamp_ntz"
    )
    assert collect_rows(columns.cast_columns(df, {"moment": "string"})) == [
        ("2021-03-09 14:05:00",)
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = create_small_df(spark, [[None]], "city string")
    types = dict.fromkeys(["city", "country", "name"], "string")
    filled_df = columns.add_absent_columns(
        df, types, {"city": "Unknown", "country": "Unknown"}
    )
    assert collect_rows(filled_df) == [(None, "Unknown", None)]


def test_union_widens_numeric_types_and_casts_other_conflicts_to_string(spark):
    first_df = create_small_df(spark, [(1, 2)], "`the.key` int, size int")
    second_df = create_small_df(
        spark, [(2.5, "AB", "x")], "size double, `the.key` string, extra string"
    )
    assert collect_rows(columns.union_aligned([first_df, second_df])) == [
        ("1", 2.0, None),
        ("AB", 2.5, "x"),
    ]
