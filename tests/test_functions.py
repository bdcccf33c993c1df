"""Tests for text, date and measure column expressions."""

import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from starmart.execution import create_small_df
from starmart.functions.dates import (
    calendar_parts,
    date_key,
    month_index,
    month_start,
    parse_timestamp,
    year_month,
)
from starmart.functions.measures import delivery_status, net_amount, percent
from starmart.functions.text import WHITE_SPACE, full_name, normalize_key
from tests.comparison import collect_rows


def evaluate(spark, expression, texts):
    return dict(
        create_small_df(spark, [[text] for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_whitespace_matches_isspace_except_separator_controls():
    spaces = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_normalize_key_trims_uppercases_and_maps_blanks_to_null(spark):
    expected = {
        " ab1 ": "AB1",
        "\N{NO-BREAK SPACE}é x\t": "É X",
        " \n": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, normalize_key("text"), expected) == expected


def test_full_name_skips_missing_parts(spark):
    names = create_small_df(
        spark,
        [("Ada ", "Rook"), (None, "Rook"), ("Ada", ""), ("", None)],
        "first string, last string",
    )
    assert collect_rows(names.select(full_name("first", "last"))) == [
        ("Ada  Rook",),
        ("Rook",),
        ("Ada",),
        (None,),
    ]


def test_parse_timestamp_tries_month_first_then_day_first(spark):
    valid_cases = {
        "2021-03-09": datetime(2021, 3, 9),
        "\t2021-03-09T14:05:00 ": datetime(2021, 3, 9, 14, 5),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "3/9/2021": datetime(2021, 3, 9),
        "25/03/2021": datetime(2021, 3, 25),
        "29/2/2024\n": datetime(2024, 2, 29),
    }
    # Synthetic values that are intentionally malformed.
    invalid_inputs = [
        "junk",
        "",
        None,
        "2021-02-30",
        "2021-3-9",
        "2021-03-09 24:00:00",
        "2021-03-09Z",
        "13/13/2021",
        "3/9/21",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_timestamp("text"), expected) == expected


def test_parse_timestamp_accepts_only_years_1678_to_2261(spark):
    years = spark.range(10_000).selectExpr(
        "id", "format_string('%04d-06-01', id) AS text"
    )
    accepted = years.filter(parse_timestamp("text").isNotNull())
    assert [row.id for row in accepted.collect()] == list(range(1678, 2262))


def test_date_key_uses_placeholder_for_unparseable_dates(spark):
    expected = {
        "2021-03-09": 20210309,
        "3/9/2021": 20210309,
        "junk": 19000101,
        None: 19000101,
    }
    assert evaluate(spark, date_key(parse_timestamp("text")), expected) == expected


def test_calendar_labels(spark):
    df = create_small_df(spark, [[date(2023, 12, 31)]], "day date")
    labels = df.select(
        *calendar_parts("day").values(),
        year_month("day"),
        month_start(month_index("day") + 1),
    )
    assert collect_rows(labels) == [
        (2023, 12, "December", 4, "2023-12", date(2024, 1, 1))
    ]


def test_delivery_status_treats_non_blank_values_as_delivered(spark):
    expected = dict.fromkeys([None, "", " \t"], "Not Delivered") | dict.fromkeys(
        ["junk", "2021-03-09"], "Delivered"
    )
    assert evaluate(spark, delivery_status("text"), expected) == expected


def test_net_amount_is_exact_and_propagates_nulls(spark):
    rows = [("12.5", "4", "0.1"), ("12.5", "4", None), ("0.0001", "0.01", "0.9999")]
    types = {"p": "decimal(19,4)", "q": "decimal(10,2)", "d": "decimal(5,4)"}
    price, quantity, discount = (col(name).cast(dtype) for name, dtype in types.items())
    amounts = create_small_df(spark, rows, "p string, q string, d string").select(
        net_amount(price, quantity, discount)
    )
    assert collect_rows(amounts) == [(45,), (None,), (Decimal("1e-10"),)]


def test_percent_returns_null_for_zero_denominator(spark):
    assert collect_rows(spark.range(0, 5, 4).select(percent(lit(1), col("id")))) == [
        (None,),
        (25.0,),
    ]
