"""Tests for parsing dates in unknown formats."""

import random
from datetime import datetime, timedelta

from starmart.execution import create_small_df
from starmart.operators.date_guessing import guess_timestamps
from starmart.warehouse.queries import parse_free_form_dates, parse_order_dates
from tests.comparison import assert_same_rows, collect_rows

DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d %H:%M",
    "%Y.%m.%d",
    "%Y%m%d",
    "%Y%m%dT%H%M%S",
    "%Y-%m-%dT%H:%M:%S.%f",
    "%m/%d/%Y %I:%M:%S %p",
    "%m-%d-%y",
    "%d-%b-%y",
    "%d%b%Y",
    "%d %B %Y",
    "%b %d, %Y",
    "%A, %B %d, %Y at %I %p",
    "%a %b %d %H:%M:%S %Y",
    "%a, %d %b %Y %H:%M:%S GMT",
    "%Y-%b-%d",
    "%B %Y",
    "%Y-%m",
)


def collect_guessed_timestamps(spark, texts, **options):
    df = create_small_df(spark, [[text] for text in texts], "text string")
    return {
        row.text: row
        for row in guess_timestamps(df, "text", "moment", "layout", **options).collect()
    }


def test_random_timestamps_round_trip_in_every_format(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.uniform(0, 3e9))
        for _ in range(100)
    ]
    format_by_text = {
        timestamp.strftime(fmt): fmt for timestamp in timestamps for fmt in DATE_FORMATS
    }
    parsed = {
        text: row.moment
        for text, row in collect_guessed_timestamps(spark, format_by_text).items()
    }
    assert parsed == {
        text: datetime.strptime(text, fmt) for text, fmt in format_by_text.items()
    }


def test_parses_informal_dates_and_ignores_utc_offsets(spark):
    expected = {
        "the 9th of Sept. '21": datetime(2021, 9, 9),
        "August 1st 2021 12:05 a.m.": datetime(2021, 8, 1, 0, 5),
        "25.03.2021 12pm": datetime(2021, 3, 25, 12),
        "2021-03-09T14:05:00-05:00": datetime(2021, 3, 9, 14, 5),
        "2021-03-09T14:05:00Z": datetime(2021, 3, 9, 14, 5),
    }
    assert {
        text: row.moment
        for text, row in collect_guessed_timestamps(spark, expected).items()
    } == expected


def test_day_first_affects_only_ambiguous_dates(spark):
    texts = ["3/9/2021", "3/25/2021", "25/3/2021"]
    mdy, dmy = "month-day-year", "day-month-year"
    assert [
        row.layout for row in collect_guessed_timestamps(spark, texts).values()
    ] == [mdy, mdy, dmy]
    assert [
        row.layout
        for row in collect_guessed_timestamps(spark, texts, day_first=True).values()
    ] == [dmy, mdy, dmy]


def test_invalid_dates_return_null_timestamp_and_format(spark):
    # Deliberately invalid synthetic values.
    malformed = [
        None,
        "",
        "unknown",
        "####",
        "see notes",
        "9 marches 2021",
        "1 2 3 4",
        "9" * 30 + "-1-1",
    ]
    out_of_range = [
        "2021-02-30",
        "9999-12-31",
        "31/31/2020",
        "2021-03-09 25:00",
        "2021-03-09 10:61",
        "1/1/21 0:0:99",
    ]
    assert {
        (row.moment, row.layout)
        for row in collect_guessed_timestamps(spark, malformed + out_of_range).values()
    } == {(None, None)}


def test_free_form_parsing_matches_strict_parsing(spark, small_zone):
    strict_df = parse_order_dates(spark, small_zone)
    assert_same_rows(
        collect_rows(
            parse_free_form_dates(spark, small_zone).select(*strict_df.columns)
        ),
        collect_rows(strict_df),
    )


def test_handles_timezone_names_short_weekdays_and_compact_times_without_seconds(spark):
    equivalent_texts = [
        "Tue Mar 09 14:05:00 CET 2021",
        "9 March 2021 14:05 EST",
        "202103091405",
        "20210309T1405",
        "Tue Mar 09 2021 14:05:00 GMT+0100 (Central European Time)",
    ]
    parsed = {
        text: row.moment
        for text, row in collect_guessed_timestamps(
            spark, [*equivalent_texts, "Tues, 9 Mar 2021"]
        ).items()
    }
    assert parsed.pop("Tues, 9 Mar 2021") == datetime(2021, 3, 9)
    assert parsed == dict.fromkeys(equivalent_texts, datetime(2021, 3, 9, 14, 5))
