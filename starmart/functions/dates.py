"""Column expressions for parsing order dates and deriving date keys, labels and month indexes.

All expressions are independent of the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    quarter,
    regexp_replace,
    trunc,
    when,
    year,
)

from starmart.functions.text import strip_text

# Sentinel for order dates that cannot be parsed.
UNKNOWN_DATE = datetime.date(1900, 1, 1)
UNKNOWN_DATE_KEY = 19000101

# Matches years 1678 to 2261. Dates outside this range are treated as sentinels, such as 9999-12-31.
YEAR_PATTERN = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
ISO_PATTERN = rf"^{YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"

_MONTH_FIRST_PATTERN = rf"^(0?[1-9]|1[0-2])/(\d\d?)/{YEAR_PATTERN}\z"
_DAY_FIRST_PATTERN = rf"^(\d\d?)/(\d\d?)/{YEAR_PATTERN}\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse a string column as ``yyyy-MM-dd`` with an optional time, ``M/d/yyyy`` or ``d/M/yyyy``; null otherwise.

    Each value is matched by regex and cast once, which is far cheaper than trying several parsers in turn.
    The common ISO format is checked first, as a fast path that skips trimming.
    """
    raw = col(text) if isinstance(text, str) else text
    trimmed = strip_text(raw)
    iso = (
        when(raw.rlike(ISO_PATTERN), raw)
        .when(
            trimmed.rlike(_MONTH_FIRST_PATTERN),
            regexp_replace(trimmed, _MONTH_FIRST_PATTERN, "$3-$1-$2"),
        )
        .when(
            trimmed.rlike(_DAY_FIRST_PATTERN),
            regexp_replace(trimmed, _DAY_FIRST_PATTERN, "$3-$2-$1"),
        )
        .when(trimmed.rlike(ISO_PATTERN), trimmed)
    )
    return iso.try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a string column with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text).cast("date")


def date_key(date: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer, or ``UNKNOWN_DATE_KEY`` if it is null."""
    return coalesce(
        year(date) * 10000 + month(date) * 100 + dayofmonth(date), lit(UNKNOWN_DATE_KEY)
    )


def month_name(date: Column | str) -> Column:
    """Return the full English name of the date's month."""
    return date_format(trunc(date, "month"), "MMMM")


def year_month(date: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return date_format(trunc(date, "month"), "yyyy-MM")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the year, month, month name and quarter of a date, keyed by column name."""
    return {
        "year": year(date),
        "month": month(date),
        "month_name": month_name(date),
        "quarter": quarter(date),
    }


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so that month gaps and ranges reduce to integer arithmetic."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))
