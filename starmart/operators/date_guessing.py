"""Reading dates whose format nobody declared.

Each value is taken apart into a time of day, a month name and numbers, and the sizes of the numbers decide
which is the year, the month and the day. This reads ``2021.03.09``, ``20210309``, ``9-Mar-21``, ``25/03/2021``
and ``Tuesday, March 9th, 2021 at 2:05 PM`` alike, with built-in expressions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    try_make_timestamp_ntz,
    when,
)

from starmart.functions.dates import ISO_PATTERN, YEAR_PATTERN
from starmart.functions.text import empty_to_null, strip_text
from starmart.operators.columns import bind_once

# Two-digit years below this lie in the 2000s and the others in the 1900s, as in POSIX.
CENTURY_PIVOT = 69

_MONTHS = "january february march april may june july august september october november december".split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
# Common abbreviations of time zones, from west to east.
_ZONE_NAMES = (
    "hst akst akdt pst pdt pt mst mdt mt cst cdt ct est edt et ast adt nst ndt brt z ut utc gmt wet west bst cet cest "
    "met mest eet eest sast msk ist sgt hkt awst jst kst acst aest aedt nzst nzdt"
).split()


def _any_word_pattern(words: list[str]) -> str:
    # The first test spares trying every word at each digit.
    return rf"(?=[a-z])(?<![a-z])(?:{'|'.join(words)})(?![a-z])"


_MONTH_WORD = _any_word_pattern([*_MONTHS, *(month[:3] for month in _MONTHS), "sept"])
_WEEKDAY_WORDS = [
    *_WEEKDAYS,
    *(day[:3] for day in _WEEKDAYS),
    "tues",
    "weds",
    "thur",
    "thurs",
]
_FILLER = (
    _any_word_pattern([*_WEEKDAY_WORDS, "of", "the", "at", "t"])
    + r"|(?<=\d)(?:st|nd|rd|th)\b"
)
_ZONE = rf"(?:\s*{_any_word_pattern(_ZONE_NAMES)})?(?:\s?[+-]\d\d?(?::?\d\d)?)?(?:\s?\([a-z ]+\))?"
_TIME_OF_DAY = rf"(?<!\d)(\d\d?)(?=:\d\d|\s?[ap]\.?m\b)(?::(\d\d)(?::(\d\d(?:\.\d+)?)?)?)?(?:\s?([ap])\.?m\b\.?)?{_ZONE}"
_COMPACT_TIME = r"^(\d{8})[t ]?(\d\d)(\d\d)(\d\d)?(?!\d)"
_COMPACT_DATE = r"^(\d{4})(\d\d)(\d\d)(?!\d)"
_FIELD = r"(?U)[0-9]+|[^0-9\s,./'-]+"

# Where the year, the month and the day stand among a value's fields.
_LAYOUTS = {
    "year-month-day": (0, 1, 2),
    "month-day-year": (2, 0, 1),
    "day-month-year": (2, 1, 0),
    "year-month": (0, 1, 2),
    "month-year": (1, 0, 2),
}


def guess_timestamps(
    frame: DataFrame, text: str, timestamp: str, layout: str, day_first: bool = False
) -> DataFrame:
    """Add the ``timestamp`` that the column ``text`` spells and the ``layout`` it was read in; null if it is no date.

    ``3/9/2021`` is read month first unless ``day_first`` is set. A time zone is ignored, which keeps the local
    time that was written. Plain ISO values are only cast, and so cost next to nothing.
    """
    written = col(text)
    plain = _reading(written.try_cast("timestamp_ntz"), lit("year-month-day"))
    separated = regexp_replace(lower(strip_text(written)), _COMPACT_TIME, "$1 $2:$3:$4")
    guessed = bind_once(
        regexp_replace(separated, _COMPACT_DATE, "$1-$2-$3"),
        lambda spelled: _parse_timestamp(spelled, day_first),
    )
    read = frame.withColumn(
        "_reading",
        when(written.rlike(ISO_PATTERN), plain).when(written.isNotNull(), guessed),
    )
    moment = col("_reading.moment")
    found = {
        layout: when(moment.isNotNull(), col("_reading.layout")),
        timestamp: moment,
    }
    return read.withColumns(found).drop("_reading")


def _reading(moment: Column, layout: Column) -> Column:
    return struct(moment.alias("moment"), layout.alias("layout"))


def _parse_timestamp(spelled: Column, day_first: bool) -> Column:
    def assemble(date: Column) -> Column:
        def at(clock: Column) -> Column:
            return try_make_timestamp_ntz(
                *_parse_date_parts(date), *_parse_time_parts(clock)
            )

        return bind_once(regexp_extract(spelled, _TIME_OF_DAY, 0), at)

    def read(fields: Column) -> Column:
        guessed = _guess_layout(fields, day_first)
        return bind_once(
            guessed,
            lambda layout: _reading(
                bind_once(_reorder_date_fields(fields, layout), assemble), layout
            ),
        )

    date_part = regexp_replace(spelled, f"{_TIME_OF_DAY}|{_FILLER}", " ")
    return bind_once(regexp_extract_all(date_part, lit(_FIELD), 0), read)


def _guess_layout(fields: Column, day_first: bool) -> Column:
    first, second = get(fields, 0), get(fields, 1)
    # A cast that fails costs an exception, so words are never cast.
    first_number, second_number = (
        when(field.rlike("^[0-9]"), field.try_cast("int")) for field in (first, second)
    )
    of_three = (
        when(first_number > 31, "year-month-day")
        .when(first_number.isNull(), "month-day-year")
        .when(second_number.isNull() | (first_number > 12), "day-month-year")
        .when(second_number > 12, "month-day-year")
        .otherwise("day-month-year" if day_first else "month-day-year")
    )
    of_two = when(first.rlike(r"^\d{4}$"), "year-month").when(
        second.rlike(r"^\d{4}$"), "month-year"
    )
    return when(size(fields) == 3, of_three).when(size(fields) == 2, of_two)


def _reorder_date_fields(fields: Column, layout: Column) -> Column:
    """The fields as an array of year, month and day. A value without a day means the first of the month."""
    places = map_from_arrays(
        lit(list(_LAYOUTS)), lit([list(order) for order in _LAYOUTS.values()])
    )
    with_day = concat(fields, lit(["1"]))
    return transform(try_element_at(places, layout), lambda place: get(with_day, place))


def _parse_date_parts(date: Column) -> list[Column]:
    year, month, day = (get(date, place) for place in range(3))
    short_year = (
        (year.try_cast("int") + 100 - CENTURY_PIVOT) % 100 + 1900 + CENTURY_PIVOT
    )
    named_month = array_position(
        lit([name[:3] for name in _MONTHS]), substring(month, 1, 3)
    ).cast("int")
    return [
        when(year.rlike(rf"^{YEAR_PATTERN}$"), year.try_cast("int")).when(
            year.rlike(r"^\d\d$"), short_year
        ),
        when(month.rlike(r"^\d\d?$"), month.try_cast("int")).when(
            month.rlike(rf"^{_MONTH_WORD}$"), named_month
        ),
        when(day.rlike(r"^\d\d?$"), day.try_cast("int")),
    ]


def _parse_time_parts(clock: Column) -> list[Column]:
    *numbers, half = (
        regexp_extract(clock, _TIME_OF_DAY, group) for group in (1, 2, 3, 4)
    )
    hour, minute, second = (
        coalesce(empty_to_null(number), lit("0")) for number in numbers
    )
    hour = hour.cast("int")
    return [
        when((half == "p") & (hour < 12), hour + 12)
        .when((half == "a") & (hour == 12), 0)
        .otherwise(hour),
        minute.cast("int"),
        substring(second, 1, len("ss.ffffff")).cast("decimal(16,6)"),
    ]
