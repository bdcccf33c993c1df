"""Parse all-string exports into typed rows. Unparseable values become null and their column names are reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    rtrim,
    struct,
    upper,
    when,
)
from pyspark.sql.types import DataType

from starmart.functions.measures import delivery_status
from starmart.functions.text import clean_text, strip_text
from starmart.operators.columns import add_absent_columns, bind_once, normalize_columns
from starmart.operators.date_guessing import guess_timestamps
from starmart.sources.datasets import DELIVERY, ROW_NO
from starmart.warehouse.entities import ORDER_LINES

# Table name for a denormalized single-table source: one row per order line, with the order's fields repeated.
FLAT_EXPORT = "export"
# Strings that databases, spreadsheets and programming languages use to represent a missing value.
NULL_MARKERS = (
    *("NULL", "null", "None", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
TYPED_COLUMNS = (
    *(
        "orderid",
        "customerid",
        "company_name",
        "employeeid",
        "employee_name",
        "order_ts",
        "delivery_status",
    ),
    *("productid", "unit_price", "quantity", "discount", "unreadable"),
)

_NUMERIC_COLUMN_TYPES = {**ORDER_LINES.types, "employeeid": "bigint"}
_FIELDS = (
    *_NUMERIC_COLUMN_TYPES,
    "customerid",
    "companyname",
    "employeename",
    "orderdate",
    "shippeddate",
)
# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_MAX_DECIMAL_PRECISION = 38


def parse_text_rows(df: DataFrame) -> DataFrame:
    """Parse numbered rows into their position columns, ``TYPED_COLUMNS`` and a ``written`` struct of raw values.

    Null markers, blank strings and missing columns are treated as null. Order date formats are inferred.
    ``unreadable`` lists the numeric and date columns that failed to parse.
    """
    normalized_df = add_absent_columns(
        normalize_columns(df, keep=[ROW_NO, DELIVERY]), dict.fromkeys(_FIELDS, "string")
    )
    position_columns = [
        name for name in (DELIVERY, ROW_NO) if name in normalized_df.columns
    ]
    string_df = normalized_df.select(
        *position_columns, *(col(name).cast("string") for name in _FIELDS)
    )
    parsed_df = guess_timestamps(
        string_df.withColumn("_date", _clean_column("orderdate")),
        "_date",
        "read_orderdate",
        "layout",
    )
    parsed_df = parsed_df.withColumns(
        {
            f"read_{name}": _parse_raw_number(col(name), dtype)
            for name, dtype in _NUMERIC_COLUMN_TYPES.items()
        }
    )
    validated_columns = sorted([*_NUMERIC_COLUMN_TYPES, "orderdate"])
    parse_failures = (
        when(isnull(f"read_{name}") & _clean_column(name).isNotNull(), name)
        for name in validated_columns
    )
    typed_exprs = {
        **{name: col(f"read_{name}") for name in _NUMERIC_COLUMN_TYPES},
        "customerid": upper(_clean_column("customerid")),
        "company_name": _clean_column("companyname"),
        "employee_name": _clean_column("employeename"),
        "order_ts": col("read_orderdate"),
        "delivery_status": delivery_status(_replace_null_markers(col("shippeddate"))),
        "unit_price": col("read_unitprice"),
        "unreadable": nullif(concat_ws(",", *parse_failures), lit("")),
    }
    raw_values = struct(*_FIELDS).alias("written")
    return parsed_df.select(
        *position_columns,
        *(typed_exprs[name].alias(name) for name in TYPED_COLUMNS),
        raw_values,
    )


def _replace_null_markers(raw_value: Column) -> Column:
    return when(~raw_value.isin(*NULL_MARKERS), raw_value)


def _clean_column(name: str) -> Column:
    return clean_text(_replace_null_markers(col(name)))


def _parse_raw_number(raw_value: Column, dtype: str) -> Column:
    """Cast plain numbers directly; strip and parse the rest. Null markers are never numeric, so they need no check."""
    fallback = bind_once(
        strip_text(raw_value), lambda text: parse_exact_number(text, dtype)
    )
    return when(_is_plain_number(raw_value, dtype), raw_value.try_cast(dtype)).when(
        raw_value.isNotNull(), fallback
    )


def parse_exact_number(text: Column, dtype: str) -> Column:
    """Parse text as the given integer or decimal type, returning null if it is not numeric or would need rounding."""
    fallback = bind_once(
        text, lambda value: _parse_general_number(value, dtype, _scale(dtype))
    )
    return when(_is_plain_number(text, dtype), text.try_cast(dtype)).when(
        text.rlike(_NUMBER_PATTERN), fallback
    )


def _scale(dtype: str) -> int:
    return getattr(DataType.fromDDL(dtype), "scale", 0)


def _is_plain_number(text: Column, dtype: str) -> Column:
    scale = _scale(dtype)
    return text.rlike(
        rf"^[+-]?[0-9]{{1,18}}(?:\.[0-9]{{1,{scale}}})?\z"
        if scale
        else r"^[+-]?[0-9]{1,18}\z"
    )


def _parse_general_number(text: Column, dtype: str, scale: int) -> Column:
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    # Normalize to digits * 10^power, with leading and trailing zeros stripped from the digits.
    without_trailing_zeros = rtrim(concat(integer_part, fractional_part), lit("0"))
    digits = ltrim(without_trailing_zeros, lit("0"))
    parsed_exponent = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    power = parsed_exponent + length(integer_part) - length(without_trailing_zeros)
    is_representable = (power >= -scale) & (
        length(digits) + power <= _MAX_DECIMAL_PRECISION - scale
    )
    normalized = when(digits == "", "0").when(
        is_representable, concat(sign, digits, lit("e"), power)
    )
    return normalized.try_cast(f"decimal({_MAX_DECIMAL_PRECISION},{scale})").try_cast(
        dtype
    )
