"""Column expressions for cleaning keys, names and descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    upper,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including the tabs and no-break spaces that Spark's ``trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return whether the string contains a non-whitespace character, or null for null input."""
    return ltrim(text, lit(WHITE_SPACE)) != ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return empty_to_null(strip_text(text))


def normalize_key(key: Column | str) -> Column:
    """Normalize a business key for matching: trim it, uppercase it and convert blanks to null."""
    return upper(clean_text(key))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space, skipping null or empty parts. Return null if both are missing."""
    return empty_to_null(
        concat_ws(" ", empty_to_null(first_name), empty_to_null(last_name))
    )


def extract_digits(text: Column | str) -> Column:
    """Keep only the ASCII digits of a string, for comparing phone numbers."""
    return regexp_replace(text, "[^0-9]+", "")
