"""Column expressions for sales amounts, delivery status and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, try_divide, when

from starmart.functions.dates import parse_date
from starmart.functions.text import has_text

DELIVERED = "Delivered"
NOT_DELIVERED = "Not Delivered"

AMOUNT_TYPE = "decimal(37,10)"
TOTAL_TYPE = "decimal(38,10)"


def net_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """Return the exact line amount after discount, or null if any input is null."""
    return (price * quantity * (1 - discount)).cast(AMOUNT_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Sum decimal amounts, returning 0 if there are none. The result does not depend on row order."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def delivery_label(delivered: Column) -> Column:
    """``Delivered`` where the condition holds and ``Not Delivered`` where it is false or null."""
    return when(delivered, DELIVERED).otherwise(NOT_DELIVERED)


def delivery_status(shipped_date: Column | str) -> Column:
    """Label an order as delivered if its shipped date is non-blank, even if the date cannot be parsed."""
    return delivery_label(has_text(shipped_date))


def is_delivered() -> Column:
    """Return whether the row's ``delivery_status`` is ``Delivered``."""
    return col("delivery_status") == DELIVERED


def days_to_ship() -> Column:
    """Return the calendar days from order to shipment, or null if a date is unparseable or the result is negative."""
    elapsed_days = datediff(parse_date("shippeddate"), col("order_ts").cast("date"))
    return when(elapsed_days >= 0, elapsed_days)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part.cast("double"), total.cast("double")) * 100
