"""An order-grain view of the star schema, used as input to the sales reports.

Client, employee, date and delivery status are all order-level attributes, so no report needs individual lines.
With one row per order, distinct order counts become plain sums. Reports aggregate by dimension key before
looking up names, which avoids join skew: even a client with a third of all orders is reduced to a few rows
before the join.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    when,
)

from starmart.execution import checkpoint, materialize, run_concurrently
from starmart.functions.dates import UNKNOWN_DATE
from starmart.functions.measures import is_delivered
from starmart.operators.aggregates import sum_columns
from starmart.operators.joins import lookup, never_broadcast, build_approx_key_filter
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import (
    conform,
    consolidate,
    consolidated_orders,
    scope_key,
    with_line_amount,
)
from starmart.warehouse.dimensions import select_client_records, select_employee_records
from starmart.warehouse.entities import CUSTOMERS, EMPLOYEES, ORDER_LINES
from starmart.warehouse.fact import line_aggregates
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.star import UNKNOWN_EMPLOYEE, Star
from starmart.warehouse.territories import TerritoryMap

ALL_YEARS = "All Years"
UNKNOWN_CLIENT = "Unknown Client"

# An order year, ALL_YEARS, or None for every year plus the ALL_YEARS total.
Period = int | str | None

_ORDER_ATTRIBUTES = ("client", "employee", "full_date", "delivery_status")
_DAY_AND_STATUS = ("full_date", "year", "delivery_status")
_UNKNOWN_DATE_VALUES = {"full_date": UNKNOWN_DATE, "year": UNKNOWN_DATE.year}
_MEASURES = ("orders", "delivered", "fact_rows", "revenue")


class Sales(ABC):
    """Base class for querying orders that have fact rows, along with their clients and employees."""

    def orders(self, period: Period = None) -> DataFrame:
        """Return one row per order in the period.

        Columns include the keys ``client`` and ``employee``, ``full_date`` and ``year`` (null if undated),
        ``delivery_status``, and the counters ``orders`` and ``delivered``.
        """
        return self._rows(period, with_amounts=False, by=None)

    def order_amounts(self, period: Period = None) -> DataFrame:
        """Return :meth:`orders` with each order's ``revenue`` and ``fact_rows`` count."""
        return self._rows(period, with_amounts=True, by=None)

    def counts_by(self, period: Period, *attributes: str) -> DataFrame:
        """Pre-aggregate :meth:`orders` by ``attributes``. A group may span several rows, so callers must re-aggregate."""
        return self._rows(period, with_amounts=False, by=attributes)

    def amounts_by(self, period: Period, *attributes: str) -> DataFrame:
        """Pre-aggregate :meth:`order_amounts` in the same way as :meth:`counts_by`."""
        return self._rows(period, with_amounts=True, by=attributes)

    def clients(self) -> DataFrame:
        """Return the dimension attributes of each ``client``."""
        attributes = (
            "bk_customer_id",
            "company_name",
            "city",
            "country",
            col("region").alias("client_region"),
        )
        return self._clients().select("client", *attributes)

    def with_clients(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join client attributes to ``df`` on the ``client`` key."""
        return lookup(df, self.clients(), ["client"], how)

    def with_employees(
        self, df: DataFrame, how: str = "left", with_region: bool = False
    ) -> DataFrame:
        """Join employee id, name and optionally ``sales_region`` to ``df`` on the ``employee`` key."""
        attributes = [
            "bk_employee_id",
            "employee_name",
            *(["sales_region"] if with_region else []),
        ]
        employees = self._employees(with_region).select("employee", *attributes)
        return lookup(df, employees, ["employee"], how).fillna(
            {"employee_name": UNKNOWN_EMPLOYEE}
        )

    @abstractmethod
    def _rows(
        self, period: Period, with_amounts: bool, by: Sequence[str] | None
    ) -> DataFrame:
        """Return the period's orders with counters and optional line totals, pre-aggregated if ``by`` is given."""

    @abstractmethod
    def _clients(self) -> DataFrame:
        """Return the client dimension, keyed by ``client``."""

    @abstractmethod
    def _employees(self, with_region: bool) -> DataFrame:
        """Return the employee dimension, keyed by ``employee``. ``sales_region`` is required only if ``with_region``."""


class WarehouseSales(Sales):
    """Sales read from a star schema. With ``shared``, order-grain facts are materialized once for reuse by reports."""

    def __init__(self, star: Star, shared: bool = False):
        self._star = star
        orders = star.orders().withColumnsRenamed(
            {"sk_client": "client", "sk_employee": "employee"}
        )
        orders = lookup(
            orders,
            star.dates.select("sk_date", col("full_date").cast("date")),
            ["sk_date"],
        )
        self._order_rows = materialize(orders) if shared else orders
        self._shared = shared
        self._daily = None
        self._daily_lock = Lock()

    def _rows(
        self, period: Period, with_amounts: bool, by: Sequence[str] | None
    ) -> DataFrame:
        if self._shared and by and set(by) <= set(_DAY_AND_STATUS):
            return _filter_by_period(self._daily_totals(), period)
        orders = self._order_rows
        if period not in (None, ALL_YEARS):
            # Unlike a filter on year, a date key range can be pushed down to the scan of a stored fact table.
            orders = orders.filter(
                col("sk_date").between(int(period) * 10000, int(period) * 10000 + 1231)
            )
        orders = _filter_by_period(_with_counters(orders), period)
        return orders if by is None else sum_measures(orders, *by)

    def _daily_totals(self) -> DataFrame:
        """Compute daily totals on first use and cache them for all time-based reports. The date range bounds their size."""
        with self._daily_lock:
            if self._daily is None:
                self._daily = checkpoint(
                    sum_measures(self.order_amounts(), *_DAY_AND_STATUS)
                )
        return self._daily

    def _clients(self) -> DataFrame:
        return self._star.clients.withColumnRenamed("sk_client", "client")

    def _employees(self, with_region: bool) -> DataFrame:
        return self._star.employees.withColumnRenamed("sk_employee", "employee")


class RawSales(Sales):
    """Sales read directly from a raw zone, joined on business keys to avoid generating surrogate keys.

    Each request scans the raw orders once. See :meth:`Star.plan` for ``by_source``.
    """

    def __init__(self, raw: RawZone, by_source: bool = False):
        self._raw, self._by_source = raw, by_source
        self._order_key = scope_key(by_source, "orderid")

    def _rows(
        self, period: Period, with_amounts: bool, by: Sequence[str] | None
    ) -> DataFrame:
        if period not in (None, ALL_YEARS):
            return self._rows_of_year(int(period), with_amounts, by)
        headers, lines = run_concurrently(
            self._raw.spark, self._headers, lambda: self._lines(with_amounts)
        )
        if by is not None and not set(by) & set(_UNKNOWN_DATE_VALUES):
            return sum_measures(
                _with_counters(headers.join(never_broadcast(lines), self._order_key)),
                *by,
            )
        joined = headers.join(
            never_broadcast(lines.withColumn("sold", lit(True))),
            self._order_key,
            "left",
        )
        orders = _with_counters(joined, *self._order_key, "sold")
        order_grain_cols = (*_ORDER_ATTRIBUTES, "year", *self._order_key)
        return _totals_with_unknown_date(orders, by or order_grain_cols).drop(
            *self._order_key
        )

    def _rows_of_year(
        self, year: int, with_amounts: bool, by: Sequence[str] | None
    ) -> DataFrame:
        """Return one year's orders, filtering the headers first to avoid shuffling lines from other years."""
        headers = materialize(self._headers())
        if (
            year == UNKNOWN_DATE.year
            and headers.filter(col("full_date") == UNKNOWN_DATE).count()
        ):
            headers = headers.withColumn(
                "full_date", coalesce("full_date", lit(UNKNOWN_DATE))
            )
        headers = headers.filter(F.year("full_date") == year)
        orders = _with_counters(
            headers.join(
                never_broadcast(self._lines(with_amounts, headers)), self._order_key
            )
        )
        return orders if by is None else sum_measures(orders, *by)

    def _headers(self) -> DataFrame:
        return consolidated_orders(self._raw, self._by_source).select(
            *self._order_key,
            self._key("customerid").alias("client"),
            self._key("employeeid").alias("employee"),
            col("order_ts").cast("date").alias("full_date"),
            "delivery_status",
        )

    def _lines(self, with_amounts: bool, orders: DataFrame | None = None) -> DataFrame:
        """Return one row per order that has lines. Lines only need deduplicating when amounts are requested."""
        if with_amounts:
            lines = with_line_amount(
                OrderLines(self._raw, self._by_source, orders).rows
            )
            return lines.groupBy(*self._order_key).agg(*line_aggregates())
        lines = conform(self._raw, ORDER_LINES).select(*self._order_key)
        return (
            lines
            if orders is None
            else build_approx_key_filter(orders, "orderid")(lines)
        ).distinct()

    def _key(self, business_key: str) -> Column:
        return (
            concat("source", lit(":"), business_key)
            if self._by_source
            else col(business_key)
        )

    def _clients(self) -> DataFrame:
        clients = select_client_records(
            consolidate(self._raw, CUSTOMERS, self._by_source)
        )
        return clients.withColumn("client", self._key("bk_customer_id"))

    def _employees(self, with_region: bool) -> DataFrame:
        employees = select_employee_records(
            consolidate(self._raw, EMPLOYEES, self._by_source)
        )
        employees = employees.withColumn("employee", self._key("bk_employee_id"))
        return (
            TerritoryMap(self._raw, self._by_source).with_lists(employees)
            if with_region
            else employees
        )


def _with_counters(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    derived_cols = {
        "year": F.year("full_date"),
        "orders": lit(1),
        "delivered": is_delivered().cast("int"),
    }
    amount_cols = (name for name in ("fact_rows", "revenue") if name in orders.columns)
    return orders.withColumns(derived_cols).select(
        *_ORDER_ATTRIBUTES, *derived_cols, *amount_cols, *passthrough_cols
    )


def _filter_by_period(df: DataFrame, period: Period) -> DataFrame:
    return df if period in (None, ALL_YEARS) else df.filter(col("year") == int(period))


def _totals_with_unknown_date(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the ``sold`` orders, filling null dates with ``UNKNOWN_DATE`` if any order was placed on that date.

    In the warehouse, such an order adds a date dimension row for the key that unparseable dates use, so undated
    orders resolve to it too. To avoid a second scan, orders placed on that date are also aggregated into one
    sentinel row (``witness``), which is replicated to every salt bucket (``share``) of the totals.
    """
    num_buckets = 4 * int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sentinel_flags = array(
        when(col("sold"), False), when(col("full_date") == UNKNOWN_DATE, True)
    )
    flagged = orders.withColumn("witness", explode(sentinel_flags)).dropna(
        subset="witness"
    )
    is_sentinel = col("witness")
    totals = sum_measures(
        flagged, *(when(~is_sentinel, col(name)).alias(name) for name in by), "witness"
    )
    salts = when(is_sentinel, expr(f"sequence(0, {num_buckets - 1})")).otherwise(
        array(pmod(F.hash(*by), num_buckets))
    )
    salted = totals.withColumn("share", explode(salts))
    has_sentinel = F.max(is_sentinel).over(Window.partitionBy("share"))
    filled_dates = {
        name: coalesce(name, when(has_sentinel, _UNKNOWN_DATE_VALUES[name]))
        for name in by
        if name in _UNKNOWN_DATE_VALUES
    }
    return (
        salted.withColumns(filled_dates).filter(~is_sentinel).drop("witness", "share")
    )


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null date."""
    return orders.filter("full_date IS NOT NULL")


def sum_measures(df: DataFrame, *by: Column | str) -> DataFrame:
    """Sum the measures present in ``df`` per group. They are additive, so the result can be re-aggregated by fewer keys."""
    return df.groupBy(*by).agg(
        *sum_columns(*(name for name in _MEASURES if name in df.columns))
    )


def sum_measures_by_period(df: DataFrame, period: Period, *by: str) -> DataFrame:
    """Apply :func:`sum_measures` with a string ``period`` column as an extra grouping key.

    If ``period`` is None, each row counts toward both its own year and ``ALL_YEARS``.
    """
    if period is not None:
        return sum_measures(df.withColumn("period", lit(str(period))), "period", *by)
    labelled = df.withColumn(
        "period", explode(array(lit(ALL_YEARS), col("year").cast("string")))
    )
    return sum_measures(labelled.filter("period IS NOT NULL"), "period", *by)
