"""Order delivery reports: overall, by employee, by client, by region, by shipper and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    median,
    unix_date,
    when,
)

from starmart.execution import checkpoint, create_small_df
from starmart.functions.dates import (
    calendar_parts,
    month_index,
    month_start,
    parse_date,
    year_month,
)
from starmart.functions.measures import (
    NOT_DELIVERED,
    days_to_ship,
    sum_amounts,
    is_delivered,
    percent,
)
from starmart.operators.aggregates import subtotals, sum_columns
from starmart.operators.grids import densify, expand, fill_gaps, full_range
from starmart.reports.sales import (
    UNKNOWN_CLIENT,
    Period,
    Sales,
    sum_measures_by_period,
    sum_measures,
)
from starmart.warehouse.consolidation import with_order_timestamp_and_status

_EMPTY_MONTH = {"delivery_status": NOT_DELIVERED, "orders": 0}


def kpi_summary(sales: Sales, period: Period = None) -> DataFrame:
    """Return revenue and the count and percentage of delivered and undelivered orders for each period with facts."""
    orders = col("orders")
    delivered = col("delivered")
    return sum_measures_by_period(sales.amounts_by(period, "year"), period).select(
        "period",
        "revenue",
        orders.alias("total_orders"),
        delivered,
        (orders - delivered).alias("not_delivered"),
        percent(delivered, orders).alias("delivered_pct"),
        percent(orders - delivered, orders).alias("not_delivered_pct"),
    )


def employee_delivery(sales: Sales, period: Period = None) -> DataFrame:
    """Count orders by employee name and delivery status, fewest first. Employees with the same name are combined."""
    per_employee = sales.counts_by(period, "employee", "year", "delivery_status")
    return _orders_per_name(sales.with_employees(per_employee), "employee_name", period)


def client_delivery(
    sales: Sales, period: Period = None, include_unknown: bool = False
) -> DataFrame:
    """Count orders by company name and delivery status, fewest first.

    Unknown clients and clients with a null name are excluded unless ``include_unknown`` is set.
    """
    per_client = sales.with_clients(
        sales.counts_by(period, "client", "year", "delivery_status")
    )
    if include_unknown:
        per_client = per_client.fillna({"company_name": UNKNOWN_CLIENT})
    return _orders_per_name(
        per_client.filter("company_name IS NOT NULL"), "company_name", period
    )


def _orders_per_name(df: DataFrame, name_col: str, period: Period) -> DataFrame:
    counts = sum_measures_by_period(df, period, name_col, "delivery_status")
    return counts.select("period", name_col, "delivery_status", "orders").orderBy(
        "period", "orders", name_col
    )


def region_delivery_hierarchy(sales: Sales, period: Period = None) -> DataFrame:
    """Roll up orders of known employees by sales region (level 1), employee name (2) and delivery status (3)."""
    hierarchy = ("sales_region", "employee_name", "delivery_status")
    per_employee = sales.counts_by(period, "employee", "year", "delivery_status")
    counts = sum_measures_by_period(
        sales.with_employees(per_employee, "inner", with_region=True),
        period,
        *hierarchy
    )
    return subtotals(counts, hierarchy, sum_columns("orders"), within=["period"])


def shipper_delivery(orders: DataFrame) -> DataFrame:
    """Return order count, delivery rate, days to ship and fees per source and shipper.

    ``orders`` must be consolidated as ``SHIPMENTS``. The median is exact; the number of distinct values is bounded by
    the date range.
    """
    shipments = (
        with_order_timestamp_and_status(orders)
        .filter("shipperid IS NOT NULL")
        .withColumn("days", days_to_ship())
    )
    delivered_count = count_if(is_delivered())
    return shipments.groupBy("source", "shipperid").agg(
        count("*").alias("orders"),
        delivered_count.alias("delivered"),
        percent(delivered_count, count("*")).alias("delivered_pct"),
        avg("days").alias("mean_days"),
        median("days").alias("median_days"),
        sum_amounts("shippingfee").alias("shipping_fees"),
    )


def delivery_timeline(sales: Sales) -> DataFrame:
    """Count orders by month and status, from the first order month to the last. Empty months get one zero row."""
    monthly = _monthly_orders(sales, None)
    timeline = densify(
        full_range(monthly, "month_index"), monthly, ["month_index"], _EMPTY_MONTH
    )
    month_label = year_month(month_start(col("month_index"))).alias("year_month")
    return timeline.select(month_label, "delivery_status", "orders").orderBy(
        "year_month", "delivery_status"
    )


def delivery_timeline_by_year(sales: Sales, year: int | None = None) -> DataFrame:
    """Count orders by status for all twelve months of ``year``, or of every year from the first sale to the last."""
    monthly = _monthly_orders(sales, year)
    years = (
        full_range(monthly, "year")
        if year is None
        else create_small_df(monthly.sparkSession, [[year]], "year int")
    )
    month_spine = expand(
        years, month_index=expr("sequence(year * 12, year * 12 + 11)")
    ).drop("year")
    timeline = densify(month_spine, monthly, ["month_index"], _EMPTY_MONTH)
    with_date_parts = timeline.withColumns(
        calendar_parts(month_start(col("month_index")))
    )
    key_cols = ("year", "month", "month_name", "delivery_status")
    return with_date_parts.select(*key_cols, "orders").orderBy(*key_cols)


def _monthly_orders(sales: Sales, year: int | None) -> DataFrame:
    month = month_index("full_date").alias("month_index")
    daily = sales.counts_by(year, "year", "full_date", "delivery_status")
    return checkpoint(sum_measures(daily, "year", month, "delivery_status"))


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Return daily counts of consolidated orders opened and closed, with the end-of-day backlog.

    A delivered order closes on its shipped date, or on its order date if the shipped date is unparseable or earlier.
    The running total's window has one row per calendar day, regardless of order volume.
    """
    open_day = unix_date(col("order_ts").cast("date"))
    close_day = when(
        is_delivered() & open_day.isNotNull(),
        greatest(open_day, unix_date(parse_date("shippeddate"))),
    )
    events = orders.select(open_day.alias("opened"), close_day.alias("closed")).unpivot(
        [], None, "event", "day"
    )
    event_types = ["opened", "closed"]
    daily = events.groupBy("day").agg(
        *(count_if(col("event") == event).alias(event) for event in event_types)
    )
    gap_filled = fill_gaps(daily.filter("day IS NOT NULL"), [], "day", event_types)
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("day"))
    report = gap_filled.select(
        date_from_unix_date("day").alias("full_date"),
        *event_types,
        backlog.alias("backlog")
    )
    return report.orderBy("full_date")
