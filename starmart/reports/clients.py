"""Client reports: purchase patterns, monthly revenue, revenue concentration and cohort retention.

Every window here runs over one row per client and day or month, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lag, lit, median, sequence

from starmart.execution import checkpoint, materialize
from starmart.functions.dates import month_index, month_start, year_month
from starmart.functions.measures import percent
from starmart.operators.aggregates import scalar_aggregate, sum_columns
from starmart.operators.grids import densify, expand, fill_gaps
from starmart.operators.running import running_totals
from starmart.reports.sales import Sales, filter_dated_orders, sum_measures


def _monthly_client_totals(sales: Sales) -> DataFrame:
    """Aggregate dated orders by known client and month. Each client has few months, so the join is not skewed."""
    daily = filter_dated_orders(sales.amounts_by(None, "client", "full_date"))
    monthly = sum_measures(
        daily, "client", month_index("full_date").alias("month_index")
    )
    return monthly.join(sales.clients(), "client")


def client_purchase_patterns(sales: Sales) -> DataFrame:
    """Return each client's first and last order date, recency, order count, spend and median gap between order dates."""
    previous_date = lag("full_date").over(
        Window.partitionBy("client").orderBy("full_date")
    )
    daily = sum_measures(
        filter_dated_orders(sales.amounts_by(None, "client", "full_date")),
        "client",
        "full_date",
    )
    per_client = (
        daily.withColumn("gap", datediff("full_date", previous_date))
        .groupBy("client")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            *sum_columns("orders", "revenue"),
            median("gap").alias("median_gap_days"),
        )
    )
    patterns = materialize(
        per_client.join(
            sales.clients().select("client", "bk_customer_id"), "client"
        ).drop("client")
    )
    return patterns.select(
        "bk_customer_id",
        "first_date",
        "last_date",
        datediff(scalar_aggregate(patterns, F.max("last_date")), "last_date").alias(
            "recency_days"
        ),
        "orders",
        "revenue",
        (col("revenue").cast("double") / col("orders")).alias("mean_order_value"),
        "median_gap_days",
    )


def client_monthly_revenue(sales: Sales) -> DataFrame:
    """Return monthly, trailing 12-month and lifetime revenue per client, gap-filled from first order to last."""
    client_keys = ["client", "bk_customer_id"]
    monthly = fill_gaps(
        _monthly_client_totals(sales), client_keys, "month_index", ["orders", "revenue"]
    )
    client_window = Window.partitionBy(*client_keys).orderBy("month_index")
    return monthly.select(
        "bk_customer_id",
        year_month(month_start(col("month_index"))).alias("year_month"),
        "orders",
        "revenue",
        F.sum("revenue")
        .over(client_window.rowsBetween(-11, 0))
        .alias("trailing_revenue"),
        F.sum("revenue")
        .over(client_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("lifetime_revenue"),
    )


def client_revenue_concentration(sales: Sales) -> DataFrame:
    """Rank all clients by revenue and compute the cumulative percentage of total revenue."""
    clients = sales.clients().filter("bk_customer_id IS NOT NULL")
    revenues = densify(
        clients,
        sum_measures(sales.amounts_by(None, "client"), "client"),
        ["client"],
        {"revenue": 0},
    )
    ranked = running_totals(
        materialize(revenues.select("bk_customer_id", "revenue")),
        within=[],
        order_by=[desc("revenue"), "bk_customer_id"],
        totals={"client_rank": lit(1), "cumulative_revenue": col("revenue")},
    )
    cumulative_pct = percent(
        col("cumulative_revenue"), col("cumulative_revenue_overall")
    ).alias("cumulative_pct")
    return ranked.select(
        "bk_customer_id", "revenue", "client_rank", "cumulative_revenue", cumulative_pct
    )


def client_cohort_retention(sales: Sales) -> DataFrame:
    """Return monthly active clients, retention and revenue per cohort, defined by the month of the first order."""
    first_month = F.min("month_index").over(Window.partitionBy("client"))
    activity = checkpoint(
        _monthly_client_totals(sales)
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month_index")
        .agg(count("*").alias("active_clients"), *sum_columns("revenue"))
    )
    cohorts = activity.filter("month_index = cohort").select(
        "cohort",
        col("active_clients").alias("cohort_size"),
        scalar_aggregate(activity, F.max("month_index")).alias("last"),
    )
    cohort_months = expand(cohorts, month_index=sequence("cohort", "last"))
    return densify(
        cohort_months,
        activity,
        ["cohort", "month_index"],
        {"active_clients": 0, "revenue": 0},
    ).select(
        year_month(month_start(col("cohort"))).alias("cohort_month"),
        (col("month_index") - col("cohort")).alias("months_since"),
        "cohort_size",
        "active_clients",
        percent(col("active_clients"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )
