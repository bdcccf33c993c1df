"""The revenue cube: a zero-filled grid of periods, top clients and all employees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from starmart.execution import materialize
from starmart.functions.dates import year_month
from starmart.operators.aggregates import scalar_aggregate
from starmart.operators.grids import expand
from starmart.reports.revenue import TOP_CLIENTS
from starmart.reports.sales import UNKNOWN_CLIENT, Sales, sum_measures


def revenue_cube(sales: Sales, clients: int = TOP_CLIENTS) -> DataFrame:
    """Build the revenue cube for every year from the first sale to the last.

    Undated facts count when selecting clients and employees, but do not contribute to any cell.
    """
    amounts = sales.amounts_by(None, "year", "client", "employee")
    revenues = _aggregate_revenue(sales, amounts, "year")
    return _build_dense_grid(
        sales,
        revenues,
        "year",
        scalar_aggregate(revenues, sequence(F.min("year"), F.max("year"))),
        clients,
    )


def revenue_cube_for_year(
    sales: Sales, year: int, clients: int = TOP_CLIENTS
) -> DataFrame:
    """Build the revenue cube for the twelve months of ``year``, using its top clients and its employees."""
    orders = sales.order_amounts(year).withColumn("year_month", year_month("full_date"))
    months = lit([f"{year}-{month:02}" for month in range(1, 13)])
    amounts = sum_measures(orders, "year_month", "client", "employee")
    return _build_dense_grid(
        sales,
        _aggregate_revenue(sales, amounts, "year_month"),
        "year_month",
        months,
        clients,
    )


def _aggregate_revenue(sales: Sales, amounts: DataFrame, period: str) -> DataFrame:
    """Return revenue by period, company name and employee key. Clients with the same name are not yet combined."""
    enriched = sales.with_clients(amounts).fillna({"company_name": UNKNOWN_CLIENT})
    return materialize(enriched.select(period, "company_name", "employee", "revenue"))


def _revenue_maps_by_employee(
    sales: Sales, revenues: DataFrame, cell_key: Column
) -> DataFrame:
    """Return one row per employee name, with a map from ``cell_key`` to revenue.

    Sales outside the grid have a null cell key, so they aggregate to one row per employee before the name lookup.
    """
    cells = sum_measures(
        sales.with_employees(
            sum_measures(revenues, "employee", cell_key.alias("place"))
        ),
        "employee_name",
        "place",
    )
    map_entry = when(col("place").isNotNull(), struct("place", "revenue"))
    return cells.groupBy("employee_name").agg(
        map_from_entries(collect_list(map_entry)).alias("sheet")
    )


def _build_dense_grid(
    sales: Sales, revenues: DataFrame, period: str, period_values: Column, clients: int
) -> DataFrame:
    """Expand each employee's sparse revenue map into a dense grid, so that the full grid is never shuffled.

    ``layer`` is ``sales`` for positive revenue, ``gap`` for zero revenue, and null when returns exceed sales.
    """
    ranked_clients = sum_measures(revenues, "company_name").orderBy(
        desc("revenue"), "company_name"
    )
    top_clients = [row.company_name for row in ranked_clients.take(clients)]
    cell_key = struct(period, "company_name")
    revenue_maps = _revenue_maps_by_employee(
        sales,
        revenues,
        when(col("company_name").isin(top_clients) & col(period).isNotNull(), cell_key),
    )
    grid = expand(
        revenue_maps,
        **{period: period_values},
        company_name=lit(top_clients).cast("array<string>"),
    )
    revenue = col("revenue")
    return grid.withColumn(
        "revenue", coalesce(try_element_at("sheet", cell_key), lit(0))
    ).select(
        period,
        "company_name",
        "employee_name",
        revenue,
        when(revenue > 0, "sales").when(revenue == 0, "gap").alias("layer"),
    )
