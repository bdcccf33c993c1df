"""Dashboard report tables, computed from the persisted warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starmart.execution import map_concurrently, scratch_space
from starmart.functions.measures import sum_amounts
from starmart.operators.columns import find_column, union_all
from starmart.reports import cube, delivery, revenue
from starmart.reports.sales import ALL_YEARS, WarehouseSales
from starmart.reports.territories import territory_distribution
from starmart.sources.datasets import write_parquet
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.star import Star
from starmart.warehouse.territories import TerritoryMap

# Maps each panel to its (all-years, single-year) report builders.
PANELS = {
    "kpis": (partial(delivery.kpi_summary, period=ALL_YEARS), delivery.kpi_summary),
    "employees": (
        partial(delivery.employee_delivery, period=ALL_YEARS),
        delivery.employee_delivery,
    ),
    "clients": (
        partial(delivery.client_delivery, period=ALL_YEARS),
        delivery.client_delivery,
    ),
    "regions": (
        partial(delivery.region_delivery_hierarchy, period=ALL_YEARS),
        delivery.region_delivery_hierarchy,
    ),
    "timeline": (delivery.delivery_timeline, delivery.delivery_timeline_by_year),
    "trend": (revenue.revenue_trend_yearly, revenue.revenue_trend_monthly),
    "cube": (cube.revenue_cube, cube.revenue_cube_for_year),
}


def panel(star: Star, name: str, year: int | None = None) -> DataFrame:
    """Return the data for one of the ``PANELS``, for the given ``year`` or for all years if it is None."""
    build_all_years, build_single_year = PANELS[name]
    sales = WarehouseSales(star)
    return build_all_years(sales) if year is None else build_single_year(sales, year)


def refresh(
    raw_zone: RawZone, warehouse_folder: str, reports_folder: str, year: int
) -> DataFrame:
    """Overwrite each report's dataset and return its row count and the total of its main measure.

    The fact table is read once for all reports. ``year`` applies to the monthly cube. The raw zone supplies only the
    territory tables, which the star schema flattens into lists.
    """

    def write_report(name: str, report_df: DataFrame) -> DataFrame:
        written_df = write_parquet(report_df, f"{reports_folder}/{name}.parquet")
        total = sum_amounts(find_column(written_df, "revenue", "orders", "assignments"))
        return written_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total.alias("total"),
        )

    with scratch_space(raw_zone.spark):
        builders = _report_builders(
            Star.read(raw_zone.spark, warehouse_folder), raw_zone, year
        )
        return union_all(
            map_concurrently(
                raw_zone.spark,
                lambda name: write_report(name, builders[name]()),
                builders,
            )
        )


def _report_builders(
    star: Star, raw_zone: RawZone, year: int
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report, slowest first. Reports grouped only by time share a small daily aggregate."""
    sales = WarehouseSales(star, shared=True)
    territory_map = TerritoryMap(raw_zone, star.by_source)
    return {
        "revenue_cube": partial(cube.revenue_cube, sales),
        "revenue_cube_for_year": partial(cube.revenue_cube_for_year, sales, year),
        "territory_distribution": lambda: territory_distribution(
            territory_map.covered_by(star.employees)
        ),
        "employee_delivery": partial(delivery.employee_delivery, sales),
        "client_delivery": partial(delivery.client_delivery, sales),
        "region_delivery_hierarchy": partial(delivery.region_delivery_hierarchy, sales),
        "kpi_summary": partial(delivery.kpi_summary, sales),
        "delivery_timeline": partial(delivery.delivery_timeline, sales),
        "delivery_timeline_by_year": partial(delivery.delivery_timeline_by_year, sales),
        "revenue_trend_yearly": partial(revenue.revenue_trend_yearly, sales),
        "revenue_trend_monthly": partial(revenue.revenue_trend_monthly, sales),
    }
