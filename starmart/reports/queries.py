"""Entry points that compute each report directly from a raw zone folder, without building the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import clients, cube, delivery, products, territories
from starmart.reports.sales import Period, RawSales
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import conform, consolidate, consolidated_orders
from starmart.warehouse.dimensions import select_employee_records
from starmart.warehouse.entities import (
    EMPLOYEE_TERRITORIES,
    EMPLOYEES,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
)
from starmart.warehouse.lines import OrderLines
from starmart.warehouse.territories import TerritoryMap

CUBE_YEAR = 2024


def _load_sales(spark: SparkSession, raw_folder: str) -> RawSales:
    return RawSales(RawZone.at(spark, raw_folder))


def _employees(raw: RawZone) -> DataFrame:
    return select_employee_records(consolidate(raw, EMPLOYEES))


def _territory_coverage(raw: RawZone) -> DataFrame:
    return TerritoryMap(raw).covered_by(_employees(raw))


def kpi_summary(
    spark: SparkSession, raw_folder: str, period: Period = None
) -> DataFrame:
    """Return revenue and delivered and undelivered order counts, overall and per year."""
    return delivery.kpi_summary(_load_sales(spark, raw_folder), period)


def employee_delivery(
    spark: SparkSession, raw_folder: str, period: Period = None
) -> DataFrame:
    """Count orders by employee name and delivery status, overall and per year."""
    return delivery.employee_delivery(_load_sales(spark, raw_folder), period)


def client_delivery(
    spark: SparkSession, raw_folder: str, period: Period = None
) -> DataFrame:
    """Count orders by company name and delivery status, overall and per year."""
    return delivery.client_delivery(_load_sales(spark, raw_folder), period)


def delivery_timeline(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count orders by month and delivery status, zero-filling missing months."""
    return delivery.delivery_timeline(_load_sales(spark, raw_folder))


def delivery_timeline_by_year(
    spark: SparkSession, raw_folder: str, year: int | None = None
) -> DataFrame:
    """Count orders by delivery status for all twelve months of each year, with month names."""
    return delivery.delivery_timeline_by_year(_load_sales(spark, raw_folder), year)


def region_delivery_hierarchy(
    spark: SparkSession, raw_folder: str, period: Period = None
) -> DataFrame:
    """Count orders by sales region, employee and delivery status with subtotals, overall and per year."""
    return delivery.region_delivery_hierarchy(_load_sales(spark, raw_folder), period)


def shipper_delivery(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return order count, delivery rate, days to ship and fees per shipper."""
    return delivery.shipper_delivery(
        consolidate(RawZone.at(spark, raw_folder), SHIPMENTS)
    )


def open_order_backlog(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count orders placed, shipped and still open for every calendar day."""
    return delivery.open_order_backlog(
        consolidated_orders(RawZone.at(spark, raw_folder))
    )


def revenue_cube(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the zero-filled yearly revenue cube for the top ten clients and all employees."""
    return cube.revenue_cube(_load_sales(spark, raw_folder))


def revenue_cube_for_year(
    spark: SparkSession, raw_folder: str, year: int = CUBE_YEAR
) -> DataFrame:
    """Build the zero-filled monthly revenue cube for one year, using its top ten clients and its employees."""
    return cube.revenue_cube_for_year(_load_sales(spark, raw_folder), year)


def territory_assignments(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List each employee's assigned territories and their regions."""
    return territories.territory_assignments(
        _territory_coverage(RawZone.at(spark, raw_folder))
    )


def territory_distribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count territory assignments by region, employee and territory, with subtotals."""
    return territories.territory_distribution(
        _territory_coverage(RawZone.at(spark, raw_folder))
    )


def territory_delivery_efficiency(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return delivery rate and days to ship per territory, based on the orders of its assigned employees."""
    raw = RawZone.at(spark, raw_folder)
    return territories.territory_delivery_efficiency(
        _territory_coverage(raw), consolidated_orders(raw)
    )


def territory_coverage(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count territories with zero, one or multiple assigned employees per region."""
    raw = RawZone.at(spark, raw_folder)
    return territories.territory_coverage(TerritoryMap(raw), _employees(raw))


def territory_sharing_groups(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Group employees who are connected by shared territories, directly or transitively."""
    return territories.territory_sharing_groups(
        conform(RawZone.at(spark, raw_folder), EMPLOYEE_TERRITORIES)
    )


def client_purchase_patterns(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return each client's recency, order count, spend and median gap between order dates."""
    return clients.client_purchase_patterns(_load_sales(spark, raw_folder))


def client_monthly_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return a zero-filled monthly revenue series per client, with trailing 12-month and lifetime totals."""
    return clients.client_monthly_revenue(_load_sales(spark, raw_folder))


def client_revenue_concentration(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rank all clients by revenue and compute the cumulative percentage of total revenue."""
    return clients.client_revenue_concentration(_load_sales(spark, raw_folder))


def client_cohort_retention(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return monthly client retention per cohort, defined by the month of the first order."""
    return clients.client_cohort_retention(_load_sales(spark, raw_folder))


def products_bought_together(
    spark: SparkSession, raw_folder: str, min_orders: int = products.MIN_PAIR_ORDERS
) -> DataFrame:
    """Find product pairs that are frequently ordered together, and compute their lift."""
    raw = RawZone.at(spark, raw_folder)
    return products.products_bought_together(
        OrderLines(raw), conform(raw, ORDERS), min_orders
    )


def revenue_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return yearly revenue per product category, with the percentage of list price realized."""
    raw = RawZone.at(spark, raw_folder)
    return products.revenue_by_category(
        OrderLines(raw), consolidated_orders(raw), consolidate(raw, PRODUCTS)
    )
