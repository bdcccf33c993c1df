"""Entry points that train and apply each model on a raw zone folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.models import delivery_risk, forecast, segments
from starmart.reports.clients import client_purchase_patterns
from starmart.reports.sales import RawSales
from starmart.sources.raw_zone import RawZone
from starmart.warehouse.consolidation import consolidated_orders

CUTOFF = datetime.date(2024, 1, 1)


def segment_clients(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Cluster clients into five segments by recency, order frequency and spend."""
    return segments.segment_clients(
        client_purchase_patterns(RawSales(RawZone.at(spark, raw_folder)))
    )


def forecast_country_revenue(
    spark: SparkSession, raw_folder: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Forecast monthly revenue per client country as of the cutoff, alongside actual revenue."""
    return forecast.forecast_country_revenue(
        RawSales(RawZone.at(spark, raw_folder)), cutoff
    )


def predict_undelivered_orders(
    spark: SparkSession,
    raw_folder: str,
    cutoff: datetime.date = CUTOFF,
    source: str = "access",
) -> DataFrame:
    """Score non-delivery risk for orders on or after the cutoff, from a source with payment and destination data."""
    orders = consolidated_orders(RawZone.at(spark, raw_folder), by_source=True)
    return delivery_risk.predict_undelivered(
        orders.filter(col("source") == source), cutoff
    )
