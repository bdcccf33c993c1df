"""Forecast monthly revenue per client country using a linear trend with multiplicative seasonality."""

import datetime
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, greatest, lit

from starmart.execution import checkpoint, create_small_df
from starmart.functions.dates import month_index, month_start, year_month
from starmart.operators.grids import densify, expand
from starmart.reports.sales import Sales, filter_dated_orders, sum_measures
from starmart.warehouse.entities import UNKNOWN

HORIZON_MONTHS = 9

# Prior strength, in on-trend pseudo-observations per calendar month. It shrinks seasonal factors towards 1,
# most strongly for months with few observations.
_SEASON_PRIOR_MONTHS = 0.1
_MIN_SEASONAL_FACTOR = 0.1
# A month at this multiple of the surrounding year's median gets half weight; the weight decays steeply beyond that.
_ONE_OFF_FACTOR, _ONE_OFF_STEEPNESS = 4, 6


def forecast_country_revenue(
    sales: Sales, cutoff: datetime.date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast and actual revenue for ``horizon`` months, starting with the month of ``cutoff``.

    The model is fitted on all earlier months only. Months with no sales at all are treated as missing data, and
    outliers, such as a bulk load booked on one day, are down-weighted. Seasonality is shared across countries
    because small ones are too noisy to estimate separately; the trend is fitted per country.
    """
    start_month = cutoff.year * 12 + cutoff.month - 1
    month = col("month_index")
    daily = filter_dated_orders(sales.amounts_by(None, "client", "full_date"))
    per_client = sum_measures(
        daily, "client", month_index("full_date").alias("month_index")
    )
    monthly = checkpoint(
        sum_measures(
            sales.with_clients(per_client).fillna({"country": UNKNOWN}),
            "country",
            "month_index",
        )
    )

    training = monthly.filter(month < start_month)
    # Safe to collect: there is only one row per month.
    monthly_totals = sum_measures(training, "month_index").collect()
    history = dict(
        sorted((row.month_index, float(row.revenue)) for row in monthly_totals)
    ) or {start_month: 0.0}
    weights = robust_weights(history)
    seasonal_factor = get(lit(seasonal_factors(history, weights)), month % 12)

    future = expand(
        _fit_trends(training, weights, seasonal_factor),
        month_index=lit(list(range(start_month, start_month + horizon))),
    )
    forecast = (col("level") + col("slope") * (month - col("middle"))) * seasonal_factor
    return densify(future, monthly, ["country", "month_index"], {"revenue": 0}).select(
        "country",
        year_month(month_start(month)).alias("year_month"),
        col("revenue").alias("actual_revenue"),
        greatest(forecast, lit(0.0)).alias("forecast_revenue"),
    )


def robust_weights(history: Mapping[int, float]) -> dict[int, float]:
    """Return a weight in (0, 1] per month that down-weights outliers, given revenue by month index."""

    def compute_weight(month: int) -> float:
        rolling_median = np.median(
            [
                abs(revenue)
                for other, revenue in history.items()
                if abs(other - month) <= 6
            ]
        )
        outlier_ratio = (
            abs(history[month]) / (_ONE_OFF_FACTOR * rolling_median)
            if rolling_median
            else 0.0
        )
        return float(1 / (1 + outlier_ratio**_ONE_OFF_STEEPNESS))

    return {month: compute_weight(month) for month in history}


def seasonal_factors(
    history: Mapping[int, float], weights: Mapping[int, float]
) -> list[float]:
    """Return the smoothed revenue-to-trend ratios for January to December. Unobserved months get a factor of 1."""
    months = np.array(list(history))
    revenue = np.array(list(history.values()))
    weight = np.array([weights[month] for month in history])
    mean_month, sum_of_squares = _weighted_mean_and_sum_of_squares(weights)
    slope = (weight * revenue) @ (months - mean_month) / sum_of_squares
    trend = np.average(revenue, weights=weight) + slope * (months - mean_month)
    prior = _SEASON_PRIOR_MONTHS * np.average(np.abs(revenue), weights=weight)
    observed, expected = (
        np.bincount(months % 12, weight * values, 12) + prior
        for values in (revenue, trend)
    )
    factors = np.divide(observed, expected, out=np.ones(12), where=expected > 0)
    return np.maximum(factors, _MIN_SEASONAL_FACTOR).tolist()


def _weighted_mean_and_sum_of_squares(
    weights: Mapping[int, float],
) -> tuple[float, float]:
    """Return the weighted mean of the month indices and their weighted sum of squared deviations."""
    mean_month = sum(month * weight for month, weight in weights.items()) / sum(
        weights.values()
    )
    return (
        mean_month,
        sum(weight * (month - mean_month) ** 2 for month, weight in weights.items())
        or 1.0,
    )


def _fit_trends(
    training: DataFrame, weights: Mapping[int, float], seasonal_factor: Column
) -> DataFrame:
    """Fit a weighted least-squares trend to each country's seasonally adjusted revenue.

    Months in which a country has no sales contribute nothing to either sum, so zero filling is unnecessary.
    The sums use decimals so that they do not depend on row order.
    """
    mean_month, sum_of_squares = _weighted_mean_and_sum_of_squares(weights)
    weights_df = create_small_df(
        training.sparkSession, weights.items(), "month_index int, weight double"
    )
    adjusted_revenue = col("weight") * col("revenue") / seasonal_factor

    def sum_as_decimal(value: Column) -> Column:
        return F.sum(value.cast("decimal(38,6)")).cast("double")

    weighted = training.join(broadcast(weights_df), "month_index")
    return weighted.groupBy("country").agg(
        lit(mean_month).alias("middle"),
        (sum_as_decimal(adjusted_revenue) / sum(weights.values())).alias("level"),
        (
            sum_as_decimal(adjusted_revenue * (col("month_index") - mean_month))
            / sum_of_squares
        ).alias("slope"),
    )
