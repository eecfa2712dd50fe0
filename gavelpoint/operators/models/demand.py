"""Multiplicative forecasts (level, trend and seasonality) of monthly online sales per state.

Seasonality is shared by all states. Each state's trend is its year-over-year growth in monthly
orders, which cancels out seasonality; low-volume states are smoothed towards the national trend.
Both components use order counts, which are less noisy than sales amounts. All historical months
contribute, with exponentially decaying weights.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    month,
    pmod,
    sequence,
    tanh,
    try_divide,
    when,
    year,
    zeroifnull,
)

from gavelpoint.functions.times import utc_month
from gavelpoint.operators.markets.sales import (
    ONLINE,
    aggregate_orders,
    get_addresses,
    shipped_sales,
)
from gavelpoint.sources.tables import Tables

# Smoothing weight of the national trend in each state's trend, in orders.
PRIOR_ORDERS = 80
# Half-life of the exponential decay applied to historical months.
HALF_LIFE_MONTHS = 24.0
# Damping horizon: the trend flattens out over roughly this many years of history.
TREND_YEARS = 10


@dataclass(frozen=True)
class ForecastError:
    """Total absolute errors against actual sales; the baseline repeats last year's monthly mean."""

    model_error: float | None
    baseline_error: float | None


def monthly_online_sales(tables: Tables, country: str) -> DataFrame:
    """Aggregate online ``orders`` and ``sales`` by ``state`` and ``month``."""
    orders = aggregate_orders(
        tables["sales_order_header"], utc_month("order_date").alias("month")
    )
    return (
        shipped_sales(tables, get_addresses(tables, country), [ONLINE], orders)
        .groupBy("state", "month")
        .agg(F.sum("order_count").alias("orders"), F.sum("sub_total").alias("sales"))
    )


def forecast(
    monthly_sales: DataFrame,
    start: date,
    horizon_months: int,
    half_life: float = HALF_LIFE_MONTHS,
    prior_orders: float = PRIOR_ORDERS,
) -> DataFrame:
    """Return ``forecast_sales`` for ``horizon_months`` from ``start``, using only earlier months.

    ``monthly_sales`` holds ``orders`` and ``sales`` per ``state`` and ``month``. All computation
    runs on this aggregate, whose size is independent of order volume.
    """
    month_offset = col("age")
    orders = col("orders")
    history = monthly_sales.filter(col("month") < start).select(
        "state",
        _months_since(start).alias("age"),
        "orders",
        col("sales").cast("double"),
    )
    country_window = Window.partitionBy()
    state_window = Window.partitionBy("state")
    time_series = (
        history.groupBy("state")
        .agg(F.min(F.min("age")).over(country_window).alias("first"))
        .withColumn("age", explode(sequence("first", lit(horizon_months - 1))))
        .join(history, ["state", "age"], "left")
        .fillna(0, ["orders", "sales"])
    )

    def weighted_sum(value: Column, window: WindowSpec, shift: int = 0) -> Column:
        """Sum past months with exponential decay, after moving each forward by ``shift`` months."""
        weight = when(
            month_offset + shift < 0, F.pow(lit(2), (month_offset + shift) / half_life)
        )
        return zeroifnull(F.sum(weight * value).over(window))

    def yoy_growth(
        window: WindowSpec, prior_weight: float, prior_growth: Column | int
    ) -> Column:
        has_previous_year = month_offset >= col("first") + 12
        current = weighted_sum(when(has_previous_year, orders), window)
        return (current + prior_weight * prior_growth) / (
            weighted_sum(orders, window, shift=12) + prior_weight
        )

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return try_divide(weighted_sum(value, window), weighted_sum(lit(1), window))

    damped_years = TREND_YEARS * tanh(month_offset / (12 * TREND_YEARS))
    detrended = orders / F.pow("common_growth", damped_years)
    season_window = Window.partitionBy(pmod(month_offset, lit(12)))
    seasonality = coalesce(
        weighted_mean(detrended, season_window),
        weighted_mean(detrended, country_window),
    )
    level = try_divide(
        weighted_sum(col("sales"), state_window),
        weighted_sum(col("shape"), state_window),
    )
    return (
        time_series.withColumn("common_growth", yoy_growth(country_window, 1, 1))
        .withColumn(
            "growth", yoy_growth(state_window, prior_orders, col("common_growth"))
        )
        .withColumn("shape", seasonality * F.pow("growth", damped_years))
        .withColumn("forecast_sales", greatest(level * col("shape"), lit(0.0)))
        .filter(month_offset >= 0)
        .select(
            "state",
            add_months(lit(start), month_offset).alias("forecast_month"),
            "forecast_sales",
        )
    )


def compute_forecast_error(
    forecasts: DataFrame, monthly_sales: DataFrame, start: date
) -> ForecastError:
    """Compute the total absolute error of the forecast and baseline, treating missing sales as 0."""
    baseline = (
        monthly_sales.filter(_months_since(start).between(-12, -1))
        .groupBy("state")
        .agg((F.sum("sales") / 12).alias("baseline"))
    )
    actuals = monthly_sales.withColumnRenamed("month", "forecast_month")
    joined = forecasts.join(actuals, ["state", "forecast_month"], "left").join(
        baseline, "state", "left"
    )
    errors = [
        F.sum(F.abs(zeroifnull("sales").cast("double") - zeroifnull(prediction_col)))
        for prediction_col in ("forecast_sales", "baseline")
    ]
    return ForecastError(*joined.agg(*errors).first())


def _months_since(start: date) -> Column:
    return (year("month") - start.year) * 12 + month("month") - start.month
