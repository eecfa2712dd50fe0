"""Jobs that train on data before a cutoff, then predict and evaluate on the holdout period.

Each job writes its predictions and a single-row ``<predictions>_score`` table to ``output`` and
logs the metrics. If ``output`` is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gavelpoint.functions.times import timestamp_literal
from gavelpoint.operators.markets.sales import HOME_COUNTRY
from gavelpoint.operators.models import auction_outcomes, demand
from gavelpoint.operators.models.recommendations import (
    CONTEXT_SIZE,
    Recommender,
    count_hits,
)
from gavelpoint.session import checkpoint
from gavelpoint.sources.output import OutputFolder, Replace

logger = logging.getLogger(__name__)

# Default cutoffs between the training and holdout periods.
AUCTION_CUT = datetime(2024, 11, 15, tzinfo=UTC)
BID_CUT = datetime(2024, 12, 15, tzinfo=UTC)
FORECAST_START = date(2024, 7, 1)


def predict_auction_sale(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = AUCTION_CUT,
) -> DataFrame:
    """Predict the sale probability of each auction listed at or after ``cut``."""
    tables = OutputFolder(spark, output, folder)
    features = auction_outcomes.build_listing_features(
        tables["auction"], tables["product"], cut
    )
    predictions = checkpoint(auction_outcomes.predict_sale_probabilities(features))
    metrics = {"area_under_roc": auction_outcomes.area_under_roc(predictions)}
    return _publish(tables, "sale_prediction", predictions.drop("sold"), metrics)


def predict_closing_price(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = AUCTION_CUT,
) -> DataFrame:
    """Predict the closing-to-list price ratio, if sold, of auctions listed at or after ``cut``."""
    tables = OutputFolder(spark, output, folder)
    features = auction_outcomes.build_listing_features(
        tables["auction"], tables["product"], cut
    )
    predictions = checkpoint(
        auction_outcomes.predict_closing_ratios(features, tables["bid"])
    )
    metrics = asdict(auction_outcomes.compute_price_error(predictions))
    return _publish(
        tables, "price_prediction", predictions.drop("ratio", "baseline"), metrics
    )


def forecast_state_demand(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    start: date = FORECAST_START,
    months: int = 6,
    half_life_months: float = demand.HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast monthly online sales per state from ``start``, training on all earlier months.

    Training weights decay exponentially with age, halving every ``half_life_months``.
    """
    tables = OutputFolder(spark, output, folder)
    start = start.replace(day=1)
    monthly_sales = checkpoint(demand.monthly_online_sales(tables, country))
    forecasts = checkpoint(
        demand.forecast(monthly_sales, start, months, half_life_months)
    )
    metrics = asdict(demand.compute_forecast_error(forecasts, monthly_sales, start))
    return _publish(tables, "demand_forecast", forecasts, metrics)


def recommend_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = BID_CUT,
    suggestions: int = 10,
    context: int = CONTEXT_SIZE,
) -> DataFrame:
    """Recommend the top products each bidder has not bid on, training on bids before ``cut``.

    Products co-occur if they are at most ``context`` positions apart in a customer's history.
    """
    tables = OutputFolder(spark, output, folder)
    bids = tables["bid"].join(
        tables["auction"].select("auction_id", "product_id"), "auction_id"
    )
    is_training = col("bid_date") < timestamp_literal(cut)
    recommender = Recommender(bids.filter(is_training), suggestions, context)
    personalized = checkpoint(recommender.personal())
    metrics = asdict(
        count_hits(personalized, recommender.most_popular(), bids.filter(~is_training))
    )
    return _publish(tables, "suggestion", personalized, metrics)


def _publish(
    tables: OutputFolder,
    name: str,
    predictions: DataFrame,
    metrics: Mapping[str, float | None],
) -> DataFrame:
    logger.info("held-out score of %s: %s", name, dict(metrics))
    metric_cols = [
        lit(value).cast("double").alias(metric) for metric, value in metrics.items()
    ]
    metrics_df = tables.spark.range(1, numPartitions=1).select(metric_cols)
    tables.commit({name: Replace(predictions), f"{name}_score": Replace(metrics_df)})
    return tables[name]
