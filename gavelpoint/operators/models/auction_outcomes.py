"""Models that predict at listing time whether an auction will sell, and at what price.

Both models train on auctions that closed before a cutoff and score those listed at or after it,
using only features known at listing time. Product line is target-encoded as its training mean
smoothed towards the global mean, so model size does not depend on the number of product lines.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    tanh,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from gavelpoint.functions.times import SECONDS_PER_DAY, timestamp_literal
from gavelpoint.operators.auctions.catalogue import product_line
from gavelpoint.operators.auctions.lookups import with_highest_bid
from gavelpoint.operators.auctions.rules import EXPIRED, SOLD, has_status
from gavelpoint.operators.relational import join_aggregate
from gavelpoint.session import checkpoint

# Smoothing weight of the global mean in each product line's target encoding, in auctions.
PRIOR_AUCTIONS = 20
RIDGE_PENALTY = 1e-3
# Scale of the tanh soft clipping applied to the ratio of opening price to list price.
OPENING_SHARE_SCALE = 2.0


@dataclass(frozen=True)
class PriceError:
    """Mean absolute errors on held-out sales, or ``None`` if there are none."""

    sales: int
    model_error: float | None
    baseline_error: float | None


def build_listing_features(
    auctions: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features for auctions of priced products. ``is_scored`` flags the holdout set."""
    days = (unix_seconds("expire_date") - unix_seconds("listed_date")) / SECONDS_PER_DAY
    price = col("list_price").cast("double")
    is_scored = col("listed_date") >= timestamp_literal(cutoff)
    return (
        auctions.filter(is_scored | (col("updated_date") < timestamp_literal(cutoff)))
        .join(products.filter(col("list_price") > 0), "product_id")
        .select(
            "auction_id",
            "auction_status",
            is_scored.alias("is_scored"),
            product_line(),
            price.alias("price"),
            col("make_flag").cast("double").alias("made_in_house"),
            (col("initial_bid_price") / price).alias("opening_share"),
            zeroifnull(asinh(days)).alias("log_days"),
            days.isNull().cast("double").alias("never_expires"),
        )
    )


def predict_sale_probabilities(listings: DataFrame) -> DataFrame:
    """Predict ``sale_probability`` for each scored auction and return it with the ``sold`` label.

    Uses logistic regression, or 0.5 if the training set lacks either sold or expired auctions.
    """
    label = when(has_status(SOLD), 1.0).when(has_status(EXPIRED), 0.0)
    listings = checkpoint(listings.withColumn("sold", label))
    is_training = ~col("is_scored") & col("sold").isNotNull()
    global_mean = listings.filter(is_training).agg(avg("sold")).first()[0]
    scored = listings.filter("is_scored")
    probability = lit(0.5)
    if global_mean not in (None, 0.0, 1.0):
        line_mean = col("line_average")
        scaled_opening = tanh(col("opening_share") / OPENING_SHARE_SCALE)
        features = _feature_vector(
            scaled_opening, "log_days", log(line_mean / (1 - line_mean))
        )
        dataset = _with_line_average(listings, is_training, "sold", lit(1), global_mean)
        dataset = dataset.withColumn("features", features)
        estimator = LogisticRegression(
            labelCol="sold", regParam=RIDGE_PENALTY, tol=1e-4
        )
        scored = estimator.fit(dataset.filter(is_training)).transform(
            dataset.filter("is_scored")
        )
        probability = vector_to_array("probability")[1]
    return scored.select("auction_id", probability.alias("sale_probability"), "sold")


def area_under_roc(probabilities: DataFrame) -> float | None:
    """Return the holdout ROC AUC, or ``None`` unless both classes are present."""
    labelled = probabilities.filter(col("sold").isNotNull())
    if labelled.agg(avg("sold")).first()[0] in (None, 0.0, 1.0):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="sale_probability", labelCol="sold"
    )
    return evaluator.evaluate(labelled)


def predict_closing_ratios(listings: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the ``predicted_ratio`` of closing price to list price for each scored auction.

    Bidding closes a fraction of the gap between the opening and list prices that varies by product
    line. A linear regression combines this with the other features. If the training set has no
    sales, the prediction is 1. ``ratio`` is the actual value and ``baseline`` is the training mean.
    """
    ratio = when(has_status(SOLD), col("highest_bid") / col("price"))
    price_gap = 1 - _clip_ratio(col("opening_share"))
    listings = checkpoint(
        with_highest_bid(listings, bids)
        .withColumns({"ratio": ratio, "target": _clip_ratio(ratio)})
        .withColumn("rise", col("target") - (1 - price_gap))
    )
    is_training = ~col("is_scored") & col("ratio").isNotNull()
    gap_fraction = try_divide(F.sum("rise"), F.sum(price_gap))
    baseline, global_mean = (
        listings.filter(is_training).agg(avg("ratio"), gap_fraction).first()
    )
    scored = listings.filter("is_scored")
    prediction = lit(1.0)
    if baseline is not None:
        features = _feature_vector(
            price_gap, price_gap * col("log_days"), price_gap * col("line_average")
        )
        dataset = _with_line_average(
            listings, is_training, "rise", price_gap, global_mean or 0.0
        )
        dataset = dataset.withColumn("features", features)
        estimator = LinearRegression(
            labelCol="target", regParam=RIDGE_PENALTY, solver="normal"
        )
        scored = estimator.fit(dataset.filter(is_training)).transform(
            dataset.filter("is_scored")
        )
        prediction = _clip_ratio(col("prediction"))
    return scored.select(
        "auction_id",
        prediction.alias("predicted_ratio"),
        "ratio",
        lit(baseline).cast("double").alias("baseline"),
    )


def compute_price_error(ratios: DataFrame) -> PriceError:
    """Compute the mean absolute error of the model and baseline on scored auctions that sold."""
    predictions = col("predicted_ratio"), col("baseline")
    errors = [avg(F.abs(col("ratio") - prediction)) for prediction in predictions]
    return PriceError(*ratios.agg(count("ratio"), *errors).first())


def _with_line_average(
    listings: DataFrame,
    is_training: Column,
    target_col: str,
    weight: Column,
    prior: float,
) -> DataFrame:
    """Target-encode product line as ``line_average``, using ``prior`` for unseen lines."""
    encoding = (F.sum(target_col) + PRIOR_AUCTIONS * prior) / (
        F.sum(weight) + PRIOR_AUCTIONS
    )
    line_means = (
        listings.filter(is_training)
        .groupBy("product_line")
        .agg(encoding.alias("line_average"))
    )
    return join_aggregate(listings, line_means, "product_line", "left").fillna(
        {"line_average": prior}
    )


def _feature_vector(*model_features: Column | str) -> Column:
    return array_to_vector(
        array(*model_features, "never_expires", "made_in_house", log("price"))
    )


def _clip_ratio(ratio: Column) -> Column:
    """Clip ``ratio`` to [0, 1], since a closing price lies between zero and the list price."""
    return greatest(least(ratio, lit(1.0)), lit(0.0))
