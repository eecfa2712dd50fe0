"""Read-only queries over the auction and bid tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from gavelpoint.functions.money import try_to_money
from gavelpoint.operators.auctions.requests import calls, filter_by_kind
from gavelpoint.operators.auctions.rules import ACTIVE, Threshold, has_status
from gavelpoint.operators.intervals import join_within_window
from gavelpoint.operators.relational import join_aggregate, last_per_key


def bid_order() -> list[Column]:
    """Return the sort keys that order bids by time, then by id."""
    return [unix_micros("bid_date"), col("bid_id")]


def bid_ranking_key() -> Column:
    """Return a sort key whose maximum is the highest bid, with ties broken by the lowest id."""
    return struct("bid_amount", bitwise_not("bid_id").alias("seniority"))


def get_active_auctions(auctions: DataFrame) -> DataFrame:
    """Return the latest active auction for each product, even if it is past its expiry."""
    return last_per_key(auctions.filter(has_status(ACTIVE)), "product_id", "auction_id")


def get_active_auction_ids(auctions: DataFrame) -> DataFrame:
    """Return the latest active ``auction_id`` for each ``product_id``."""
    active = auctions.filter(has_status(ACTIVE))
    return active.groupBy("product_id").agg(F.max("auction_id").alias("auction_id"))


def bids_on(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Filter bids to the given auctions, so that ranking them does not sort the full history.

    The join key is recomputed to force a separate shuffle for downstream aggregations on it.
    Otherwise they would reuse the join's partitioning, which would prevent adaptive query
    execution from splitting the skewed partition of an auction with many bids.
    """
    matched_bids = bids.join(auctions.select("auction_id"), "auction_id", "left_semi")
    return matched_bids.withColumn("auction_id", greatest("auction_id", "auction_id"))


def filter_by_products(df: DataFrame, product_ids: Collection[int] | None) -> DataFrame:
    """Return the rows matching ``product_ids``, or all rows if it is ``None``."""
    return (
        df
        if product_ids is None
        else df.filter(col("product_id").isin(list(product_ids)))
    )


def get_top_bids(bids: DataFrame) -> DataFrame:
    """Return the top-ranked bid for each auction."""
    return last_per_key(bids, "auction_id", bid_ranking_key())


def get_latest_bids(bids: DataFrame) -> DataFrame:
    """Return the most recent bid for each auction."""
    return last_per_key(bids, "auction_id", "bid_date", "bid_id")


def with_highest_bid(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Add each auction's ``bid_count`` and its ``highest_bid`` (null if it has no bids)."""
    bid_stats = bids.groupBy("auction_id").agg(
        count("*").alias("bid_count"), F.max("bid_amount").alias("highest_bid")
    )
    return auctions.join(bid_stats, "auction_id", "left").withColumn(
        "bid_count", zeroifnull("bid_count")
    )


def current_price() -> Column:
    """An auction's highest bid, even one below the opening price, or else its opening price."""
    return coalesce("highest_bid", "initial_bid_price")


def compute_quotes(
    auctions: DataFrame, bids: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compute the current price and minimum next bid for every active auction."""
    return with_highest_bid(auctions.filter(has_status(ACTIVE)), bids).select(
        "auction_id",
        "product_id",
        current_price().alias("current_price"),
        try_to_money(threshold.next_bid(current_price())).alias("min_next_bid"),
    )


def compare_thresholds(
    auctions: DataFrame,
    bids: DataFrame,
    products: DataFrame,
    old: Threshold,
    new: Threshold,
) -> DataFrame:
    """Compare each active auction's minimum next bid and cap under two thresholds.

    The ``effect`` column shows whether the minimum already exceeds the cap or newly exceeds it.
    """
    old_min_bid, new_min_bid = (
        threshold.next_bid(current_price()) for threshold in (old, new)
    )
    old_cap, new_cap = (threshold.cap(col("list_price")) for threshold in (old, new))
    effect = (
        when(new_cap.isNull(), "invalid_product")
        .when(old_min_bid > old_cap, "already_over_cap")
        .when(new_min_bid > new_cap, "newly_over_cap")
        .otherwise("within_cap")
    )
    active_auctions = with_highest_bid(auctions.filter(has_status(ACTIVE)), bids)
    return active_auctions.join(products, "product_id", "left").select(
        "auction_id",
        current_price().alias("current_price"),
        try_to_money(old_min_bid).alias("old_min_next_bid"),
        try_to_money(new_min_bid).alias("new_min_next_bid"),
        old_cap.alias("old_max_bid"),
        new_cap.alias("new_max_bid"),
        effect.alias("effect"),
    )


def get_requested_products(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct product ids referenced by requests of the given kind."""
    return filter_by_kind(requests, kind).select("product_id").distinct()


def auctions_of(auctions: DataFrame, products: DataFrame) -> DataFrame:
    """Return all auctions for the given products, regardless of status."""
    return join_aggregate(auctions, products, "product_id", "left_semi")


def get_requested_history(
    requests: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Return the customer's bids in each history request's time range, with the auction status."""
    history_requests = calls(
        requests, "history", "customer_id", "start_time", "end_time", "active_only"
    )
    matched_bids = join_within_window(
        history_requests.dropna(),
        bids,
        key="customer_id",
        start="start_time",
        end="end_time",
        time="bid_date",
    )
    return (
        matched_bids.join(auctions, "auction_id")
        .filter(has_status(ACTIVE) | ~col("active_only"))
        .select(
            "request_id",
            "bid_id",
            "customer_id",
            "auction_id",
            "product_id",
            "bid_amount",
            "bid_date",
            "auction_status",
        )
    )
