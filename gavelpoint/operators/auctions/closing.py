"""Idempotent updates to the auction table. Each update returns the new table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gavelpoint.functions.times import timestamp_literal, round_to_second
from gavelpoint.operators.auctions.lookups import (
    auctions_of,
    bids_on,
    get_active_auction_ids,
    get_top_bids,
)
from gavelpoint.operators.auctions.requests import calls, filter_by_kind, request_order
from gavelpoint.operators.auctions.rules import (
    ACTIVE,
    CANCELLED,
    EXPIRED,
    SOLD,
    has_status,
    is_accepted,
)
from gavelpoint.operators.relational import first_per_key, join_aggregate, last_per_key
from gavelpoint.sources.schemas import AUCTION_COLUMNS


def settle_expired_auctions(
    auctions: DataFrame, bids: DataFrame, as_of: datetime
) -> DataFrame:
    """Close the active auctions that expire by ``as_of``, rounded to the nearest second."""
    now = round_to_second(timestamp_literal(as_of))
    is_due = col("expire_date") <= now
    winning_bids = get_top_bids(
        bids_on(bids.drop("bid_date"), auctions.filter(has_status(ACTIVE) & is_due))
    )
    has_bids = col("bid_id").isNotNull()
    return _update_active(
        auctions.join(winning_bids, "auction_id", "left"),
        is_due,
        {
            "auction_status": when(has_bids, SOLD).otherwise(EXPIRED),
            "updated_date": now,
            "winning_customer_id": coalesce("customer_id", "winning_customer_id"),
        },
    )


def settle_at_cap(
    auctions: DataFrame, bids: DataFrame, bid_limits: DataFrame
) -> DataFrame:
    """Sell each active auction to the earliest stored bid that equals its product's ``max_bid``."""
    caps = (
        auctions.filter(has_status(ACTIVE))
        .join(bid_limits, "product_id")
        .select("auction_id", col("max_bid").alias("bid_amount"))
    )
    bids_at_cap = bids.join(caps, ["auction_id", "bid_amount"], "left_semi")
    winning_bids = first_per_key(bids_at_cap, "auction_id", "bid_date", "bid_id")
    return _update_active(
        auctions.join(winning_bids, "auction_id", "left"),
        col("bid_id").isNotNull(),
        {
            "auction_status": lit(SOLD),
            "updated_date": col("bid_date"),
            "winning_customer_id": col("customer_id"),
        },
    )


def evaluate_cancellations(requests: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return each cancel request with its ``outcome``.

    Only the first request for a product with an active auction is accepted.
    """
    cancel_requests = calls(requests, "cancel", "product_id")
    accepted = (
        first_per_key(cancel_requests, "product_id", *request_order())
        .join(get_active_auction_ids(auctions), "product_id")
        .select("request_id", "auction_id", lit("ACCEPTED").alias("outcome"))
    )
    return cancel_requests.join(accepted, "request_id", "left").fillna(
        {"outcome": "NO_ACTIVE_AUCTION"}
    )


def apply_cancellations(auctions: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancel all active auctions of the products whose cancellation was accepted."""
    accepted = cancellations.filter(is_accepted()).select("product_id", "request_ts")
    return _update_active(
        auctions.join(accepted, "product_id", "left"),
        col("request_ts").isNotNull(),
        {
            "auction_status": lit(CANCELLED),
            "updated_date": col("request_ts"),
            "winning_customer_id": lit(None),
        },
    )


def evaluate_reschedules(requests: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return each reschedule request with its ``outcome`` and, if accepted, the new expiry."""
    reschedules = calls(requests, "reschedule", "product_id", "expire_date")
    has_active_auction = col("auction_id").isNotNull()
    return join_aggregate(
        reschedules, get_active_auction_ids(auctions), "product_id", "left"
    ).withColumns(
        {
            "outcome": when(has_active_auction, "ACCEPTED").otherwise(
                "NO_ACTIVE_AUCTION"
            ),
            "expire_date": when(has_active_auction, round_to_second("expire_date")),
        }
    )


def apply_reschedules(auctions: DataFrame, requests: DataFrame) -> DataFrame:
    """Set each active auction's expiry from its product's latest reschedule; null clears it."""
    reschedules = filter_by_kind(requests, "reschedule").select(
        "request_id",
        "request_ts",
        "product_id",
        round_to_second("expire_date").alias("new_expiry"),
    )
    return _update_active(
        auctions.join(
            last_per_key(reschedules, "product_id", *request_order()),
            "product_id",
            "left",
        ),
        col("request_id").isNotNull(),
        {"expire_date": col("new_expiry")},
    )


def purge_product_auctions(
    auctions: DataFrame, bids: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the auction and bid tables with all rows for ``products`` removed."""
    remaining_auctions = join_aggregate(auctions, products, "product_id", "left_anti")
    remaining_bids = bids.join(
        auctions_of(auctions, products), "auction_id", "left_anti"
    )
    return remaining_auctions.select(auctions.columns), remaining_bids.select(
        bids.columns
    )


def _update_active(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set ``values`` on active auctions matching ``condition``, and drop any joined columns."""
    should_update = has_status(ACTIVE) & condition
    updates = {
        name: when(should_update, value).otherwise(col(name))
        for name, value in values.items()
    }
    return df.withColumns(updates).select(AUCTION_COLUMNS)
