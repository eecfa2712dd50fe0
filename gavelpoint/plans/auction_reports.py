"""Read-only reports on auctions, bids and pending requests.

``requests`` is the path of a request log to use instead of the one in ``folder``, ``products``
filters a report to those product ids, and ``threshold`` overrides the stored threshold.
"""

import itertools
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gavelpoint.functions.times import timestamp_literal
from gavelpoint.operators.auctions import bidding, insights, listing, lookups
from gavelpoint.operators.auctions.catalogue import (
    get_auction_products,
    compute_bid_limits,
)
from gavelpoint.operators.auctions.replay import COMMAND_KINDS, END_OF_TIME
from gavelpoint.operators.auctions.requests import calls, filter_by_kind, request_order
from gavelpoint.operators.auctions.rules import (
    STORED_THRESHOLD,
    BidRules,
    Stored,
    Threshold,
    require_threshold,
    resolve_threshold,
)
from gavelpoint.operators.ordered import get_max_id, with_sequential_ids
from gavelpoint.operators.relational import union_all
from gavelpoint.plans.ledger import Ledger
from gavelpoint.session import checkpoint
from gavelpoint.sources.output import open_tables

# Default increments and multipliers for compare_bid_rules.
TRIAL_INCREMENTS = (Decimal("0.05"), Decimal("1.00"))
TRIAL_MULTIPLIERS = (Decimal("0.85"), Decimal("1.00"))
# Minimum number of auctions in which two customers must compete to count as linked.
RING_AUCTIONS = 3


def listing_defaults(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the opening price and expiry of each listing request, with defaults applied."""
    tables = Ledger(spark, folder)
    listings = listing.get_listing_requests(tables.log(requests))
    return listing.with_defaults(listings, get_auction_products(tables)).select(
        "request_id", "product_id", "initial_bid_price", "expire_date"
    )


def bid_limits(
    spark: SparkSession, folder: str, threshold: Threshold | Stored = STORED_THRESHOLD
) -> DataFrame:
    """Return the bid increment and maximum bid for each product eligible for auction."""
    tables = open_tables(spark, folder)
    return compute_bid_limits(
        get_auction_products(tables), require_threshold(tables, threshold)
    )


def active_auctions(
    spark: SparkSession, folder: str, products: Sequence[int] | None = None
) -> DataFrame:
    """Return the latest active auction for each product."""
    auctions = open_tables(spark, folder)["auction"]
    return lookups.get_active_auctions(lookups.filter_by_products(auctions, products))


def quote_auctions(
    spark: SparkSession,
    folder: str,
    threshold: Threshold | Stored = STORED_THRESHOLD,
    products: Sequence[int] | None = None,
) -> DataFrame:
    """Return the current price and minimum next bid for each active auction."""
    tables = open_tables(spark, folder)
    auctions = lookups.filter_by_products(tables["auction"], products)
    return lookups.compute_quotes(
        auctions, tables["bid"], require_threshold(tables, threshold)
    )


def check_bids(
    spark: SparkSession,
    folder: str,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
    requests: str | None = None,
) -> DataFrame:
    """Evaluate each bid request independently against the current auction state."""
    tables = Ledger(spark, folder)
    return bidding.evaluate_bids_independently(
        tables.log(requests), tables, resolve_threshold(tables, threshold)
    )


def compare_bid_rules(
    spark: SparkSession,
    folder: str,
    increments: Sequence[Decimal] = TRIAL_INCREMENTS,
    multipliers: Sequence[Decimal] = TRIAL_MULTIPLIERS,
) -> DataFrame:
    """Compare results of the logged bids per threshold, with and without closing at the cap."""
    rules = [
        BidRules(Threshold(increment, multiplier), close_at_cap)
        for increment, multiplier in itertools.product(increments, multipliers)
        for close_at_cap in (True, False)
    ]
    return bidding.compare_rules(open_tables(spark, folder), rules)


def preview_request_outcomes(
    spark: SparkSession,
    folder: str,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
) -> DataFrame:
    """Dry-run the pending requests and count successes and failures by day, kind and reason."""
    ledger = Ledger(spark, folder)
    pending = ledger.undecided(ledger.log(), *COMMAND_KINDS)
    outcomes = ledger.replay(pending, COMMAND_KINDS, ledger.rules(threshold)).outcomes
    return insights.count_outcomes(outcomes)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential bid ids to all bid requests in time order, after the maximum stored id."""
    tables = open_tables(spark, folder)
    bid_requests = checkpoint(calls(tables["auction_request"], "bid"))
    numbered = with_sequential_ids(
        bid_requests, "bid_id", request_order(), get_max_id(tables["bid"], "bid_id")
    )
    return numbered.select("request_id", "bid_id")


def winning_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest bid for each auction, breaking ties by lowest bid id."""
    return lookups.get_top_bids(open_tables(spark, folder)["bid"]).select(
        "auction_id", "bid_id", "customer_id", "bid_amount", "bid_date"
    )


def auction_status(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    products: Sequence[int] | None = None,
) -> DataFrame:
    """Return the status, winner and expiry of all auctions for ``products``.

    Defaults to the products referenced by status requests.
    """
    tables = Ledger(spark, folder)
    auctions = lookups.filter_by_products(tables["auction"], products)
    if products is None:
        requested_products = lookups.get_requested_products(
            tables.log(requests), "status"
        )
        auctions = lookups.auctions_of(auctions, requested_products)
    return auctions.select(
        "auction_id",
        "product_id",
        "auction_status",
        "winning_customer_id",
        "expire_date",
    )


def active_bids(
    spark: SparkSession, folder: str, products: Sequence[int] | None = None
) -> DataFrame:
    """Return all bids on each product's active auction."""
    tables = open_tables(spark, folder)
    active_ids = lookups.get_active_auction_ids(
        lookups.filter_by_products(tables["auction"], products)
    )
    return (
        tables["bid"]
        .join(active_ids, "auction_id")
        .select(
            "bid_id",
            "product_id",
            "auction_id",
            "customer_id",
            "bid_amount",
            "bid_date",
        )
    )


def highest_active_bid(
    spark: SparkSession, folder: str, products: Sequence[int] | None = None
) -> DataFrame:
    """Return the highest bid on each product's active auction, or null if it has no bids."""
    tables = open_tables(spark, folder)
    active_ids = lookups.get_active_auction_ids(
        lookups.filter_by_products(tables["auction"], products)
    )
    return lookups.with_highest_bid(active_ids, tables["bid"]).select(
        "product_id", "auction_id", "highest_bid"
    )


def latest_active_bid(
    spark: SparkSession, folder: str, products: Sequence[int] | None = None
) -> DataFrame:
    """Return the most recent bid on each product's active auction."""
    tables = open_tables(spark, folder)
    active_ids = lookups.get_active_auction_ids(
        lookups.filter_by_products(tables["auction"], products)
    )
    return (
        lookups.get_latest_bids(lookups.bids_on(tables["bid"], active_ids))
        .join(active_ids, "auction_id")
        .select(
            "product_id",
            "auction_id",
            "bid_id",
            "customer_id",
            "bid_amount",
            "bid_date",
        )
    )


def answer_bid_lookups(
    spark: SparkSession,
    folder: str,
    requests: str | None = None,
    products: Sequence[int] | None = None,
    as_of: datetime | None = None,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
) -> DataFrame:
    """Return the active auction's expiry and bids as of each status request.

    Pending requests are replayed up to each lookup. If ``as_of`` is set, each product is instead
    looked up once, after all requests up to and including that timestamp. No row is returned for a
    product without an active auction, or for a lookup that precedes an already applied request.
    """
    ledger = Ledger(spark, folder)
    request_log = ledger.log(requests)
    is_settle = col("kind") == "settle"
    pending, status_requests = ledger.undecided(
        request_log, *COMMAND_KINDS
    ), filter_by_kind(request_log, "status")
    if as_of is not None:
        pending = pending.filter(col("request_ts") <= timestamp_literal(as_of))
        product_ids = union_all(
            df.select("product_id") for df in (ledger["auction"], pending)
        )
        as_of_columns = {
            "request_ts": timestamp_literal(as_of),
            "request_id": lit(END_OF_TIME),
        }
        status_requests = product_ids.distinct().withColumns(
            as_of_columns | {"kind": lit("status")}
        )
    product_requests = lookups.filter_by_products(
        union_all([pending.filter(~is_settle), status_requests]), products
    )
    results = ledger.look_up(
        union_all([product_requests, pending.filter(is_settle)]), threshold
    )
    return results.drop("product_id" if as_of is None else "request_id")


def bid_history(
    spark: SparkSession, folder: str, requests: str | None = None
) -> DataFrame:
    """Return the customer's bids in each history request's time range.

    Each request covers either all auctions or only active ones.
    """
    tables = Ledger(spark, folder)
    return lookups.get_requested_history(
        tables.log(requests), tables["auction"], tables["bid"]
    )


def auction_results(spark: SparkSession, folder: str) -> DataFrame:
    """Report sell-through and revenue against list price by month, product line and make flag."""
    tables = open_tables(spark, folder)
    return insights.monthly_results(tables["auction"], tables["bid"], tables["product"])


def bidder_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each bidder's activity, auctions won, amount owed and amount committed."""
    tables = open_tables(spark, folder)
    return insights.bidder_statements(tables["bid"], tables["auction"])


def daily_auction_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and value of open auctions as of each past day."""
    tables = open_tables(spark, folder)
    return insights.daily_open_auctions(tables["auction"], tables["bid"])


def relisting_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing count and opening price change per run of listings; a sale ends a run."""
    return insights.listing_runs(open_tables(spark, folder)["auction"])


def bidder_rings(
    spark: SparkSession, folder: str, min_auctions: int = RING_AUCTIONS
) -> DataFrame:
    """Find groups of customers who repeatedly bid against each other (possible shill bidding)."""
    return insights.find_bidder_rings(open_tables(spark, folder)["bid"], min_auctions)
