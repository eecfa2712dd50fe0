"""Data quality checks for stored auctions and bids that violate the auction rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gavelpoint.functions.money import try_to_money
from gavelpoint.operators.auctions.catalogue import compute_bid_limits
from gavelpoint.operators.auctions.lookups import (
    bid_order,
    current_price,
    with_highest_bid,
)
from gavelpoint.operators.auctions.rules import (
    ACTIVE,
    EXPIRED,
    SOLD,
    STATUSES,
    Threshold,
    has_status,
)
from gavelpoint.operators.constraints import find_orphans
from gavelpoint.operators.ordered import with_preceding_max
from gavelpoint.operators.relational import (
    explode_matching_labels,
    labelled_union,
    union_all,
)


def find_foreign_key_violations(
    auctions: DataFrame, bids: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per ``foreign_key`` violation, with its ``row_id`` and ``missing_id``."""
    tables = {"auction": auctions, "bid": bids}
    foreign_keys = [
        ("auction", "product_id", products, "product_id"),
        ("auction", "winning_customer_id", customers, "customer_id"),
        ("bid", "auction_id", auctions, "auction_id"),
        ("bid", "customer_id", customers, "customer_id"),
    ]
    violations = {
        f"{name}.{column}": find_orphans(
            tables[name], f"{name}_id", column, parent_df, parent_key
        )
        for name, column, parent_df, parent_key in foreign_keys
    }
    return labelled_union("foreign_key", violations)


def find_products_with_multiple_active_auctions(auctions: DataFrame) -> DataFrame:
    """Return products with multiple active auctions, with the auction count and id range."""
    return (
        auctions.filter(has_status(ACTIVE))
        .groupBy("product_id")
        .agg(
            count("*").alias("active_count"),
            F.min("auction_id").alias("first_auction_id"),
            F.max("auction_id").alias("last_auction_id"),
        )
        .filter(col("active_count") > 1)
    )


def find_auction_violations(
    auctions: DataFrame,
    bids: DataFrame,
    products: DataFrame,
    thresholds: Sequence[Threshold],
) -> DataFrame:
    """Return one row per auction and violated ``rule``.

    If there is not exactly one threshold, this is reported in a row with a null ``auction_id``
    and the bid cap checks are skipped.
    """
    cap = col("max_bid")
    opening_price = col("initial_bid_price")
    rules = {
        "zero_opening_price": opening_price == 0,
        "unknown_status": ~col("auction_status").isin(*STATUSES),
    }
    if len(thresholds) != 1:
        rule_name = "threshold_not_unique" if thresholds else "threshold_missing"
        threshold_violation = auctions.sparkSession.range(1).select(
            lit(rule_name).alias("rule")
        )
        violations = explode_matching_labels(auctions, "rule", rules).select(
            "rule", "auction_id"
        )
        return union_all([violations, threshold_violation])

    (threshold,) = thresholds
    rules |= {
        "cap_below_first_bid": cap < threshold.next_bid(opening_price),
        "cap_below_next_bid": has_status(ACTIVE)
        & (cap < threshold.next_bid(current_price())),
        "active_at_cap": has_status(ACTIVE) & (current_price() >= cap),
    }
    bid_limits = compute_bid_limits(products, threshold)
    priced_auctions = with_highest_bid(auctions, bids).join(
        bid_limits, "product_id", "left"
    )
    return explode_matching_labels(priced_auctions, "rule", rules).select(
        "rule", "auction_id"
    )


def find_bid_violations(
    bids: DataFrame, auctions: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return violations for stored bids that were below the minimum at bid time or after expiry."""
    min_bid = threshold.next_bid(current_price())
    rules = {
        "bid_below_minimum": col("bid_amount") < min_bid,
        "bid_after_expiry": col("bid_date") >= col("expire_date"),
    }
    history = with_preceding_max(
        bids, "highest_bid", col("bid_amount"), "auction_id", bid_order()
    )
    return explode_matching_labels(
        history.join(auctions, "auction_id"), "rule", rules
    ).select(
        "rule", "bid_id", "auction_id", try_to_money(min_bid).alias("required_minimum")
    )


def find_settlement_violations(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return one row per inconsistency between an auction's stored result and its stored bids."""
    winners = auctions.select(
        "auction_id",
        col("winning_customer_id").alias("customer_id"),
        lit(True).alias("wins"),
    )
    highest_bids = (
        bids.groupBy("auction_id", "customer_id")
        .agg(F.max("bid_amount").alias("own_highest"))
        .join(winners, ["auction_id", "customer_id"], "left")
        .groupBy("auction_id")
        .agg(
            F.max("own_highest").alias("highest_bid"),
            F.max(when(col("wins"), col("own_highest"))).alias("winners_highest"),
        )
    )
    has_bids = col("highest_bid").isNotNull()
    winner_has_highest_bid = col("winners_highest").eqNullSafe(col("highest_bid"))
    rules = {
        "sold_without_bids": has_status(SOLD) & ~has_bids,
        "expired_with_bids": has_status(EXPIRED) & has_bids,
        "wrong_winner": has_status(SOLD) & ~winner_has_highest_bid,
        "winner_without_sale": ~has_status(SOLD)
        & col("winning_customer_id").isNotNull(),
    }
    return explode_matching_labels(
        auctions.join(highest_bids, "auction_id", "left"), "rule", rules
    ).select("rule", "auction_id", "highest_bid")
