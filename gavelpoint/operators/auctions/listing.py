"""Create auctions from listing requests or direct inserts."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gavelpoint.functions.money import to_money
from gavelpoint.functions.times import timestamp_literal, round_to_second, add_duration
from gavelpoint.operators.auctions.lookups import get_active_auction_ids
from gavelpoint.operators.auctions.requests import calls, request_order
from gavelpoint.operators.auctions.rules import ACTIVE
from gavelpoint.operators.ordered import get_max_id, with_sequential_ids
from gavelpoint.operators.relational import first_per_key
from gavelpoint.session import checkpoint
from gavelpoint.sources.schemas import SCHEMAS

LISTING_ARGUMENTS = ("product_id", "initial_bid_price", "expire_date")
# By default, an auction runs for a week and opens at one of these fractions of the list price.
DEFAULT_AUCTION_DURATION = timedelta(days=7)
OPENING_PRICE_RATIO_PURCHASED = Decimal("0.75")
OPENING_PRICE_RATIO_MANUFACTURED = Decimal("0.5")


def get_listing_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated listing requests."""
    return calls(requests, "list", *LISTING_ARGUMENTS)


def with_defaults(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Fill in missing prices and expiries, and add an ``is_eligible`` flag for the product.

    Listings of ineligible products have no default price.
    """
    price_ratio = when(col("make_flag"), OPENING_PRICE_RATIO_MANUFACTURED).otherwise(
        OPENING_PRICE_RATIO_PURCHASED
    )
    default_prices = products.select(
        "product_id", to_money(price_ratio * col("list_price")).alias("default_price")
    )
    expiry = coalesce(
        "expire_date", add_duration("request_ts", DEFAULT_AUCTION_DURATION)
    )
    return (
        listings.join(default_prices, "product_id", "left")
        .withColumns(
            {
                "initial_bid_price": coalesce("initial_bid_price", "default_price"),
                "expire_date": round_to_second(expiry),
                "is_eligible": col("default_price").isNotNull(),
            }
        )
        .drop("default_price")
    )


def evaluate_listings(
    listings: DataFrame, products: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Return each listing with its ``outcome`` and, if accepted, its auction id, price and dates.

    Auction ids referenced only by orphaned ``bids`` count as used, so that a new auction cannot
    inherit those bids.
    """
    filled_listings = with_defaults(listings, products)
    used_ids = auctions.select("auction_id").union(bids.select("auction_id"))
    assigned_ids = _assign_auction_ids(
        filled_listings.filter("is_eligible"), auctions, used_ids, request_order()
    )
    is_accepted = col("auction_id").isNotNull()
    outcome = (
        when(is_accepted, "ACCEPTED")
        .when(col("is_eligible"), "ALREADY_ACTIVE")
        .otherwise("INVALID_PRODUCT")
    )
    return (
        filled_listings.join(assigned_ids, "request_id", "left")
        .withColumns(
            {
                "outcome": outcome,
                "initial_bid_price": when(is_accepted, col("initial_bid_price")),
                "expire_date": when(is_accepted, col("expire_date")),
                "listed_date": when(is_accepted, col("request_ts")),
            }
        )
        .drop("is_eligible")
    )


def validate_auction_inserts(
    inserts: DataFrame, products: DataFrame, auctions: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Apply the auction table's column defaults and validate ``inserts`` in ``request_id`` order.

    Each row gets either an ``auction_id`` or a ``broken_constraint``. Defaults apply only to
    columns missing from ``inserts``, not to explicit nulls.
    """
    filled_inserts = _add_missing_columns(
        inserts, {"listed_date": timestamp_literal(loaded_at), **_column_defaults()}
    )
    known_products = products.select("product_id", lit(True).alias("is_eligible"))
    violation = (
        when(col("product_id").isNull(), "product_id_not_null")
        .when(col("initial_bid_price").isNull(), "initial_bid_price_not_null")
        .when(col("is_eligible").isNull(), "product_id_foreign_key")
    )
    candidates = filled_inserts.join(known_products, "product_id", "left")
    assigned_ids = _assign_auction_ids(
        candidates.filter(violation.isNull()), auctions, auctions, [col("request_id")]
    )
    unique_violation = when(
        col("auction_id").isNull(), "one_active_auction_per_product"
    )
    return (
        candidates.join(assigned_ids, "request_id", "left")
        .withColumns(
            {
                "expire_date": round_to_second("expire_date"),
                "broken_constraint": coalesce(violation, unique_violation),
            }
        )
        .drop("is_eligible")
    )


def to_auction_rows(evaluated: DataFrame) -> DataFrame:
    """Convert the listings or inserts that were assigned an id to the auction table schema."""
    new_auctions = _add_missing_columns(
        evaluated.filter(col("auction_id").isNotNull()), _column_defaults()
    )
    return new_auctions.to(SCHEMAS["auction"])


def _column_defaults() -> dict[str, Column]:
    return {
        "initial_bid_price": to_money(0),
        "expire_date": lit(None).cast("timestamp"),
        "auction_status": lit(ACTIVE),
        "updated_date": lit(None).cast("timestamp"),
        "winning_customer_id": lit(None).cast("long"),
    }


def _add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    missing = {
        name: default for name, default in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing)


def _assign_auction_ids(
    candidates: DataFrame,
    auctions: DataFrame,
    used_ids: DataFrame,
    order: Sequence[Column],
) -> DataFrame:
    """Assign ids above ``used_ids`` to the first candidate per product with no active auction."""
    first_candidates = first_per_key(
        candidates.select("request_id", "request_ts", "product_id"),
        "product_id",
        *order
    )
    accepted = checkpoint(
        first_candidates.join(
            get_active_auction_ids(auctions), "product_id", "left_anti"
        )
    )
    numbered = with_sequential_ids(
        accepted, "auction_id", order, after=get_max_id(used_ids, "auction_id")
    )
    return numbered.select("request_id", "auction_id")
