"""Product eligibility for auctions, and the snapshot of eligible products."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when, zeroifnull

from gavelpoint.functions.money import to_money
from gavelpoint.functions.times import timestamp_literal
from gavelpoint.operators.auctions.rules import ACTIVE, Threshold, has_status
from gavelpoint.sources.tables import Tables

NO_PRODUCT_LINE = "(none)"


def product_line() -> Column:
    """Return the ``product_line`` column with nulls replaced by a placeholder."""
    return coalesce("product_line", lit(NO_PRODUCT_LINE)).alias("product_line")


def filter_eligible(products: DataFrame) -> DataFrame:
    """Keep products with a positive price and no sell-end or discontinued date, past or future."""
    return products.filter(
        (col("list_price") > 0)
        & col("sell_end_date").isNull()
        & col("discontinued_date").isNull()
    )


def filter_eligible_at(products: DataFrame, as_of: datetime) -> DataFrame:
    """Keep products with a positive price that were on sale at ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    end_date = least("sell_end_date", "discontinued_date")
    return products.filter(
        (col("list_price") > 0)
        & (col("sell_start_date") <= as_of_ts)
        & (end_date.isNull() | (end_date > as_of_ts))
    )


def get_auction_products(tables: Tables) -> DataFrame:
    """Return the stored snapshot if there is one, otherwise the currently eligible products."""
    if "auction_product" in tables:
        return tables["auction_product"]
    return filter_eligible(tables["product"])


def compute_bid_limits(products: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the bid increment and maximum allowed bid for each product."""
    return products.select(
        "product_id",
        to_money(threshold.increment).alias("increment"),
        threshold.cap(col("list_price")).alias("max_bid"),
    )


def plan_snapshot_actions(
    snapshot: DataFrame, current: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Return each product's refresh action: insert, keep, delete, or retain if it has auctions."""
    auction_counts = auctions.groupBy("product_id").agg(
        count_if(has_status(ACTIVE)).alias("active")
    )
    action = (
        when(col("is_stored").isNull(), "insert")
        .when(col("is_current"), "keep")
        .when(col("active").isNotNull(), "retain")
        .otherwise("delete")
    )
    return (
        snapshot.select("product_id", lit(True).alias("is_stored"))
        .join(
            current.select("product_id", lit(True).alias("is_current")),
            "product_id",
            "full",
        )
        .join(auction_counts, "product_id", "left")
        .select(
            "product_id",
            action.alias("action"),
            zeroifnull("active").alias("active_auctions"),
        )
    )


def merge_snapshot(
    snapshot: DataFrame, current: DataFrame, actions: DataFrame
) -> DataFrame:
    """Apply the inserts and deletes in ``actions`` to the snapshot."""
    deletes = actions.filter(col("action") == "delete")
    inserts = actions.filter(col("action") == "insert")
    return snapshot.join(deletes, "product_id", "left_anti").unionByName(
        current.join(inserts, "product_id", "left_semi")
    )
