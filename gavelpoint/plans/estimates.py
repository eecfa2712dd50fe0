"""Approximate reports that trade a small, bounded error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from gavelpoint.operators import estimates
from gavelpoint.operators.auctions.catalogue import product_line
from gavelpoint.operators.auctions.requests import filter_by_kind
from gavelpoint.operators.markets.sales import (
    HOME_COUNTRY,
    ONLINE,
    get_addresses,
    shipped_sales,
)
from gavelpoint.sources.output import open_tables

HEAVY_SHARE = 0.001


def approx_buyers(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Estimate the number of distinct online customers at city, state and country level."""
    tables = open_tables(spark, folder)
    return estimates.estimate_buyers_by_area(
        shipped_sales(tables, get_addresses(tables, country), [ONLINE])
    )


def approx_order_values(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Estimate order value quantiles by state and channel, to show if outliers drive a ranking."""
    tables = open_tables(spark, folder)
    orders = shipped_sales(
        tables, get_addresses(tables, country), orders=tables["sales_order_header"]
    )
    return estimates.estimate_order_quantiles(orders, "state", "channel")


def approx_heavy_traffic(
    spark: SparkSession, folder: str, share: float = HEAVY_SHARE
) -> DataFrame:
    """Find products and customers with at least ``share`` of bid requests, duplicates included."""
    bid_requests = filter_by_kind(open_tables(spark, folder)["auction_request"], "bid")
    column_by_role = {"product": "product_id", "customer": "customer_id"}
    return estimates.find_heavy_hitters(bid_requests, column_by_role, share)


def approx_weekly_bidders(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Estimate distinct bidders per product line and day over a rolling window of ``days`` days."""
    tables = open_tables(spark, folder)
    auction_products = tables["auction"].join(tables["product"], "product_id")
    bids = tables["bid"].join(
        auction_products.select("auction_id", product_line()), "auction_id"
    )
    return estimates.estimate_rolling_bidders(bids, "product_line", days)
