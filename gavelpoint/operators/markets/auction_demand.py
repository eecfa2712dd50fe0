"""Auction revenue by the winner's city, as an additional demand signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from gavelpoint.functions.money import total
from gavelpoint.operators.auctions.lookups import with_highest_bid
from gavelpoint.operators.auctions.rules import SOLD, has_status
from gavelpoint.operators.markets.sales import (
    INDIVIDUAL,
    ONLINE,
    CITY_KEY,
    assign_channels,
    shipped_sales,
)
from gavelpoint.operators.relational import join_aggregate, union_all
from gavelpoint.sources.tables import Tables


def online_and_auction_sales(tables: Tables, addresses: DataFrame) -> DataFrame:
    """Aggregate online sales by shipping city and individual customers' auction wins by home city.

    A winner's lowest registered address id is used as their home address, so each sale counts once.
    """
    wins_by_customer = (
        with_highest_bid(tables["auction"].filter(has_status(SOLD)), tables["bid"])
        .filter(col("highest_bid").isNotNull())
        .groupBy(col("winning_customer_id").alias("customer_id"))
        .agg(count("*").alias("wins"), F.sum("highest_bid").alias("revenue"))
    )
    home_addresses = (
        tables["business_entity_address"]
        .groupBy(col("business_entity_id").alias("entity_id"))
        .agg(F.min("address_id").alias("address_id"))
    )
    winners = join_aggregate(
        assign_channels(wins_by_customer, tables, [INDIVIDUAL]),
        home_addresses,
        "entity_id",
    )
    auction_sales = winners.join(addresses, "address_id").select(
        *CITY_KEY, "wins", "revenue"
    )
    online_sales = shipped_sales(tables, addresses, [ONLINE]).select(
        *CITY_KEY, "sub_total"
    )
    return (
        union_all([online_sales, auction_sales])
        .groupBy(*CITY_KEY)
        .agg(
            total("sub_total").alias("online_sales"),
            zeroifnull(F.sum("wins")).alias("auctions_won"),
            total("revenue").alias("auction_sales"),
        )
    )
