"""Price, product and bidder analytics over the auction and bid history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from gavelpoint.functions.money import to_money, coalesce_zero, total
from gavelpoint.functions.times import utc_date, utc_month
from gavelpoint.operators.auctions.catalogue import product_line
from gavelpoint.operators.auctions.lookups import (
    bid_order,
    get_top_bids,
    with_highest_bid,
)
from gavelpoint.operators.auctions.rules import ACTIVE, EXPIRED, SOLD, has_status
from gavelpoint.operators.components import connected_components
from gavelpoint.operators.ordered import with_preceding_count, with_preceding_max
from gavelpoint.operators.relational import join_aggregate, union_all
from gavelpoint.session import checkpoint


def monthly_results(
    auctions: DataFrame, bids: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sell-through and revenue by listing month, product line and make flag."""
    is_sale = has_status(SOLD) & col("highest_bid").isNotNull()
    return (
        with_highest_bid(auctions, bids)
        .join(products, "product_id")
        .groupBy(
            utc_month("listed_date").alias("listed_month"), product_line(), "make_flag"
        )
        .agg(
            count("*").alias("auction_count"),
            count_if(has_status(SOLD)).alias("sold_count"),
            count_if(has_status(EXPIRED)).alias("expired_count"),
            F.sum("bid_count").alias("bid_count"),
            total("highest_bid", is_sale).alias("revenue"),
            total("initial_bid_price", is_sale).alias("opening_value"),
            total("list_price", is_sale).alias("list_value"),
        )
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count requests by UTC day, kind and outcome."""
    return outcomes.groupBy(
        utc_date("request_ts").alias("request_day"), "kind", "outcome"
    ).agg(count("*").alias("request_count"))


def bidder_statements(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Summarize each bidder's activity, wins and leading bids on active auctions."""
    join_keys = ["auction_id", "customer_id"]
    winners = auctions.filter(has_status(SOLD)).select(
        "auction_id",
        col("winning_customer_id").alias("customer_id"),
        lit(True).alias("won"),
    )
    leaders = (
        get_top_bids(bids.drop("bid_date"))
        .join(auctions.filter(has_status(ACTIVE)), "auction_id", "left_semi")
        .select(*join_keys, lit(True).alias("leads"))
    )
    return (
        bids.groupBy(join_keys)
        .agg(
            count("*").alias("bids"),
            F.max("bid_date").alias("latest"),
            F.max("bid_amount").alias("own_highest"),
        )
        .join(winners, join_keys, "left")
        .join(leaders, join_keys, "left")
        .groupBy("customer_id")
        .agg(
            F.sum("bids").alias("bid_count"),
            count("*").alias("auction_count"),
            F.max("latest").alias("last_bid_date"),
            count("won").alias("won_count"),
            total("own_highest", col("won")).alias("won_amount"),
            count("leads").alias("leading_count"),
            total("own_highest", col("leads")).alias("leading_amount"),
        )
    )


def daily_open_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Count the auctions open at the end of each day and value them at that day's prices.

    An auction emits a delta on the day it opens, on each day it receives bids and on the day it
    closes, rather than a row for every day it is open. The deltas are aggregated by day, so the
    running total only has to process the daily sums.
    """
    open_intervals = auctions.select(
        "auction_id",
        "initial_bid_price",
        "auction_status",
        utc_date("listed_date").alias("opens"),
        when(~has_status(ACTIVE), utc_date("updated_date")).alias("closes"),
    ).filter(has_status(ACTIVE) | (col("closes") > col("opens")))
    opening_deltas = open_intervals.select(
        col("opens").alias("starts"),
        "closes",
        lit(1).alias("auctions"),
        col("initial_bid_price").alias("value"),
    )

    auction_window = Window.partitionBy("auction_id").orderBy("day")
    previous_max = F.max("top").over(
        auction_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    price_delta = greatest("top", "before") - coalesce("before", "initial_bid_price")
    bid_deltas = (
        bids.groupBy("auction_id", utc_date("bid_date").alias("day"))
        .agg(F.max("bid_amount").alias("top"))
        .withColumn("before", previous_max)
        .join(open_intervals, "auction_id")
        .filter(col("closes").isNull() | (col("day") < col("closes")))
        .select(
            greatest("day", "opens").alias("starts"),
            "closes",
            col("before").isNull().cast("int").alias("with_bids"),
            price_delta.alias("value"),
        )
    )

    signed_boundaries = stack(lit(2), "starts", lit(1), "closes", lit(-1))
    deltas = (
        union_all([opening_deltas, bid_deltas])
        .select(
            "auctions",
            "with_bids",
            "value",
            signed_boundaries.alias("book_day", "sign"),
        )
        .filter(col("book_day").isNotNull())
    )
    listing_day = unix_date(utc_date("listed_date"))
    date_spine = auctions.agg(
        explode(sequence(F.min(listing_day), F.max(listing_day))).alias("day")
    ).select(
        date_from_unix_date("day").alias("book_day"), lit(True).alias("is_reported")
    )

    def running_total(delta_column: str) -> Column:
        signed_delta = when(col("sign") > 0, col(delta_column)).otherwise(
            -col(delta_column)
        )
        return F.sum(F.sum(signed_delta)).over(Window.orderBy("book_day"))

    return (
        union_all([deltas, date_spine])
        .groupBy("book_day")
        .agg(
            zeroifnull(running_total("auctions")).alias("open_auctions"),
            zeroifnull(running_total("with_bids")).alias("auctions_with_bids"),
            coalesce_zero(running_total("value")).alias("book_value"),
            bool_or("is_reported").alias("is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def listing_runs(auctions: DataFrame) -> DataFrame:
    """Split each product's ordered listings into runs after every sale; return one row per run."""
    order = [unix_micros("listed_date"), col("auction_id")]
    price_column = "initial_bid_price"
    sort_key = struct(*order)
    return (
        with_preceding_count(
            auctions, "sales_before", has_status(SOLD), "product_id", order
        )
        .groupBy(
            "product_id", (col("sales_before") + 1).cast("int").alias("run_number")
        )
        .agg(
            count("*").alias("listings"),
            F.min("listed_date").alias("first_listed"),
            F.max("listed_date").alias("last_listed"),
            to_money(
                max_by(price_column, sort_key) - min_by(price_column, sort_key)
            ).alias("opening_change"),
            bool_or(has_status(SOLD)).alias("sold"),
        )
    )


def find_bidder_rings(bids: DataFrame, min_auctions: int) -> DataFrame:
    """Find bidder rings as the connected components of a graph of customers.

    Two customers share an edge if they bid consecutively in at least ``min_auctions`` auctions.
    Only consecutive bids are paired, so an auction produces no more pairs than it has bids.
    """
    bidder = col("customer_id")
    previous_bidder = col("previous.customer_id")
    bid_struct = struct(*bid_order(), "customer_id")
    edges = checkpoint(
        with_preceding_max(bids, "previous", bid_struct, "auction_id", bid_order())
        .filter(bidder != previous_bidder)
        .groupBy(
            least(bidder, previous_bidder).alias("one"),
            greatest(bidder, previous_bidder).alias("other"),
        )
        .agg(count_distinct("auction_id").alias("auctions"))
        .filter(col("auctions") >= min_auctions)
        .drop("auctions")
    )
    members = connected_components(edges).toDF("customer_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    degrees = (
        edges.select(explode(array("one", "other")).alias("customer_id"))
        .groupBy("customer_id")
        .agg(count("*").alias("link_count"))
    )
    return join_aggregate(
        members.join(degrees, "customer_id"), ring_sizes, "ring_id"
    ).select("customer_id", "ring_id", "ring_size", "link_count")
