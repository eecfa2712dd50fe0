"""Track each auction's leading bid as bids arrive. Only a strictly higher bid takes the lead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, struct, when

from gavelpoint.operators.auctions.lookups import bid_order
from gavelpoint.operators.ordered import with_preceding_max
from gavelpoint.operators.relational import last_per_key

LEAD_COLUMNS = ["auction_id", "customer_id", "bid_amount"]


def find_lead_changes(bids: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the bids that take the lead, with the ``former`` leading bid (null for a first bid).

    ``leaders`` holds each auction's leading bid prior to ``bids``.
    """
    lead = struct("customer_id", "bid_amount")
    ranking_key = struct(
        "bid_amount", *map(bitwise_not, bid_order()), lead.alias("lead")
    )
    stored_lead = col("stored")
    batch_lead = col("best.lead")
    has_changed = stored_lead.isNull() | (
        batch_lead.bid_amount > stored_lead.bid_amount
    )
    previous_lead = when(has_changed, batch_lead).otherwise(stored_lead)
    return (
        with_preceding_max(bids, "best", ranking_key, "auction_id", bid_order())
        .join(leaders.select("auction_id", lead.alias("stored")), "auction_id", "left")
        .select("bid_id", *LEAD_COLUMNS, previous_lead.alias("former"))
        .filter(col("former").isNull() | (col("bid_amount") > col("former.bid_amount")))
    )


def filter_outbid_events(lead_changes: DataFrame) -> DataFrame:
    """Return the lead changes in which a different customer is outbid."""
    return lead_changes.filter(col("customer_id") != col("former.customer_id")).select(
        "bid_id",
        "auction_id",
        "bid_amount",
        col("former.customer_id").alias("outbid_customer_id"),
        col("former.bid_amount").alias("outbid_amount"),
    )


def get_latest_leaders(lead_changes: DataFrame) -> DataFrame:
    """Return the final leading bid for each auction in ``lead_changes``."""
    return last_per_key(lead_changes.select(LEAD_COLUMNS), "auction_id", "bid_amount")
