"""Bid evaluation outside the replay: independently, under other rule sets, or as direct inserts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from gavelpoint.functions.money import MULTIPLIER, to_money, coalesce_zero
from gavelpoint.functions.times import timestamp_literal
from gavelpoint.operators.auctions.catalogue import (
    get_auction_products,
    compute_bid_limits,
)
from gavelpoint.operators.auctions.lookups import (
    current_price,
    get_active_auctions,
    with_highest_bid,
)
from gavelpoint.operators.auctions.replay import (
    Calls,
    open_auctions,
    simulate_rule_sets,
)
from gavelpoint.operators.auctions.requests import calls
from gavelpoint.operators.auctions.rules import (
    DEFAULT_THRESHOLD,
    BidRules,
    Threshold,
    error_code,
    is_accepted,
)
from gavelpoint.operators.constraints import with_foreign_key_violation
from gavelpoint.operators.relational import join_aggregate
from gavelpoint.session import checkpoint
from gavelpoint.sources.tables import Tables


def evaluate_bids_independently(
    requests: DataFrame, tables: Tables, threshold: Threshold | None
) -> DataFrame:
    """Evaluate each bid request against the stored state, ignoring all other requests."""
    effective_threshold = threshold or DEFAULT_THRESHOLD
    active_auctions = with_highest_bid(
        get_active_auctions(tables["auction"]), tables["bid"]
    ).select(
        "product_id",
        "expire_date",
        effective_threshold.next_bid(current_price()).alias("minimum"),
    )
    bid_limits = compute_bid_limits(
        get_auction_products(tables), effective_threshold
    ).join(active_auctions, "product_id", "left")
    known_customers = tables["sales_customer"].select(
        "customer_id", lit(True).alias("is_known")
    )
    bid_amount = coalesce("bid_amount", "minimum")
    outcome = (
        when(lit(threshold is None), "THRESHOLD_MISSING")
        .when(col("max_bid").isNull(), "INVALID_PRODUCT")
        .when(col("minimum").isNull(), "NO_ACTIVE_AUCTION")
        .when(col("expire_date") <= col("request_ts"), "EXPIRED")
        .when(bid_amount < col("minimum"), "TOO_LOW")
        .when(col("is_known").isNull(), "UNKNOWN_CUSTOMER")
        .otherwise("ACCEPTED")
    )
    bid_requests = calls(requests, "bid", "product_id", "customer_id", "bid_amount")
    return (
        join_aggregate(bid_requests, bid_limits, "product_id", "left")
        .join(known_customers, "customer_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "outcome",
            error_code().alias("error_code"),
            when(is_accepted(), to_money(least(bid_amount, "max_bid"))).alias(
                "stored_amount"
            ),
            (is_accepted() & (bid_amount > col("max_bid"))).alias("capped"),
        )
    )


def validate_bid_inserts(
    requests: DataFrame, auctions: DataFrame, customers: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Map each bid request to its product's latest auction and flag any ``broken_constraint``.

    A missing amount defaults to 0 and the date is set to ``loaded_at``. Bidding rules do not apply.
    """
    latest_auctions = auctions.groupBy("product_id").agg(
        F.max("auction_id").alias("auction_id")
    )
    bid_requests = calls(requests, "bid", "product_id", "customer_id", "bid_amount")
    bids = join_aggregate(bid_requests, latest_auctions, "product_id", "left")
    violation = (
        when(col("auction_id").isNull(), "auction_id_foreign_key")
        .when(col("customer_id").isNull(), "customer_id_not_null")
        .otherwise(col("broken_constraint"))
    )
    defaults = {
        "bid_amount": coalesce("bid_amount", to_money(0)),
        "bid_date": timestamp_literal(loaded_at),
    }
    checked_bids = with_foreign_key_violation(bids, customer_id=customers)
    return checked_bids.withColumns(defaults | {"broken_constraint": violation})


def compare_rules(tables: Tables, rule_sets: Sequence[BidRules]) -> DataFrame:
    """Return the accepted bid count, capped auction count and sum of new top bids per rule set."""
    rule_params = array(
        *(
            struct(
                to_money(rules.threshold.increment).alias("increment"),
                lit(rules.threshold.multiplier).cast(MULTIPLIER).alias("multiplier"),
                lit(rules.close_at_cap).alias("close_at_cap"),
            )
            for rules in rule_sets
        )
    )
    rule_set_idx = col("rule_set").cast("int")
    cap = array(*(rules.threshold.cap(col("list_price")) for rules in rule_sets))[
        rule_set_idx
    ]
    products = get_auction_products(tables)
    bid_requests = Calls.of(
        tables["auction_request"], ["bid"], products, tables["sales_customer"]
    )
    active_auctions = checkpoint(open_auctions(tables["auction"], tables["bid"]))
    metrics = (
        simulate_rule_sets(rule_sets, bid_requests, active_auctions, products)
        .groupBy("rule_set", "product_id", "auction_id")
        .agg(count("*").alias("bids"), F.max("amount").alias("top_bid"))
        .join(products, "product_id")
        .groupBy("rule_set")
        .agg(
            F.sum("bids").alias("bids"),
            count_if(col("top_bid") == cap).alias("capped"),
            F.sum("top_bid").alias("top_bids"),
        )
    )
    all_rule_sets = products.sparkSession.range(len(rule_sets), numPartitions=1).toDF(
        "rule_set"
    )
    return (
        all_rule_sets.withColumn("terms", rule_params[rule_set_idx])
        .join(metrics, "rule_set", "left")
        .select(
            "terms.*",
            zeroifnull("bids").alias("accepted_bids"),
            zeroifnull("capped").alias("capped_auctions"),
            coalesce_zero("top_bids").alias("top_bid_total"),
        )
    )
