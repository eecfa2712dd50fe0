"""Jobs that modify the auction dataset.

``folder`` holds the input tables and is read-only. Results are written to ``output``, and a job
resumes from any earlier results there; if omitted, a new folder under ``spark.checkpoint.dir`` is
used. ``requests`` selects a request log other than the one in ``folder``.
``threshold`` overrides the stored threshold for this run only.
"""

import logging
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gavelpoint.operators.auctions import (
    bidding,
    catalogue,
    closing,
    listing,
    lookups,
    repairs,
)
from gavelpoint.operators.auctions.lookups import (
    get_requested_products,
    with_highest_bid,
)
from gavelpoint.operators.auctions.replay import COMMAND_KINDS, PRODUCT_KINDS
from gavelpoint.operators.auctions.requests import validate_requests
from gavelpoint.operators.auctions.rules import (
    DEFAULT_THRESHOLD,
    STORED_THRESHOLD,
    Stored,
    Threshold,
    is_accepted,
    require_threshold,
    seed_threshold,
    get_effective_thresholds,
)
from gavelpoint.operators.constraints import require_primary_key
from gavelpoint.operators.ordered import get_max_id, with_sequential_ids
from gavelpoint.operators.relational import labelled_union
from gavelpoint.plans.ledger import Ledger, build_replay_changes, build_outcome_change
from gavelpoint.session import checkpoint
from gavelpoint.sources.batches import DEFAULT_BATCHES, split_into_batches
from gavelpoint.sources.output import Append, Replace
from gavelpoint.sources.schemas import BID_COLUMNS
from gavelpoint.sources.tables import empty_table

logger = logging.getLogger(__name__)

# Default timestamps for the jobs.
SETTLEMENT_TIME = datetime(2025, 1, 7, 23, 59, 59, 600_000, tzinfo=UTC)
LOAD_TIME = datetime(2025, 1, 22, tzinfo=UTC)
FIRST_SNAPSHOT_TIME = datetime(2024, 7, 1, tzinfo=UTC)
REPAIR_TIME = datetime(2025, 1, 1, tzinfo=UTC)

BID_OUTCOME = ["request_id", "outcome", "error_code", "auction_id", "stored_amount"]


def setup_auction_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create or reset the dataset: eligible products, no auctions or bids, the default threshold.

    Fails before writing if a product id is null or duplicated. Returns each table's row count.
    """
    ledger = Ledger(spark, output, folder)
    snapshot = catalogue.filter_eligible(ledger["product"])
    require_primary_key(snapshot, "product_id")
    tables = {
        "auction_product": snapshot,
        "auction": empty_table(spark, "auction"),
        "bid": empty_table(spark, "bid"),
        "threshold": seed_threshold(empty_table(spark, "threshold")),
    }
    ledger.commit({name: Replace(df) for name, df in tables.items()}, reset=True)

    def summarise_table(name: str) -> DataFrame:
        setting_cols = ledger[name].columns if name == "threshold" else []
        return ledger[name].agg(
            count("*").alias("row_count"),
            *(F.max(column).alias(column) for column in setting_cols),
        )

    return labelled_union(
        "table_name", {name: summarise_table(name) for name in tables}
    )


def eligible_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``auction_product`` snapshot with the products eligible for auction."""
    ledger = Ledger(spark, output, folder)
    ledger.commit(
        {"auction_product": Replace(catalogue.filter_eligible(ledger["product"]))}
    )
    return ledger["auction_product"]


def refresh_product_snapshot(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_snapshot: datetime = FIRST_SNAPSHOT_TIME,
) -> DataFrame:
    """Merge catalogue changes into the product snapshot, keeping products referenced by auctions.

    If no snapshot exists, one is first created as of ``first_snapshot``. Returns the action taken
    for each product.
    """
    ledger = Ledger(spark, output, folder)
    if "auction_product" not in ledger:
        initial_products = catalogue.filter_eligible_at(
            ledger["product"], first_snapshot
        )
        ledger.commit({"auction_product": Replace(initial_products)})
    snapshot = ledger["auction_product"]
    current = catalogue.filter_eligible(ledger["product"])
    actions = checkpoint(
        catalogue.plan_snapshot_actions(snapshot, current, ledger["auction"])
    )
    merged = catalogue.merge_snapshot(snapshot, current, actions)
    ledger.commit({"auction_product": Replace(merged)})
    return actions


def ingest_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Deduplicate the raw log, load valid requests into ``valid_request`` and quarantine the rest.

    Valid requests are partitioned by day. Previously loaded requests are skipped. Returns the
    ``last_load`` table: every request in this log with its validation result and delivery count.
    """
    ledger = Ledger(spark, output, folder)
    validated = checkpoint(validate_requests(ledger.log(requests)))
    is_valid = col("verdict") == "VALID"

    def filter_new_requests(table: str, df: DataFrame) -> DataFrame:
        if table in ledger:
            date_range = validated.agg(
                F.min("request_day"), F.max("request_day")
            ).first()
            existing = ledger[table].filter(
                col("request_day").between(*map(lit, date_range))
            )
            df = df.join(existing, "request_id", "left_anti")
        return df.drop("deliveries")

    valid = filter_new_requests("valid_request", validated.filter(is_valid))
    report = validated.select(
        "request_id", "kind", "request_day", "deliveries", "verdict"
    )
    changes = {
        "valid_request": Append(
            valid.hint("rebalance", "request_day"), ["request_day"]
        ),
        "quarantined_request": Append(
            filter_new_requests("quarantined_request", validated.filter(~is_valid))
        ),
        "last_load": Replace(report),
    }
    ledger.commit(changes)
    return ledger["last_load"]


def add_listings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """List products for auction, rejecting those that are ineligible or have an active auction.

    Returns every listing request's outcome and, if accepted, its auction's id, price and dates.
    """
    ledger = Ledger(spark, output, folder)
    pending = listing.get_listing_requests(
        ledger.undecided(ledger.log(requests), "list")
    )
    bids = ledger["bid"] if "bid" in ledger else empty_table(spark, "bid")
    products = catalogue.get_auction_products(ledger)
    outcomes = checkpoint(
        listing.evaluate_listings(pending, products, ledger["auction"], bids)
    )
    new_auctions = listing.to_auction_rows(outcomes)
    ledger.commit(
        {"auction": Append(new_auctions)} | build_outcome_change(outcomes, kind="list")
    )
    return ledger.outcomes("list").select(
        "request_id",
        "outcome",
        "auction_id",
        "initial_bid_price",
        "expire_date",
        when(is_accepted(), col("request_ts")).alias("listed_date"),
    )


def append_rows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert listing requests directly into the auction table, with no default price or expiry.

    The first run copies the input table. Rows that violate a constraint go to ``refused_row``.
    Returns the auction table.
    """
    ledger = Ledger(spark, output, folder)
    pending = listing.get_listing_requests(
        ledger.undecided(ledger.log(requests), "list")
    )
    products = catalogue.get_auction_products(ledger)
    validated = checkpoint(
        listing.validate_auction_inserts(
            pending, products, ledger["auction"], loaded_at
        )
    )
    is_rejected = col("broken_constraint").isNotNull()
    outcome = when(is_rejected, "REFUSED").otherwise("ACCEPTED")
    rejected = validated.filter(is_rejected).select(
        *pending.columns, "broken_constraint"
    )
    new_auctions = listing.to_auction_rows(validated)
    exists_in_output = "auction" in ledger.paths
    auction_change = (
        Append(new_auctions)
        if exists_in_output
        else Replace(ledger["auction"].unionByName(new_auctions))
    )
    changes = {"auction": auction_change, "refused_row": Append(rejected)}
    ledger.commit(
        changes | build_outcome_change(validated, kind="insert", outcome=outcome)
    )
    return ledger["auction"]


def append_bids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert bid requests directly as bids on each product's latest auction, regardless of status.

    Only foreign keys are validated; rows that violate one go to ``refused_bid``. Valid rows get
    consecutive ids in ``request_id`` order. Returns the bid table.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), "bid")
    customers = ledger["sales_customer"]
    validated = checkpoint(
        bidding.validate_bid_inserts(pending, ledger["auction"], customers, loaded_at)
    )
    is_rejected = col("broken_constraint").isNotNull()
    max_id = get_max_id(ledger["bid"], "bid_id")
    new_bids = with_sequential_ids(
        validated.filter(~is_rejected), "bid_id", [col("request_id")], max_id
    )
    changes = {
        "bid": Append(new_bids.select(BID_COLUMNS)),
        "refused_bid": Append(validated.filter(is_rejected)),
    }
    outcome = when(is_rejected, "REFUSED").otherwise("ACCEPTED")
    ledger.commit(
        changes | build_outcome_change(validated, kind="insert", outcome=outcome)
    )
    return ledger["bid"]


def place_bids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
) -> DataFrame:
    """Evaluate bids in order against increment, cap and expiry; a bid at the cap wins the auction.

    New bids and sold auctions are committed together. Returns every bid request's outcome.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), "bid")
    ledger.commit(
        build_replay_changes(ledger.replay(pending, ["bid"], ledger.rules(threshold)))
    )
    return ledger.outcomes("bid").select(BID_OUTCOME)


def place_bids_keep_open(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
) -> DataFrame:
    """Evaluate bids in order, clamping them to the cap and leaving all auctions unchanged.

    Returns every bid request's outcome.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), "bid")
    result = ledger.replay(
        pending, ["bid"], ledger.rules(threshold, close_at_cap=False)
    )
    ledger.commit(
        {"bid": Append(result.new_bids)} | build_outcome_change(result.outcomes)
    )
    return ledger.outcomes("bid").select(BID_OUTCOME)


def settle_auctions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = SETTLEMENT_TIME,
) -> DataFrame:
    """Close auctions overdue at ``as_of`` as sold to the highest bidder, or expired if no one bid.

    Returns the auction table.
    """
    ledger = Ledger(spark, output, folder)
    ledger.commit(
        {
            "auction": Replace(
                closing.settle_expired_auctions(ledger["auction"], ledger["bid"], as_of)
            )
        }
    )
    return ledger["auction"]


def close_capped_auctions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: Threshold | Stored = STORED_THRESHOLD,
) -> DataFrame:
    """Mark active auctions as sold if a stored bid equals the cap.

    Returns the auction table.
    """
    ledger = Ledger(spark, output, folder)
    effective_threshold = require_threshold(ledger, threshold)
    limits = catalogue.compute_bid_limits(
        catalogue.get_auction_products(ledger), effective_threshold
    )
    updated_auctions = closing.settle_at_cap(ledger["auction"], ledger["bid"], limits)
    ledger.commit({"auction": Replace(updated_auctions)})
    return ledger["auction"]


def cancel_listings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Cancel the active auctions of the requested products, keeping their bid history.

    A request that has no effect is recorded as ``NO_ACTIVE_AUCTION``. Returns the auction table.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), "cancel")
    outcomes = checkpoint(closing.evaluate_cancellations(pending, ledger["auction"]))
    updated_auctions = closing.apply_cancellations(ledger["auction"], outcomes)
    ledger.commit(
        {"auction": Replace(updated_auctions)}
        | build_outcome_change(outcomes, kind="cancel")
    )
    return ledger["auction"]


def reschedule_auctions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Update each active auction's expiry from its product's latest reschedule request.

    Returns the auction table.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), "reschedule")
    outcomes = closing.evaluate_reschedules(pending, ledger["auction"])
    updated_auctions = closing.apply_reschedules(ledger["auction"], pending)
    ledger.commit(
        {"auction": Replace(updated_auctions)}
        | build_outcome_change(outcomes, kind="reschedule")
    )
    return ledger["auction"]


def purge_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Delete all auctions of the requested products, along with their bids.

    Returns the remaining auctions with their bid counts.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), "purge")
    products = get_requested_products(pending, "purge")
    auctions, bids = closing.purge_product_auctions(
        ledger["auction"], ledger["bid"], products
    )
    processed = pending.select(
        "request_id", "kind", "request_ts", "product_id"
    ).distinct()
    ledger.commit(
        {"auction": Replace(auctions), "bid": Replace(bids)}
        | build_outcome_change(processed, outcome="ACCEPTED")
    )
    return with_highest_bid(ledger["auction"], ledger["bid"]).select(
        "auction_id", "product_id", "auction_status", "bid_count"
    )


def replay_commands(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
) -> DataFrame:
    """Apply a mixed log of list, bid, reschedule, cancel and settle requests in timestamp order.

    Auctions, bids and request outcomes, including failure reasons, are committed together.
    Returns whether each request was applied, excluding ``settle`` requests.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), *COMMAND_KINDS)
    ledger.commit(
        build_replay_changes(
            ledger.replay(pending, COMMAND_KINDS, ledger.rules(threshold))
        )
    )
    return ledger.outcomes(*PRODUCT_KINDS).select(
        "request_id", is_accepted().alias("applied"), "stored_amount"
    )


def apply_request_batches(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    requests: str | None = None,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update auctions and bids from consecutive log batches, one commit per batch.

    A batch writes only its new bids and changed auctions. After an interruption, the job resumes
    with the requests that no committed batch has processed. Returns every auction with its bid
    count and highest bid.
    """
    ledger = Ledger(spark, output, folder)
    pending = ledger.undecided(ledger.log(requests), *COMMAND_KINDS)
    rules = ledger.rules(threshold)
    for batch, _ in split_into_batches(pending, "request_ts", batches):
        result = ledger.replay(batch, COMMAND_KINDS, rules)
        batch_number = ledger.progress.get("applied_batches", 0) + 1
        ledger.commit_batch(
            result, build_replay_changes(result), {"applied_batches": batch_number}
        )
        logger.info("applied batch %d", batch_number)
    return with_highest_bid(ledger["auction"], ledger["bid"]).select(
        "product_id",
        "listed_date",
        "initial_bid_price",
        "expire_date",
        "auction_status",
        "bid_count",
        "highest_bid",
    )


def change_threshold(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    increment: Decimal = Decimal("1.00"),
    multiplier: Decimal = Decimal("0.85"),
) -> DataFrame:
    """Replace the stored threshold used by all later jobs on the same output folder.

    The previous threshold is saved in ``former_threshold``; if none or several were stored, the
    default is saved instead. Rerunning with the same values is a no-op. Auctions and bids are not
    modified. Returns every active auction's minimum next bid and cap before and after the change.
    """
    ledger = Ledger(spark, output, folder)
    requested = Threshold(increment, multiplier)

    def write_thresholds(**tables: Threshold) -> None:
        row = spark.range(1, numPartitions=1)
        ledger.commit(
            {
                name: Replace(row.select(value.columns()))
                for name, value in tables.items()
            }
        )

    if "threshold" not in ledger:
        write_thresholds(threshold=DEFAULT_THRESHOLD)
    stored = get_effective_thresholds(ledger, STORED_THRESHOLD)
    if stored != [requested] or "former_threshold" not in ledger:
        previous = stored[0] if len(stored) == 1 else DEFAULT_THRESHOLD
        write_thresholds(threshold=requested, former_threshold=previous)
    old, new = (
        Threshold(*ledger[name].first()) for name in ("former_threshold", "threshold")
    )
    products = catalogue.get_auction_products(ledger)
    return lookups.compare_thresholds(
        ledger["auction"], ledger["bid"], products, old, new
    )


def repair_auction_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    repaired_at: datetime = REPAIR_TIME,
) -> DataFrame:
    """Fix constraint violations in auctions and bids, and recompute results from the remaining bids.

    Auctions of ineligible products, and orphaned bids with no auction or customer, move to
    ``quarantined_auction`` and ``quarantined_bid``. A product keeps only its latest active auction.
    Returns the repaired auctions with their bid counts.
    """
    ledger = Ledger(spark, output, folder)
    parent_tables = catalogue.get_auction_products(ledger), ledger["sales_customer"]
    result = repairs.repair_tables(
        ledger["auction"], ledger["bid"], *parent_tables, repaired_at
    )
    ledger.commit(
        {
            "auction": Replace(result.auctions),
            "bid": Replace(result.bids),
            "quarantined_auction": Append(result.removed_auctions),
            "quarantined_bid": Append(result.removed_bids),
        }
    )
    return with_highest_bid(ledger["auction"], ledger["bid"]).drop("highest_bid")


def compact_auction_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact the small files written by batches into one sorted folder per table.

    Row contents are unchanged. Returns each rewritten table's row count.
    """
    ledger = Ledger(spark, output, folder)
    counts = {
        name: ledger[name].agg(count("*").alias("row_count"))
        for name in ledger.compact()
    }
    return labelled_union("table_name", counts)
