"""Run the auction service on a stream of out-of-order requests.

Files must arrive in ``received_ts`` order. The watermark is the latest ``received_ts`` seen minus
the allowed delay. A request is buffered until the watermark passes it, after which any earlier
request would be late. Requests are therefore processed in event-time order regardless of batch
boundaries. The replay logic is shared with the batch jobs, so a hot product key is spread across
tasks here too.

In the entry points, ``folder`` holds the stored tables and ``source`` the incoming files, read
``max_files`` per trigger. Without a source, the stored log is backfilled in ``batches`` batches.
``end_of_input`` flushes all buffered requests. The threshold is read when a stream starts.
"""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from gavelpoint import session
from gavelpoint.functions.times import to_micros
from gavelpoint.operators.auctions.replay import (
    COMMAND_KINDS,
    END_OF_TIME,
    PRODUCT_KINDS,
    ReplayResult,
)
from gavelpoint.operators.auctions.requests import MAX_DELAY, is_late, filter_by_kind
from gavelpoint.operators.auctions.rules import (
    ACTIVE,
    STORED_THRESHOLD,
    BidRules,
    Stored,
    Threshold,
    has_status,
    is_accepted,
)
from gavelpoint.plans.ledger import Ledger, build_replay_changes
from gavelpoint.sources.batches import DEFAULT_BATCHES
from gavelpoint.sources.output import Append, Change, Replace
from gavelpoint.sources.tables import empty_table
from gavelpoint.streaming.job import StreamJob

logger = logging.getLogger(__name__)

# Quarantine reasons: the request exceeded the allowed delay, or it was received on time but its
# file arrived after later requests had been processed.
LATE, OUT_OF_ORDER = "LATE", "OUT_OF_ORDER"


class CommandStream(StreamJob):
    """Applies list, bid, reschedule, cancel and settle requests, and quarantines late ones."""

    table = "auction_request"
    columns = (
        "request_id",
        "kind",
        "request_ts",
        "received_ts",
        "product_id",
        "customer_id",
        "bid_amount",
        "initial_bid_price",
        "expire_date",
    )
    arrival = "received_ts"
    holds_back = True
    kinds: tuple[str, ...] = COMMAND_KINDS
    closes_at_expiry = False

    def __init__(
        self,
        tables: Ledger,
        checkpoint: str | None = None,
        rules: BidRules | None = None,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(tables, checkpoint)
        self.rules = rules or tables.rules(STORED_THRESHOLD)
        self.max_delay = max_delay

    def publish(self, batch: DataFrame, progress: Mapping[str, object]) -> None:
        delay = to_micros(self.max_delay)
        watermark = progress.get("decided_until", -END_OF_TIME)
        request_ts = unix_micros("request_ts")
        received_ts = unix_micros("received_ts")
        min_received_ts, max_received_ts = batch.agg(
            F.min(received_ts), F.max(received_ts)
        ).first()
        requests = filter_by_kind(batch, *self.kinds)
        if min_received_ts is not None and min_received_ts <= watermark + delay:
            requests = self.tables.undecided(requests, *self.kinds)

        is_too_late = is_late(self.max_delay) | (request_ts < watermark)
        if max_received_ts is not None:
            watermark = max(watermark, max_received_ts - delay)
        pending = self._waiting().unionByName(requests.filter(~is_too_late))
        self._decide(
            pending, requests.filter(is_too_late).distinct(), watermark, progress
        )

    def finish(self, progress: Mapping[str, object]) -> None:
        self._decide(self._waiting(), self._waiting().limit(0), END_OF_TIME, progress)

    def further_changes(self, result: ReplayResult) -> dict[str, Change]:
        """Return additional table changes to commit with the outcomes, auctions and bids."""
        return {}

    def _decide(
        self,
        pending: DataFrame,
        late: DataFrame,
        watermark: int,
        progress: Mapping[str, object],
    ) -> None:
        """Apply pending requests before ``watermark``, buffer the rest and quarantine ``late``."""
        is_ready = unix_micros("request_ts") < watermark
        expire_until = watermark if self.closes_at_expiry else None
        reason = when(is_late(self.max_delay), LATE).otherwise(OUT_OF_ORDER)
        result, (quarantined, late_count) = session.run_concurrently(
            self.spark,
            lambda: self.tables.replay(
                pending.filter(is_ready), self.kinds, self.rules, expire_until
            ),
            lambda: _materialize_and_count_late(late.withColumn("outcome", reason)),
        )
        rejected = quarantined.select(
            "request_id", "kind", "request_ts", "product_id", "outcome"
        )
        changes = build_replay_changes(result, rejected) | {
            "waiting_request": Replace(pending.filter(~is_ready).distinct()),
            "late_request": Append(quarantined),
        }
        total_late = progress.get("late_requests", 0) + late_count
        metadata = {
            self.name: {
                **progress,
                "decided_until": watermark,
                "late_requests": total_late,
            }
        }
        self.tables.commit_batch(
            result, changes | self.further_changes(result), metadata
        )
        logger.info("%s: %d late requests so far", self.name, total_late)

    def _waiting(self) -> DataFrame:
        if "waiting_request" in self.tables:
            return self.tables["waiting_request"]
        return empty_table(self.spark, self.table).select(*self.columns)


class BidStream(CommandStream):
    """Applies bids only."""

    kinds = ("bid",)


class SettlementStream(CommandStream):
    """Applies listings and bids, expires auctions up to the watermark and emits closing events."""

    kinds = ("list", "bid")
    closes_at_expiry = True

    def further_changes(self, result: ReplayResult) -> dict[str, Change]:
        closed_auctions = result.changed_auctions.filter(~has_status(ACTIVE)).select(
            col("listing_request_id").alias("request_id"),
            "product_id",
            col("updated_date").alias("closed_ts"),
            "auction_status",
            "winning_customer_id",
            col("highest_bid").alias("winning_amount"),
        )
        return {"auction_ending": Append(closed_auctions)}


def stream_bids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    end_of_input: bool = False,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Process a stream of bids in event-time order and return all outcomes."""
    ledger = Ledger(spark, output, folder)
    job = BidStream(ledger, checkpoint, ledger.rules(threshold))
    job.run(source, end_of_input, batches, max_files)
    return ledger.outcomes("bid").select(
        "request_id", "outcome", "auction_id", "stored_amount"
    )


def stream_settlements(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    end_of_input: bool = False,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Run auctions from a stream of listings and bids, emitting an event when each one closes.

    A new dataset starts with no auctions, regardless of the input tables. Returns all closing
    events: sold at the price cap, or sold or expired at the expiry time.
    """
    ledger = Ledger(spark, output, folder)
    if not ledger.version:
        ledger.commit(
            {name: Replace(empty_table(spark, name)) for name in ("auction", "bid")}
        )
    job = SettlementStream(ledger, checkpoint, ledger.rules(threshold))
    job.run(source, end_of_input, batches, max_files)
    return ledger["auction_ending"]


def stream_commands(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    end_of_input: bool = False,
    threshold: Threshold | Stored | None = STORED_THRESHOLD,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Update the auction and bid tables from a stream of all five command types.

    Returns whether each on-time request was applied, excluding ``settle`` requests.
    """
    ledger = Ledger(spark, output, folder)
    job = CommandStream(ledger, checkpoint, ledger.rules(threshold))
    job.run(source, end_of_input, batches, max_files)
    on_time_outcomes = ledger.outcomes(*PRODUCT_KINDS).filter(col("outcome") != LATE)
    return on_time_outcomes.select("request_id", is_accepted().alias("applied"))


def _materialize_and_count_late(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed = session.checkpoint(rows)
    return checkpointed, checkpointed.filter(col("outcome") == LATE).count()
