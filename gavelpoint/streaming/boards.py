"""Maintain live tables from streams of stored bids and orders. Late rows are never dropped.

In the entry points, ``folder`` holds the stored tables and ``source`` the incoming files, read
``max_files`` per trigger. Without a source, the stored table is backfilled in ``batches`` batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, unix_micros

from gavelpoint import session
from gavelpoint.functions.money import try_to_money
from gavelpoint.operators.auctions import leads
from gavelpoint.operators.auctions.lookups import bid_ranking_key
from gavelpoint.operators.auctions.rules import (
    STORED_THRESHOLD,
    Stored,
    Threshold,
    require_threshold,
)
from gavelpoint.operators.markets.sales import (
    HOME_COUNTRY,
    CITY_KEY,
    add_stored_totals,
    sum_by_channel,
    compute_market_gaps,
    aggregate_orders,
    get_addresses,
    shipped_sales,
)
from gavelpoint.sources.batches import DEFAULT_BATCHES
from gavelpoint.sources.output import Append, OutputFolder, Replace, Upsert
from gavelpoint.sources.schemas import BID_COLUMNS
from gavelpoint.streaming.job import StreamJob


class QuoteStream(StreamJob):
    """Maintains per-auction aggregates in Spark's state store and upserts those that change."""

    table = "bid"
    columns = tuple(BID_COLUMNS)
    arrival = "bid_date"

    def __init__(
        self,
        tables: OutputFolder,
        checkpoint: str | None = None,
        threshold: Threshold | Stored = STORED_THRESHOLD,
    ):
        super().__init__(tables, checkpoint)
        self.threshold = require_threshold(tables, threshold)

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("auction_id").agg(
            count("*").alias("bid_count"),
            F.max("bid_date").alias("last_bid_date"),
            F.max("bid_amount").alias("current_price"),
            max_by("customer_id", bid_ranking_key()).alias("leader_id"),
        )

    def publish(self, batch: DataFrame, progress: Mapping[str, object]) -> None:
        next_bid = self.threshold.next_bid(col("current_price"))
        quotes = (
            self.tables["auction"]
            .select("auction_id", "product_id")
            .join(session.checkpoint(batch), "auction_id")
            .withColumn("min_next_bid", try_to_money(next_bid))
        )
        self.tables.commit(
            {"quote_board": Upsert(quotes, ["auction_id"])}, {self.name: progress}
        )


class OutbidStream(StreamJob):
    """Tracks each auction's leading bid and appends a notice when another customer outbids it.

    Files must arrive in ``bid_date`` order. Bids with the same timestamp may span files in any
    order, so those with the latest timestamp are buffered.
    """

    table = "bid"
    columns = tuple(BID_COLUMNS)
    arrival = "bid_date"
    holds_back = True

    def publish(self, batch: DataFrame, progress: Mapping[str, object]) -> None:
        if "waiting_bid" in self.tables:
            batch = batch.unionByName(self.tables["waiting_bid"])
        bid_ts = unix_micros("bid_date")
        is_latest = bid_ts.eqNullSafe(batch.agg(F.max(bid_ts)).first()[0])
        self._decide(batch.filter(~is_latest), batch.filter(is_latest), progress)

    def finish(self, progress: Mapping[str, object]) -> None:
        buffered = self.tables["waiting_bid"]
        self._decide(buffered, buffered.limit(0), progress)

    def _decide(
        self, ready: DataFrame, buffered: DataFrame, progress: Mapping[str, object]
    ) -> None:
        leaders = (
            self.tables["leading_bid"]
            if "leading_bid" in self.tables
            else ready.limit(0)
        )
        lead_changes = session.checkpoint(leads.find_lead_changes(ready, leaders))
        changes = {
            "outbid_notice": Append(leads.filter_outbid_events(lead_changes)),
            "leading_bid": Upsert(
                leads.get_latest_leaders(lead_changes), ["auction_id"]
            ),
            "waiting_bid": Replace(buffered),
        }
        self.tables.commit(changes, {self.name: progress})


class MarketGapStream(StreamJob):
    """Adds each micro-batch's sales to the stored totals of the affected cities."""

    table = "sales_order_header"
    columns = (
        "customer_id",
        "ship_to_address_id",
        "online_order_flag",
        "sub_total",
        "booked_ts",
    )
    arrival = "booked_ts"

    def __init__(
        self,
        tables: OutputFolder,
        checkpoint: str | None = None,
        country: str = HOME_COUNTRY,
    ):
        super().__init__(tables, checkpoint)
        self.addresses = get_addresses(tables, country)

    def publish(self, batch: DataFrame, progress: Mapping[str, object]) -> None:
        sales = shipped_sales(
            self.tables, self.addresses, orders=aggregate_orders(batch)
        )
        totals = sum_by_channel(sales, *CITY_KEY)
        existing = (
            self.tables["place_sales"]
            if "place_sales" in self.tables
            else totals.limit(0)
        )
        upsert = Upsert(add_stored_totals(existing, totals, CITY_KEY), CITY_KEY)
        self.tables.commit({"place_sales": upsert}, {self.name: progress})


def stream_quotes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    threshold: Threshold | Stored = STORED_THRESHOLD,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain the leader, current price and minimum next bid for every auction with a bid."""
    tables = OutputFolder(spark, output, folder)
    job = QuoteStream(tables, checkpoint, threshold)
    job.run(source, batches=batches, max_files=max_files)
    return tables["quote_board"]


def stream_outbid_notices(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    end_of_input: bool = False,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Emit a notice for every bid that takes the lead in an auction from another customer.

    Bids with the latest timestamp are buffered until a later bid arrives or ``end_of_input`` is set.
    """
    tables = OutputFolder(spark, output, folder)
    job = OutbidStream(tables, checkpoint)
    job.run(source, end_of_input, batches, max_files)
    return tables["outbid_notice"]


def stream_market_gap(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    country: str = HOME_COUNTRY,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Process the order stream and return the market gap of every city with online orders."""
    tables = OutputFolder(spark, output, folder)
    job = MarketGapStream(tables, checkpoint, country)
    job.run(source, batches=batches, max_files=max_files)
    return compute_market_gaps(tables["place_sales"])
