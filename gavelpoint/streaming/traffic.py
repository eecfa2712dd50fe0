"""Bid traffic aggregated over event-time windows and sessions, each emitted once it is finalized.

In the entry points, ``folder`` contains the stored tables and ``source`` contains the input files,
which arrive in ``received_ts`` order. Without a source, the stored log is replayed as the entire
input. With ``end_of_input``, windows and sessions that are still open are also flushed.
"""

from abc import abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window

from gavelpoint.functions.times import to_micros, add_duration
from gavelpoint.operators.auctions.requests import MAX_DELAY, is_late, filter_by_kind
from gavelpoint.operators.relational import union_all, deduplicate_within_batches
from gavelpoint.sources.batches import DEFAULT_BATCHES
from gavelpoint.sources.output import Append, OutputFolder
from gavelpoint.streaming.job import StreamJob

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_STEP = timedelta(minutes=30)
SESSION_GAP = timedelta(minutes=30)


class _TrafficStream(StreamJob):
    """Aggregates deduplicated, on-time bid requests by ``subject`` and time window."""

    table = "auction_request"
    arrival = "received_ts"
    holds_back = True
    subject: str
    result: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            "request_id",
            "kind",
            "request_ts",
            "received_ts",
            self.subject,
            "bid_amount",
        )

    @abstractmethod
    def aggregate(self, bids: DataFrame) -> DataFrame:
        """Apply the streaming aggregation that produces the result rows."""

    @abstractmethod
    def from_state(self, state: DataFrame) -> DataFrame:
        """Build the result rows from the ``key`` and ``value`` of the aggregation's state store."""

    def transform(self, rows: DataFrame) -> DataFrame:
        # Spark drops a row that lies exactly on the watermark, hence the extra second.
        delay = _format_interval(MAX_DELAY + timedelta(seconds=1))
        bids = filter_by_kind(rows, "bid").filter(
            col(self.subject).isNotNull() & ~is_late(MAX_DELAY)
        )
        # A query uses the minimum of its watermarks. This stream adds no rows; its watermark stops
        # a future-dated request from making all subsequent requests look late.
        arrival_watermark_df = (
            rows.select(col("received_ts").alias("request_ts"))
            .withWatermark("request_ts", delay)
            .filter(col("request_ts").isNull())
        )
        # dropDuplicates shuffles all copies of a request to one task, so deduplicate locally first.
        locally_deduped_df = deduplicate_within_batches(
            bids.drop("kind", "received_ts")
        )
        watermarked_df = union_all(
            [
                locally_deduped_df.withWatermark("request_ts", delay),
                arrival_watermark_df,
            ]
        )
        return self.aggregate(
            watermarked_df.dropDuplicates(["request_id", "request_ts"])
        )

    def publish(self, batch: DataFrame, record: Mapping[str, object]) -> None:
        self.tables.commit({self.result: Append(batch)}, {self.name: record})

    def finish(self, record: Mapping[str, object]) -> None:
        state = self.spark.read.format("statestore").load(self.checkpoint)
        self.publish(
            self.from_state(state).toDF(*self.tables[self.result].columns), record
        )


class ActivityStream(_TrafficStream):
    """Aggregates bid requests per product over sliding windows."""

    subject = "product_id"
    result = "bid_activity"

    def aggregate(self, bids: DataFrame) -> DataFrame:
        window = F.window(
            "request_ts", _format_interval(WINDOW_LENGTH), _format_interval(WINDOW_STEP)
        )
        return (
            bids.groupBy("product_id", window)
            .agg(*_count_aggregates(), F.max("bid_amount").alias("highest_offer"))
            .withColumn("window", col("window.start"))
            .withColumnRenamed("window", "window_start")
        )

    def from_state(self, state: DataFrame) -> DataFrame:
        flattened_df = state.select("key.*", "value.*")
        return flattened_df.select("product_id", "window.start", "count", "sum", "max")


class SessionStream(_TrafficStream):
    """Sessionizes each customer's bid requests, splitting on gaps longer than ``SESSION_GAP``."""

    subject = "customer_id"
    result = "bidder_session"

    def aggregate(self, bids: DataFrame) -> DataFrame:
        session = session_window("request_ts", _format_interval(SESSION_GAP))
        return (
            bids.groupBy("customer_id", session)
            .agg(*_count_aggregates())
            .select("customer_id", *self._bounds(), "request_count", "automatic_count")
        )

    def from_state(self, state: DataFrame) -> DataFrame:
        return state.select("value.*").select(
            "customer_id", *self._bounds(), "count", "sum"
        )

    @staticmethod
    def _bounds() -> list[Column]:
        return [
            col("session_window.start").alias("session_start"),
            add_duration("session_window.end", -SESSION_GAP).alias("session_end"),
        ]


def stream_bid_activity(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    end_of_input: bool = False,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Aggregate bids per product in one-hour windows every half hour to detect heavy traffic."""
    job = ActivityStream(OutputFolder(spark, output, folder), checkpoint)
    job.run(source, end_of_input, batches, max_files)
    return job.tables[job.result]


def stream_bidder_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    source: str | None = None,
    checkpoint: str | None = None,
    end_of_input: bool = False,
    batches: int = DEFAULT_BATCHES,
    max_files: int | None = None,
) -> DataFrame:
    """Sessionize each customer's bid requests to detect bursts and automated bidders."""
    job = SessionStream(OutputFolder(spark, output, folder), checkpoint)
    job.run(source, end_of_input, batches, max_files)
    return job.tables[job.result]


def _count_aggregates() -> list[Column]:
    is_automatic = col("bid_amount").isNull().cast("long")
    return [
        count("*").alias("request_count"),
        F.sum(is_automatic).alias("automatic_count"),
    ]


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
