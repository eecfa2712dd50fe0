"""Convert requests and stored state into input entries for ``desk.RequestProcessor``.

Caps and active auctions are also encoded as entries and shuffled together with the bids, which
avoids joining them to the largest table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    create_map,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    unix_micros,
    when,
)

from gavelpoint.functions.arrays import constant_array
from gavelpoint.functions.times import MICROS_PER_SECOND
from gavelpoint.operators.auctions import desk
from gavelpoint.operators.auctions.requests import filter_by_kind, request_order
from gavelpoint.operators.auctions.rules import DEFAULT_THRESHOLD, BidRules
from gavelpoint.operators.ordered import count_at_or_before, with_preceding_max
from gavelpoint.operators.relational import union_all

# Up to this many settle requests are sent to every task; above that, they are merged by a shuffle.
MAX_SHARED_SETTLEMENTS = 10_000

_STEPS = dict(
    list=desk.LIST, reschedule=desk.RESCHEDULE, cancel=desk.CANCEL, status=desk.STATUS
)


def order() -> list[Column]:
    """Return the sort keys that define the processing order of entries."""
    return [col("time"), col("request_id")]


def from_bids(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Build deduplicated bid entries; ``customer_id`` is null if the bidder is not a customer."""
    return (
        filter_by_kind(requests, "bid")
        .select(
            *_request_fields(),
            col("customer_id").alias("bidder"),
            col("bid_amount").alias("amount"),
        )
        .distinct()
        .join(
            customers.select("customer_id"), col("bidder") == col("customer_id"), "left"
        )
        .withColumn("step", lit(desk.BID))
        .drop("bidder")
    )


def from_commands(commands: DataFrame) -> DataFrame:
    """Build entries for the single-product ``commands``, whose values must already be resolved."""
    step = create_map(*(lit(item) for pair in _STEPS.items() for item in pair))[
        col("kind")
    ]
    return filter_by_kind(commands, *_STEPS).select(
        *_request_fields(), step.alias("step"), *_auction_fields()
    )


def from_auctions(active_auctions: DataFrame) -> DataFrame:
    """Build initial state entries from the active auctions and their ``highest_bid``."""
    return active_auctions.select(
        *_state_fields(desk.RUNNING),
        *_auction_fields(),
        col("highest_bid").alias("highest"),
        lit(None).cast("long").alias("closes_time"),
        lit(None).cast("long").alias("closes_id"),
    )


def from_caps(products: DataFrame, rules: Sequence[BidRules]) -> DataFrame:
    """Build a cap entry per product and rule set. A product without a cap cannot be auctioned."""
    caps = [
        (rule_set.threshold or DEFAULT_THRESHOLD).cap(col("list_price"))
        for rule_set in rules
    ]
    exploded_caps = posexplode(array(*caps)).alias("rule_set", "amount")
    return products.select(*_state_fields(desk.CAP), exploded_caps)


def schedule_close_at_expiry(entries: DataFrame, cutoff_micros: int) -> DataFrame:
    """Schedule auctions that expire by ``cutoff_micros`` to close at their expiry.

    The close is ordered before any requests with the same timestamp.
    """
    is_due = col("expires") <= cutoff_micros
    return _with_close_columns(
        entries, when(is_due, col("expires")), when(is_due, desk.ABSENT)
    )


def schedule_close_at_settlement(
    entries: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Schedule each close at the next settle request whose rounded time is at or after the expiry.

    A settle request applies to all products; this as-of join avoids replicating it per product.
    """
    expires = col("expires")
    earliest_settle_time = (
        expires + pmod(-expires, lit(MICROS_PER_SECOND)) - MICROS_PER_SECOND // 2
    )
    due_position = greatest(
        array("time", "request_id"),
        array(coalesce(earliest_settle_time, lit(desk.NEVER)), lit(desk.ABSENT)),
    )
    pending_entries = entries.withColumn("due", due_position)
    settle_positions = settlements.select(array(*request_order()).alias("due"))
    collected_positions = sorted(
        tuple(row.due) for row in settle_positions.take(MAX_SHARED_SETTLEMENTS + 1)
    )
    if not collected_positions:
        return entries
    if len(collected_positions) > MAX_SHARED_SETTLEMENTS:
        return _schedule_close_by_merge(pending_entries, settle_positions).drop("due")
    next_index = count_at_or_before(collected_positions, [col("due")[0], col("due")[1]])
    close_columns = (
        get(constant_array(values), "next") for values in zip(*collected_positions)
    )
    return _with_close_columns(
        pending_entries.withColumn("next", next_index), *close_columns
    ).drop("due", "next")


def _schedule_close_by_merge(
    pending_entries: DataFrame, settle_positions: DataFrame
) -> DataFrame:
    """Find each entry's next settle request by scanning the unioned inputs in reverse order."""
    descending_keys = [bitwise_not(col("due")[i]) for i in (0, 1)]
    is_settlement = col("step").isNull()
    merged = with_preceding_max(
        union_all([pending_entries, settle_positions]),
        "next",
        when(is_settlement, array(*descending_keys)),
        key=None,
        order=[*descending_keys, coalesce("auction_id", "request_id", lit(0))],
    )
    close_columns = (bitwise_not(col("next")[i]) for i in (0, 1))
    return _with_close_columns(merged.filter(~is_settlement), *close_columns).drop(
        "next"
    )


def _with_close_columns(
    entries: DataFrame, time: Column, request_id: Column
) -> DataFrame:
    return entries.withColumns({"closes_time": time, "closes_id": request_id})


def _request_fields() -> list[Column]:
    """Return a request's key columns, replacing a null product id with the ``ABSENT`` sentinel."""
    product_id, (time, request_id) = (
        coalesce("product_id", lit(desk.ABSENT)),
        request_order(),
    )
    return [product_id.alias("product_id"), time.alias("time"), request_id]


def _state_fields(step: int) -> list[Column]:
    min_sort_key = lit(desk.ABSENT)
    position = [min_sort_key.alias("time"), min_sort_key.alias("request_id")]
    return [col("product_id"), *position, lit(step).alias("step")]


def _auction_fields() -> list[Column]:
    return [
        col("auction_id"),
        col("initial_bid_price").alias("amount"),
        unix_micros("expire_date").alias("expires"),
    ]
