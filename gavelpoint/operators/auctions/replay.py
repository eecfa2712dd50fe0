"""Replay a log of list, bid, reschedule, cancel and settle requests against the active auctions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from gavelpoint.functions.times import round_to_second
from gavelpoint.operators.auctions import desk, entries
from gavelpoint.operators.auctions.listing import LISTING_ARGUMENTS, with_defaults
from gavelpoint.operators.auctions.lookups import bids_on, get_top_bids
from gavelpoint.operators.auctions.requests import filter_by_kind, request_order
from gavelpoint.operators.auctions.rules import (
    ACTIVE,
    CANCELLED,
    EXPIRED,
    SOLD,
    BidRules,
    has_status,
)
from gavelpoint.operators.auctions.sequencing import process_in_order
from gavelpoint.operators.ordered import (
    Slicing,
    plan_slices,
    with_preceding_count,
    with_preceding_max,
    with_sequential_ids,
)
from gavelpoint.operators.relational import join_aggregate, union_all
from gavelpoint.session import checkpoint, run_concurrently
from gavelpoint.sources.schemas import AUCTION_COLUMNS

# Request kinds that modify auctions. Each targets one product, except settle, which applies to all.
PRODUCT_KINDS = ("list", "bid", "reschedule", "cancel")
COMMAND_KINDS = (*PRODUCT_KINDS, "settle")
END_OF_TIME = desk.NEVER

_BOOK_COLUMNS = [*AUCTION_COLUMNS, "highest_bid", "leader_id", "listing_request_id"]


@dataclass(frozen=True)
class Book:
    """State needed to process new requests: the active auctions and the last assigned ids."""

    open_auctions: DataFrame
    last_auction_id: int
    last_bid_id: int

    @classmethod
    def of(cls, auctions: DataFrame, bids: DataFrame) -> "Book":
        """Build the state from the stored auction and bid tables.

        Auction ids referenced only by orphaned bids count as used, so that those bids are never
        attached to a new auction.
        """
        ids = union_all(
            [auctions.select("auction_id"), bids.select("auction_id", "bid_id")]
        )
        last_ids = ids.agg(*(zeroifnull(F.max(column)) for column in ids.columns))
        active_auctions, last_ids_row = run_concurrently(
            auctions.sparkSession,
            lambda: checkpoint(open_auctions(auctions, bids)),
            last_ids.first,
        )
        return cls(active_auctions, *last_ids_row)


@dataclass(frozen=True)
class Calls:
    """Deduplicated, column-pruned and checkpointed requests, with their slicing plans.

    ``commands`` holds the non-bid requests, or is ``None`` if only bids were selected.
    """

    bids: DataFrame
    commands: DataFrame | None
    by_product: Slicing
    by_time: Slicing

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        kinds: Collection[str],
        products: DataFrame,
        customers: DataFrame,
    ) -> "Calls":
        """Load requests of the given ``kinds``, with one scan for bids and one for the rest."""
        requests = filter_by_kind(requests, *kinds)
        bids, commands = run_concurrently(
            requests.sparkSession,
            lambda: checkpoint(entries.from_bids(requests, customers)),
            lambda: (
                None if set(kinds) == {"bid"} else _prepare_commands(requests, products)
            ),
        )
        all_entries = (
            bids
            if commands is None
            else union_all([bids, entries.from_commands(commands)])
        )
        return cls(
            bids,
            commands,
            *plan_slices(all_entries, ["product_id", None], entries.order())
        )


@dataclass(frozen=True)
class ReplayResult:
    """Output of replaying a request log.

    ``outcomes`` has one row per request. ``changed_auctions`` holds the auctions that were opened,
    rescheduled or closed, with their highest bid, leading bidder and listing request id.
    ``open_auctions`` and the single row of ``last_ids`` make up the next ``Book``.
    """

    outcomes: DataFrame
    new_bids: DataFrame
    changed_auctions: DataFrame
    open_auctions: DataFrame
    last_ids: DataFrame


def open_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the active auctions with their highest bid and leading bidder."""
    active_auctions = auctions.filter(has_status(ACTIVE))
    top_bids = get_top_bids(
        bids_on(bids.drop("bid_date"), active_auctions)
    ).withColumnsRenamed({"bid_amount": "highest_bid", "customer_id": "leader_id"})
    return (
        active_auctions.join(top_bids, "auction_id", "left")
        .withColumn("listing_request_id", lit(None).cast("long"))
        .select(_BOOK_COLUMNS)
    )


def replay(
    requests: Calls,
    book: Book,
    products: DataFrame,
    rules: BidRules,
    expire_until: int | None = None,
) -> ReplayResult:
    """Apply the requests in order of timestamp, then request id.

    Overdue auctions stay active until a settle request. If ``expire_until`` (in microseconds) is
    set, auctions that expire by then close automatically at their expiry time instead.

    Ids are assigned in request order. A rejected listing consumes an id; a rejected bid does not.
    """
    processed, commands = _process_requests(
        requests, book, products, rules, expire_until
    )
    auctions, outcomes = book.open_auctions, []
    if commands is not None:
        auctions = union_all(
            [auctions, _build_candidate_auctions(filter_by_kind(commands, "list"))]
        )
        settlements = filter_by_kind(commands, "settle").select(
            "request_id", "kind", "request_ts"
        )
        outcomes.append(settlements.withColumn("outcome", lit("ACCEPTED")))
    updated_auctions = _apply_auction_updates(auctions, processed)
    return ReplayResult(
        outcomes=union_all([_extract_outcomes(processed), *outcomes]),
        new_bids=_extract_new_bids(processed, book.last_bid_id, requests.by_time),
        changed_auctions=updated_auctions.filter("is_changed").select(_BOOK_COLUMNS),
        open_auctions=updated_auctions.filter(has_status(ACTIVE)).select(_BOOK_COLUMNS),
        last_ids=processed.agg(
            (count_if(_is_step(desk.LIST)) + book.last_auction_id).alias("auction_id"),
            (count_if(_is_accepted_bid()) + book.last_bid_id).alias("bid_id"),
        ),
    )


def simulate_rule_sets(
    rules: Sequence[BidRules],
    requests: Calls,
    active_auctions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the bids accepted under each rule set, indexed by ``rule_set``, using one shuffle."""
    state = [entries.from_caps(products, rules), entries.from_auctions(active_auctions)]
    processed = process_in_order([requests.bids, *state], requests.by_product, rules)
    return processed.filter(_is_accepted_bid()).select(
        "rule_set", "product_id", "auction_id", "amount"
    )


def resolve_status_requests(
    requests: Calls,
    book: Book,
    stored_bids: DataFrame,
    products: DataFrame,
    rules: BidRules,
) -> DataFrame:
    """Return the requested product's active auction, if any, as of each status request."""
    processed, _ = _process_requests(requests, book, products, rules)
    is_bid = _is_step(desk.BID)
    order = entries.order()
    events = processed.filter(_is_accepted_bid() | _is_step(desk.SEEN))
    (slicing,) = plan_slices(events, ["auction_id"], order)
    events = with_preceding_count(
        events, "new_bids", is_bid, "auction_id", order, slicing
    )
    bid_time = when(is_bid, timestamp_micros("time"))
    events = with_preceding_max(
        events, "new_date", bid_time, "auction_id", order, slicing
    )
    prior_stats = bids_on(stored_bids, book.open_auctions).groupBy("auction_id")
    prior_stats = prior_stats.agg(
        count("*").alias("old_bids"), F.max("bid_date").alias("old_date")
    )
    return join_aggregate(
        events.filter(~is_bid), prior_stats, "auction_id", "left"
    ).select(
        "request_id",
        "product_id",
        _timestamp_or_null("expires").alias("expire_date"),
        (zeroifnull("old_bids") + col("new_bids")).alias("bid_count"),
        col("highest").alias("highest_bid"),
        greatest("old_date", "new_date").alias("last_bid_date"),
    )


def _process_requests(
    requests: Calls,
    book: Book,
    products: DataFrame,
    rules: BidRules,
    expire_until: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the processed entries, and the commands with auction ids continuing from ``book``."""
    lifecycle = entries.from_auctions(book.open_auctions)
    commands = requests.commands
    if commands is not None:
        commands = commands.withColumn(
            "auction_id", col("auction_id") + book.last_auction_id
        )
        lifecycle = union_all([lifecycle, entries.from_commands(commands)])
        lifecycle = entries.schedule_close_at_settlement(
            lifecycle, filter_by_kind(commands, "settle")
        )
    if expire_until is not None:
        lifecycle = entries.schedule_close_at_expiry(lifecycle, expire_until)
    entry_dfs = [requests.bids, entries.from_caps(products, [rules]), lifecycle]
    return (
        checkpoint(process_in_order(entry_dfs, requests.by_product, [rules])),
        commands,
    )


def _prepare_commands(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate non-bid requests, and give listings defaults and auction ids starting at 1."""
    is_listing = col("kind") == "list"
    commands = checkpoint(
        requests.filter(col("kind") != "bid")
        .select("request_id", "kind", "request_ts", *LISTING_ARGUMENTS)
        .distinct()
        .withColumn("asked_expiry", round_to_second("expire_date"))
    )
    numbered = with_preceding_count(
        commands, "listed", is_listing, None, request_order()
    )
    column_updates = {
        "auction_id": when(is_listing, col("listed") + 1),
        "expire_date": when(is_listing, col("expire_date")).otherwise(
            col("asked_expiry")
        ),
    }
    prepared = with_defaults(numbered, products).withColumns(column_updates)
    return checkpoint(prepared.drop("asked_expiry", "listed", "is_eligible"))


def _build_candidate_auctions(listings: DataFrame) -> DataFrame:
    return listings.drop("kind").withColumnsRenamed(
        {"request_ts": "listed_date", "request_id": "listing_request_id"}
    )


def _extract_outcomes(processed: DataFrame) -> DataFrame:
    def when_accepted(value: Column, *steps: int) -> Column:
        return when(_is_step(*steps) & (col("outcome") == desk.ACCEPTED), value)

    kind = (
        when(_is_step(desk.LIST), "list")
        .when(_is_step(desk.RESCHEDULE), "reschedule")
        .when(_is_step(desk.CANCEL), "cancel")
        .otherwise("bid")
    )
    amount = col("amount")
    return processed.filter(_is_present("outcome")).select(
        "request_id",
        kind.alias("kind"),
        timestamp_micros("time").alias("request_ts"),
        _null_if_absent("product_id"),
        lit(list(desk.OUTCOMES))[col("outcome").cast("int")].alias("outcome"),
        _null_if_absent("auction_id"),
        when_accepted(amount, desk.BID).alias("stored_amount"),
        when_accepted(amount, desk.LIST).alias("initial_bid_price"),
        when_accepted(_timestamp_or_null("expires"), desk.LIST, desk.RESCHEDULE).alias(
            "expire_date"
        ),
    )


def _extract_new_bids(
    processed: DataFrame, last_bid_id: int, time_slicing: Slicing
) -> DataFrame:
    order = entries.order()
    return with_sequential_ids(
        processed.filter(_is_accepted_bid()), "bid_id", order, last_bid_id, time_slicing
    ).select(
        "bid_id",
        "auction_id",
        "customer_id",
        col("amount").alias("bid_amount"),
        timestamp_micros("time").alias("bid_date"),
    )


def _apply_auction_updates(auctions: DataFrame, processed: DataFrame) -> DataFrame:
    """Update open and newly listed auctions to their latest state and flag those that changed."""
    snapshot = struct("slice", "step", "highest", "expires", "closes_time")
    new_leader = max_by("customer_id", when(_is_present("customer_id"), col("slice")))
    latest_state = (
        processed.filter(~_is_present("outcome"))
        .groupBy("auction_id")
        .agg(F.max(snapshot).alias("report"), new_leader.alias("new_leader"))
        .select("auction_id", "report.*", "new_leader")
    )
    leader = coalesce("new_leader", "leader_id")
    status = (
        when(col("closes_time") == desk.NEVER, ACTIVE)
        .when(_is_step(desk.WITHDRAWN), CANCELLED)
        .when(leader.isNotNull(), SOLD)
        .otherwise(EXPIRED)
    )
    winner = when(status == SOLD, leader).when(
        status != CANCELLED, col("winning_customer_id")
    )
    expiry = _timestamp_or_null("expires")
    closed_at = _timestamp_or_null("closes_time")
    closed_at = when(_is_step(desk.RUNNING), round_to_second(closed_at)).otherwise(
        closed_at
    )
    is_unchanged = status.eqNullSafe(col("auction_status")) & expiry.eqNullSafe(
        col("expire_date")
    )
    return auctions.join(latest_state, "auction_id").withColumns(
        {
            "expire_date": expiry,
            "auction_status": status,
            "updated_date": coalesce(closed_at, "updated_date"),
            "winning_customer_id": winner,
            "highest_bid": greatest("highest_bid", "highest"),
            "leader_id": leader,
            "is_changed": ~is_unchanged,
        }
    )


def _is_step(*steps: int) -> Column:
    return col("step").isin(*steps)


def _is_accepted_bid() -> Column:
    return _is_step(desk.BID) & (col("outcome") == desk.ACCEPTED)


def _is_present(col_name: str) -> Column:
    return col(col_name) != desk.ABSENT


def _null_if_absent(col_name: str) -> Column:
    return when(_is_present(col_name), col(col_name)).alias(col_name)


def _timestamp_or_null(col_name: str) -> Column:
    return when(col(col_name) != desk.NEVER, timestamp_micros(col_name))
