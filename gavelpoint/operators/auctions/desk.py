"""Stateful, sequential processing of each product's requests, the only step SQL cannot express.

Whether a bid is accepted depends on the last *accepted* bid, so a window function over the requests
cannot evaluate it. Spark prepares, partitions and sorts the entries; this module processes them in
a single pass, keeping only the current product's active auctions as state. Timestamps are in
microseconds. Monetary values are exchanged with Spark as decimals and processed as unscaled Python
integers, which cannot overflow.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ABSENT = -(2**63)
NEVER = 2**63 - 1

# Entry types. CAP and RUNNING entries carry state and sort before a product's requests.
CAP, RUNNING, LIST, RESCHEDULE, CANCEL, BID, STATUS = range(7)
# Output-only types: an auction closed by a request (BOUGHT, WITHDRAWN) or a snapshot for a status
# request (SEEN). An auction emitted as RUNNING with a closing time is settled at that time.
BOUGHT, WITHDRAWN, SEEN = range(7, 10)

OUTCOMES = (
    "ACCEPTED",
    "THRESHOLD_MISSING",
    "INVALID_PRODUCT",
    "NO_ACTIVE_AUCTION",
    "EXPIRED",
    "TOO_LOW",
    "UNKNOWN_CUSTOMER",
    "ALREADY_ACTIVE",
)
ACCEPTED = OUTCOMES.index("ACCEPTED")

# A request's result: (outcome code, affected auction id, stored amount).
Result = tuple[int, int, int | None]
REFUSED = {name: (code, ABSENT, None) for code, name in enumerate(OUTCOMES)}
# One (increment, close_at_cap) pair per rule set. The increment is None if there is no threshold.
RuleSets = Sequence[tuple[int | None, bool]]
Batches = Iterable[pa.RecordBatch]
# A position in request order: (time, request id).
Position = tuple[int, int]

MONEY_FIELDS = ("amount", "highest")
_MONEY = pa.decimal128(19, 4)


class Entry(NamedTuple):
    """An input or output row. Fields that do not apply keep their defaults."""

    product_id: int = ABSENT
    slice: int = 0
    step: int = ABSENT
    # The rule set that a state entry applies to; ABSENT means all rule sets.
    rule_set: int = ABSENT
    auction_id: int = ABSENT
    # The cap, opening price or bid amount. For a bid, this is the offered amount on input (None
    # bids the minimum) and the stored amount on output.
    amount: int | None = None
    highest: int | None = None
    expires: int = NEVER
    # The position in request order at which the auction is settled, unless it closes earlier.
    closes_time: int = NEVER
    closes_id: int = NEVER
    # The bidder, if a known customer. For an auction: its buyer, or its new leader in this slice.
    customer_id: int = ABSENT
    time: int = ABSENT
    request_id: int = ABSENT
    outcome: int = ABSENT


@dataclass
class Auction:
    """Mutable state of an auction that the processor has not closed yet."""

    auction_id: int
    opening: int
    highest: int | None
    expires: int
    closes: Position
    leader: int = ABSENT

    @classmethod
    def of(cls, entry: Entry) -> "Auction":
        """Create an auction from a RUNNING or LIST entry."""
        close_position = entry.closes_time, entry.closes_id
        return cls(
            entry.auction_id, entry.amount, entry.highest, entry.expires, close_position
        )

    def entry(self, product_id: int, slice: int, step: int, rule_set: int) -> Entry:
        """Convert the auction to an ``Entry``."""
        auction_fields = (
            self.auction_id,
            self.opening,
            self.highest,
            self.expires,
            *self.closes,
        )
        return Entry(product_id, slice, step, rule_set, *auction_fields, self.leader)


class RequestProcessor:
    """Evaluates requests under one rule set, for one slice of one product at a time."""

    def __init__(self, rule_set: int, increment: int | None, close_at_cap: bool):
        self.rule_set = rule_set
        self.increment = increment
        self.close_at_cap = close_at_cap
        self.product_id = self.slice = self.cap = None
        self.running: list[Auction] = []
        self.reports: list[Entry] = []

    def start(self, entry: Entry) -> None:
        """Reset the per-slice state and switch to the product and slice of ``entry``."""
        self.product_id, self.slice = entry.product_id, entry.slice
        self.cap, self.running = None, []

    def running_entries(self) -> list[Entry]:
        """Return a RUNNING entry for each auction that has not closed yet."""
        return [self._report(auction, RUNNING) for auction in self.running]

    def take(self, entry: Entry) -> Result:
        """Process an entry of any type and return its result."""
        if entry.step == BID:
            return self.bid(
                entry.time, entry.request_id, entry.customer_id, entry.amount
            )
        if entry.step >= LIST:
            self._settle_by((entry.time, entry.request_id))
            if entry.step == LIST:
                return self._list(entry)
            if not self.running:
                return REFUSED["NO_ACTIVE_AUCTION"]
            return self._look_up(entry) if entry.step == STATUS else self._amend(entry)
        if entry.step == CAP:
            self.cap = entry.amount
        else:
            self.running.append(Auction.of(entry))
        return ABSENT, ABSENT, None

    def bid(
        self, time: int, request_id: int, bidder_id: int, bid_amount: int | None
    ) -> Result:
        """Place a bid on the latest active auction."""
        running = self.running
        if running and running[-1].closes[0] <= time:
            self._settle_by((time, request_id))
        if self.increment is None:
            return REFUSED["THRESHOLD_MISSING"]
        if self.cap is None:
            return REFUSED["INVALID_PRODUCT"]
        if not running:
            return REFUSED["NO_ACTIVE_AUCTION"]
        auction = running[-1]
        if auction.expires <= time:
            return REFUSED["EXPIRED"]
        highest_bid = auction.highest
        min_bid = (
            auction.opening if highest_bid is None else highest_bid
        ) + self.increment
        if bid_amount is None:
            bid_amount = min_bid
        elif bid_amount < min_bid:
            return REFUSED["TOO_LOW"]
        if bidder_id == ABSENT:
            return REFUSED["UNKNOWN_CUSTOMER"]
        capped_amount = bid_amount if bid_amount < self.cap else self.cap
        if highest_bid is None or capped_amount > highest_bid:
            auction.highest, auction.leader = capped_amount, bidder_id
        if capped_amount == self.cap and self.close_at_cap:
            auction.closes, auction.leader = (time, request_id), bidder_id
            self.reports.append(self._report(running.pop(), BOUGHT))
        return ACCEPTED, auction.auction_id, capped_amount

    def _list(self, entry: Entry) -> Result:
        if self.cap is None:
            return REFUSED["INVALID_PRODUCT"]
        if self.running:
            return REFUSED["ALREADY_ACTIVE"]
        self.running.append(Auction.of(entry))
        return ACCEPTED, entry.auction_id, entry.amount

    def _look_up(self, entry: Entry) -> Result:
        snapshot = self._report(self.running[-1], SEEN)
        self.reports.append(
            snapshot._replace(time=entry.time, request_id=entry.request_id)
        )
        return ACCEPTED, snapshot.auction_id, None

    def _amend(self, entry: Entry) -> Result:
        """Reschedule or cancel every auction that is still unsettled as of this request."""
        position = entry.time, entry.request_id
        auctions, self.running = self.running, []
        for auction in auctions:
            if auction.closes <= position:
                self.reports.append(self._report(auction, RUNNING))
            elif entry.step == CANCEL:
                auction.closes = position
                self.reports.append(self._report(auction, WITHDRAWN))
            else:
                auction.expires = entry.expires
                auction.closes = entry.closes_time, entry.closes_id
                self.running.append(auction)
        return ACCEPTED, auctions[-1].auction_id, None

    def _settle_by(self, position: Position) -> None:
        while self.running and self.running[-1].closes <= position:
            self.reports.append(self._report(self.running.pop(), RUNNING))

    def _report(self, auction: Auction, step: int) -> Entry:
        return auction.entry(self.product_id, self.slice, step, self.rule_set)


def decide_slices(batches: Batches, rule_sets: RuleSets) -> Iterator[pa.RecordBatch]:
    """Yield the outcome of every request and the state of every auction at the end of its slice."""
    processors = [
        RequestProcessor(index, *rules) for index, rules in enumerate(rule_sets)
    ]
    for input_batch in batches:
        for processor in processors:
            batch = input_batch.filter(
                np.isin(input_batch["rule_set"], [ABSENT, processor.rule_set])
            )
            # Fast path: most rows are bids that continue a slice. Only the rest need an Entry.
            is_fast_path = batch["step"].to_numpy() == BID
            for key in (batch["product_id"].to_numpy(), batch["slice"].to_numpy()):
                is_fast_path[1:] &= key[1:] == key[:-1]
            is_fast_path[:1] = False
            slow_path_entries = entries_of(batch.filter(~is_fast_path))
            bid_columns = map(
                _from_arrow_column,
                batch.select(["time", "request_id", "customer_id", "amount"]),
            )
            results: list[int | None] = []
            for use_fast_path, time, request_id, bidder_id, bid_amount in zip(
                is_fast_path.tolist(), *bid_columns
            ):
                if use_fast_path:
                    results += processor.bid(time, request_id, bidder_id, bid_amount)
                    continue
                entry = next(slow_path_entries)
                if (
                    entry.product_id != processor.product_id
                    or entry.slice != processor.slice
                ):
                    processor.reports += processor.running_entries()
                    processor.start(entry)
                results += processor.take(entry)
            yield _build_outcome_batch(batch, results, processor.rule_set)
            yield to_record_batch(processor.reports)
            processor.reports.clear()
    yield to_record_batch(
        [entry for processor in processors for entry in processor.running_entries()]
    )


def entries_of(batch: pa.RecordBatch) -> Iterator[Entry]:
    """Iterate over a batch's rows as entries. The batch must have all fields of ``Entry``."""
    return map(Entry._make, zip(*map(_from_arrow_column, batch.columns)))


def to_record_batch(entries: Sequence[Entry]) -> pa.RecordBatch:
    """Convert entries to an Arrow record batch."""
    columns = zip(*entries) if entries else [()] * len(Entry._fields)
    return pa.record_batch(
        list(map(_to_arrow_column, Entry._fields, columns)), Entry._fields
    )


def _from_arrow_column(column: pa.Array) -> list[int | None]:
    if column.type != _MONEY:
        return column.to_numpy().tolist()
    words = np.frombuffer(
        column.buffers()[1], np.int64, 2 * len(column), 16 * column.offset
    )
    low_words = words[::2]
    carry = words[1::2] - (words[::2] >> 63)
    unscaled = low_words.astype(object)
    unscaled[carry != 0] += carry[carry != 0].astype(object) << 64
    unscaled[column.is_null().to_numpy(zero_copy_only=False)] = None
    return unscaled.tolist()


def _to_arrow_column(field: str, values: Sequence[int | None]) -> pa.Array:
    if field not in MONEY_FIELDS:
        return pa.array(values, pa.int64())
    packed = [
        None if n is None else n.to_bytes(16, "little", signed=True) for n in values
    ]
    return pa.array(packed, pa.binary(16)).view(_MONEY)


def _build_outcome_batch(
    batch: pa.RecordBatch, results: list, rule_set: int
) -> pa.RecordBatch:
    result_columns = {"rule_set": np.full(len(batch), rule_set)} | {
        field: _to_arrow_column(field, results[offset::3])
        for offset, field in enumerate(("outcome", "auction_id", "amount"))
    }
    columns = [result_columns.get(field, batch[field]) for field in Entry._fields]
    return pa.record_batch(columns, Entry._fields).filter(
        batch["step"].to_numpy() >= LIST
    )
