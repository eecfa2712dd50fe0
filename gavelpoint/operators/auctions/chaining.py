"""Resolve the initial state of each slice of a hot product from summaries instead of its requests.

A *speculative replay* processes one slice from an estimated state and produces a ``Summary`` of
bounded size. The *chain* propagates the product's actual state through those summaries. A slice is
resolved exactly if the estimate was correct, or if the active auction stays open past the slice and
only its price was wrong. Otherwise the slice is flagged for another replay, and propagation
continues with an improved estimate.

Price tables rely on two invariants. A minimum bid adds one increment, so once those increments are
subtracted from later offers (the *net* offer), minimum bids only need to be counted. And the net
price is always less than one increment below the best net offer so far. Therefore only a new best
offer can be accepted, and a price estimate is never off by more than one increment.

This module is pickled by value for the executors, so ``desk`` is its only allowed project import.
"""

import hashlib
from ast import literal_eval
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import astuple, replace
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa

from gavelpoint.operators.auctions.desk import (
    ABSENT,
    BID,
    CANCEL,
    CAP,
    LIST,
    NEVER,
    RESCHEDULE,
    RUNNING,
    Auction,
    Batches,
    RequestProcessor,
    Entry,
    Position,
    RuleSets,
    to_record_batch,
    entries_of,
)

# Step value of a marker entry that requests a speculative replay of its slice.
DOUBT = -1
# A price table covers one increment on each side of the estimated price, plus this many rows.
SPARE_PRICE_ROWS = 16
# A replay receives up to twice as many active auctions as the previous one ended, plus this many.
SPARE_AUCTIONS = 32


class Summary(NamedTuple):
    """The result of one speculative replay of a slice."""

    # The latest active auction before and after the slice.
    before: Auction | None
    after: Auction | None
    # The count and digest of the replay's input auctions, and how many of them ended.
    given: int
    digest: str
    used_up: int
    last_call: Position
    # The first reschedule or cancel request. Auctions still open at that point take ``terms`` as
    # their final expiry and closing position, or have ended if ``terms`` is None.
    first_amendment: Position | None
    terms: tuple[int, Position] | None
    # For an auction that stays open past the slice: the number of minimum bids, the best net offer,
    # and rows of (exclusive lower bound, inclusive upper bound, result) that map the initial
    # minimum bid to the last accepted net offer.
    automatic_bids: int
    best_offer: int | None
    prices: list[tuple[int | None, int, int]]

    def dump(self) -> str:
        """Serialize the summary as a Python literal."""
        return repr(
            tuple(
                astuple(value) if isinstance(value, Auction) else value
                for value in self
            )
        )

    @classmethod
    def load(cls, text: str) -> "Summary":
        """Deserialize a summary produced by ``dump``."""
        before, after, *rest = literal_eval(text)
        return cls(before and Auction(*before), after and Auction(*after), *rest)

    def amended(self, auction: Auction) -> Auction | None:
        """Apply the slice's reschedule and cancel requests, returning None if the auction ended."""
        if self.first_amendment is None:
            return auction
        if self.terms is None or auction.closes <= self.first_amendment:
            return None
        return replace(auction, expires=self.terms[0], closes=self.terms[1])


class _SpeculativeReplay:
    """Replays a slice and tracks what is needed to derive its result for other initial states."""

    def __init__(self, processor: RequestProcessor):
        self._desk, self._given = processor, []
        self._last_call = (ABSENT, ABSENT)
        self._first_amendment = None
        self._terms: tuple[int, Position] | None = NEVER, (NEVER, NEVER)
        self._automatic_bids, self._best_offers = 0, []

    def take(self, entry: Entry) -> None:
        self._desk.take(entry)
        if entry.step == RUNNING:
            self._given.append(Auction.of(entry))
            self._terms = entry.expires, (NEVER, NEVER)
        elif entry.step >= LIST:
            self._last_call = entry.time, entry.request_id
            if self._terms and entry.step == BID:
                self._note_bid(entry)
            elif self._terms and entry.step in (RESCHEDULE, CANCEL):
                self._first_amendment = self._first_amendment or self._last_call
                has_ended = entry.step == CANCEL or self._terms[1] <= self._last_call
                self._terms = (
                    None if has_ended else (entry.expires, Auction.of(entry).closes)
                )

    def summary(self) -> Summary:
        active_auctions = self._desk.running
        before = self._given[-1] if self._given else None
        after = replace(active_auctions[-1], leader=ABSENT) if active_auctions else None
        is_preexisting = before and after and after.auction_id <= before.auction_id
        return Summary(
            before,
            after,
            len(self._given),
            _hash_state(self._given),
            len(self._given) - (len(active_auctions) if is_preexisting else 0),
            self._last_call,
            self._first_amendment,
            self._terms,
            self._automatic_bids,
            self._best_offers[-1] if self._best_offers else None,
            self._price_table() if before and self._best_offers else [],
        )

    def _note_bid(self, bid: Entry) -> None:
        increment = self._desk.increment
        offers = self._best_offers
        is_open = (
            increment is not None
            and self._desk.cap is not None
            and bid.time < self._terms[0]
        )
        if not is_open or bid.customer_id == ABSENT:
            return
        if bid.amount is None:
            self._automatic_bids += 1
            return
        net_offer = bid.amount - self._automatic_bids * increment
        if not offers or net_offer > offers[-1]:
            offers.append(net_offer)

    def _price_table(self) -> list[tuple[int | None, int, int]]:
        increment = self._desk.increment
        offers = self._best_offers
        results = offers.copy()
        for idx in reversed(range(len(offers))):
            next_idx = bisect_left(offers, offers[idx] + increment, idx + 1)
            if next_idx < len(offers):
                results[idx] = results[next_idx]
        rows = []
        for result, group in groupby(zip(offers, results), itemgetter(1)):
            rows.append((rows[-1][1] if rows else None, max(group)[0], result))
        low, high = (
            bisect_left(
                rows, _current_price(self._given[-1]) + offset, key=itemgetter(1)
            )
            for offset in (0, 2 * increment)
        )
        return rows[max(low - SPARE_PRICE_ROWS, 0) : high + SPARE_PRICE_ROWS + 1]


class _SliceChain:
    """Propagates one product's active auctions, ordered oldest first, through its slices."""

    def __init__(
        self,
        state: list[Entry],
        rule_set: int,
        increment: int | None,
        close_at_cap: bool,
    ):
        entries = [entry for entry in state if entry.rule_set in (ABSENT, rule_set)]
        self._product_id = state[0].product_id
        self._rule_set = rule_set
        self._increment = increment or 0
        self._sells_at_cap = close_at_cap
        self._caps = [entry for entry in entries if entry.step == CAP]
        active_auctions = (
            Auction.of(entry) for entry in entries if entry.step == RUNNING
        )
        self._running = sorted(active_auctions, key=attrgetter("auction_id"))

    def pass_slice(
        self, slice_id: int, summary: Summary | None, is_last: bool
    ) -> list[Entry]:
        """Advance past a slice and return its initial state, plus ``DOUBT`` if it needs a replay.

        A slice receives the auctions it ends or bids on. The last slice receives all that remain.
        """
        before, is_exact = self._running, False
        if summary:
            self._running, is_exact = self._after(summary)
        if not is_exact:
            required = before[
                -SPARE_AUCTIONS - 2 * (summary.used_up if summary else 0) :
            ]
        else:
            unaffected_ids = (
                set()
                if is_last
                else {auction.auction_id for auction in self._running[:-1]}
            )
            required = [
                auction
                for auction in before
                if auction.auction_id not in unaffected_ids
            ]
        return [
            *(
                cap._replace(slice=slice_id, rule_set=self._rule_set)
                for cap in self._caps
            ),
            *(
                auction.entry(self._product_id, slice_id, RUNNING, self._rule_set)
                for auction in required
            ),
            *[Entry(self._product_id, slice_id, DOUBT, self._rule_set)]
            * (not is_exact),
        ]

    def _after(self, summary: Summary) -> tuple[list[Auction], bool]:
        """Return the auctions that are active after a slice, and whether the result is exact."""
        latest = self._running[-1] if self._running else None
        amended = list(filter(None, map(summary.amended, self._running)))
        all_ended = summary.used_up == summary.given
        after = list(filter(None, [summary.after]))
        if summary.digest == _hash_state(self._running[-summary.given :]):
            if all_ended:
                return after, summary.given == len(self._running)
            n_older = bisect_left(
                amended, summary.after.auction_id, key=attrgetter("auction_id")
            )
            return amended[:n_older] + after, True

        latest_amended = latest and summary.amended(latest)
        if latest_amended and latest_amended.closes > summary.last_call:
            updated, is_price_exact = self._raised(latest_amended, summary)
            if updated:
                same_expiry = (
                    summary.before is not None
                    and summary.before.expires == latest.expires
                )
                return amended[:-1] + [updated], is_price_exact and same_expiry
        if all_ended:
            return after, False
        remaining = amended[: max(len(amended) - max(summary.used_up, 1), 0)]
        if remaining and summary.used_up:
            remaining[-1] = replace(remaining[-1], highest=summary.after.highest)
        return remaining, False

    def _raised(
        self, auction: Auction, summary: Summary
    ) -> tuple[Auction | None, bool]:
        """Return the auction after the slice's bids (None if sold) and whether the result is exact."""
        net_price = _current_price(auction)
        is_exact = True
        min_bid = net_price + self._increment
        if summary.best_offer is not None and min_bid <= summary.best_offer:
            idx = bisect_left(summary.prices, min_bid, key=itemgetter(1))
            lower_bound, _, result = (
                summary.prices[idx] if idx < len(summary.prices) else (min_bid,) * 3
            )
            is_exact = lower_bound is None or lower_bound < min_bid
            net_price = result if is_exact else summary.best_offer
        elif not summary.automatic_bids:
            return auction, True
        price = net_price + summary.automatic_bids * self._increment
        cap = self._caps[0].amount
        if price >= cap and self._sells_at_cap:
            return None, False
        capped_price = min(price, cap)
        highest = (
            capped_price
            if auction.highest is None
            else max(auction.highest, capped_price)
        )
        return replace(auction, highest=highest), is_exact


def try_slices(batches: Batches, rule_sets: RuleSets) -> Iterator[pa.RecordBatch]:
    """Speculatively replay each flagged slice from its state entries and yield the summaries."""
    entries = chain.from_iterable(map(entries_of, batches))
    for (product_id, slice_id), slice_entries in groupby(
        entries, attrgetter("product_id", "slice")
    ):
        replays: dict[int, _SpeculativeReplay] = {}
        for entry in slice_entries:
            if entry.step == DOUBT:
                replays[entry.rule_set] = _SpeculativeReplay(
                    RequestProcessor(entry.rule_set, *rule_sets[entry.rule_set])
                )
                continue
            for rule_set, replay in replays.items():
                if entry.rule_set in (ABSENT, rule_set):
                    replay.take(entry)
        for rule_set, replay in replays.items():
            key = {
                "product_id": [product_id],
                "slice": [slice_id],
                "rule_set": [rule_set],
            }
            yield pa.record_batch(key | {"summary": [replay.summary().dump()]})


def chain_slices(
    state: pa.Table,
    summaries: pa.Table,
    slices: Mapping[int, range],
    rule_sets: RuleSets,
) -> pa.Table:
    """Derive each slice's state entries from a product's initial ``state`` and summaries so far."""
    initial_state = [
        entry for batch in state.to_batches() for entry in entries_of(batch)
    ]
    summaries_by_key = {
        (row["rule_set"], row["slice"]): row["summary"] for row in summaries.to_pylist()
    }
    slice_ids = slices[initial_state[0].product_id]
    entries = []
    for rule_set, rules in enumerate(rule_sets):
        slice_chain = _SliceChain(initial_state, rule_set, *rules)
        for slice_id in slice_ids:
            serialized = summaries_by_key.get((rule_set, slice_id))
            entries += slice_chain.pass_slice(
                slice_id,
                serialized and Summary.load(serialized),
                slice_id == slice_ids[-1],
            )
    return pa.Table.from_batches([to_record_batch(entries)])


def _hash_state(auctions: list[Auction]) -> str:
    return hashlib.sha256(repr(auctions).encode()).hexdigest()


def _current_price(auction: Auction) -> int:
    return auction.opening if auction.highest is None else auction.highest
