"""Check that a product's request outcomes do not depend on slice or batch boundaries."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelpoint.operators.auctions import chaining, desk
from gavelpoint.operators.auctions.desk import ABSENT, NEVER, Entry

deadlines = st.integers(0, 30) | st.just(NEVER)
amounts = st.integers(0, 40)
bidders = st.integers(1, 3)
terms = {"expires": deadlines, "closes_time": deadlines, "closes_id": st.just(NEVER)}
auctions = st.fixed_dictionaries(
    {"amount": amounts, "highest": amounts | st.none()} | terms
)
COMMANDS = [desk.LIST, desk.RESCHEDULE, desk.CANCEL, desk.STATUS]
calls = st.fixed_dictionaries(
    {"step": st.just(desk.BID), "amount": amounts | st.none(), "customer_id": bidders}
) | st.fixed_dictionaries(
    {"step": st.sampled_from(COMMANDS), "amount": amounts} | terms
)


def to_arrow_table(entries) -> pa.Table:
    sorted_entries = sorted(
        entries, key=lambda row: (row.slice, row.time, row.step, row.auction_id)
    )
    return pa.Table.from_batches([desk.to_record_batch(sorted_entries)])


def process_entries(entries, rules, batch_rows):
    output_batches = desk.decide_slices(
        to_arrow_table(entries).to_batches(batch_rows), [rules]
    )
    return [entry for batch in output_batches for entry in desk.entries_of(batch)]


def compute_initial_states(state, log, rules, batch_rows):
    """Compute each slice's initial state, alternating chaining and trial runs like the Spark job."""
    slices = {1: range(max([0, *(entry.slice for entry in log)]) + 2)}
    summaries = {}
    for _ in range(4 * len(slices[1])):
        summary_table = pa.Table.from_pylist(list(summaries.values()))
        chained = chaining.chain_slices(
            to_arrow_table(state), summary_table, slices, [rules]
        )
        initial_states = list(desk.entries_of(chained.to_batches()[0]))
        unresolved_slices = {
            entry.slice for entry in initial_states if entry.step == chaining.DOUBT
        }
        if not unresolved_slices:
            return initial_states
        trial_input = to_arrow_table(
            entry for entry in log + initial_states if entry.slice in unresolved_slices
        )
        for batch in chaining.try_slices(trial_input.to_batches(batch_rows), [rules]):
            summaries |= {row["slice"]: row for row in batch.to_pylist()}
    raise AssertionError("the passes make no progress")


def get_final_state(entries):
    """Return each request's outcome and each auction's latest state and last known top bidder."""
    latest = {}
    for entry in sorted(entries, key=lambda entry: entry.slice):
        key = entry.request_id, entry.auction_id, entry.step == desk.SEEN
        if entry.step == desk.SEEN:
            entry = entry._replace(customer_id=ABSENT)
        elif entry.customer_id == ABSENT and key in latest:
            entry = entry._replace(customer_id=latest[key].customer_id)
        latest[key] = entry._replace(slice=0)
    return latest


def assert_slicing_invariant(cap, stored_auctions, log, rules, batch_rows):
    state = [Entry(product_id=1, step=desk.CAP, amount=cap)]
    for auction_id, auction in enumerate(stored_auctions):
        state.append(
            Entry(product_id=1, step=desk.RUNNING, auction_id=auction_id, **auction)
        )
    slice_ids = itertools.accumulate(int(starts_slice) for _, starts_slice in log)
    log = [
        Entry(1, slice_id, auction_id=100 + time, time=time, request_id=time, **request)
        for time, ((request, _), slice_id) in enumerate(zip(log, slice_ids))
    ]
    unsliced = process_entries(
        state + [entry._replace(slice=0) for entry in log], rules, 1000
    )
    sliced = process_entries(
        compute_initial_states(state, log, rules, batch_rows) + log, rules, batch_rows
    )
    assert get_final_state(sliced) == get_final_state(unsliced)


@settings(max_examples=300, deadline=None, database=None)
@given(
    stored=st.lists(auctions, max_size=5),
    log=st.lists(st.tuples(calls, st.booleans()), max_size=30),
    rules=st.tuples(st.integers(0, 8) | st.none(), st.booleans()),
    batch_rows=st.integers(1, 9),
)
def test_chained_slices_match_sequential_replay(stored, log, rules, batch_rows):
    assert_slicing_invariant(35, stored, log, rules, batch_rows)


@pytest.mark.parametrize("spare", [1, 16])
def test_slicing_invariant_holds_for_slowly_rising_bids_with_small_summaries(
    monkeypatch, spare
):
    monkeypatch.setattr(chaining, "SPARE_PRICE_ROWS", spare - 1)
    monkeypatch.setattr(chaining, "SPARE_AUCTIONS", spare)
    rng = random.Random(spare)

    def generate_terms(now, price):
        expires = rng.choice([NEVER, NEVER, now + rng.randint(-5, 150)])
        closes = rng.choice([NEVER, min(NEVER, expires + rng.randint(0, 40))])
        return {"amount": price, "expires": expires, "closes_time": closes}

    for _ in range(400):
        auto_bid_rate = rng.choice([0, 0.2, 1])
        command_rate = rng.choice([0, 0.02, 0.2])
        offer = 0
        log = []
        for now in range(200):
            offer = (offer + rng.randint(-1, 3)) * (rng.random() > 0.01)
            bid_amount = None if rng.random() < auto_bid_rate else offer
            request = {
                "step": desk.BID,
                "amount": bid_amount,
                "customer_id": rng.choice([1, 2, 3, ABSENT]),
            }
            if rng.random() < command_rate:
                request = {
                    "step": rng.choices(COMMANDS, [8, 8, 1, 2])[0]
                } | generate_terms(now, offer)
            log.append((request, rng.random() < 0.05))
        stored_auctions = [
            generate_terms(0, rng.randint(0, 70))
            for _ in range(rng.choice([0, 1, 1, 12]))
        ]
        rules = rng.choice([0, 1, 5, 9]), rng.random() < 0.7
        assert_slicing_invariant(
            rng.choice([60, 150, 10**6]), stored_auctions, log, rules, 64
        )


def test_extreme_amounts_round_trip_through_arrow():
    ticks = [
        None,
        0,
        -1,
        2**63 - 1,
        2**63,
        -(2**63),
        -(2**63) - 1,
        10**19 - 1,
        1 - 10**19,
    ]
    batch = desk.to_record_batch([Entry(amount=amount) for amount in ticks])
    assert [
        amount and amount * 10_000 for amount in batch["amount"].to_pylist()
    ] == ticks
    assert [entry.amount for entry in desk.entries_of(batch[3:])] == ticks[3:]
