"""Test the auction rules against hand-calculated results."""

from decimal import Decimal
from typing import NamedTuple

import pytest

from gavelpoint.operators.auctions.replay import COMMAND_KINDS
from gavelpoint.operators.auctions.rules import BidRules, Threshold
from gavelpoint.plans import auction_jobs, auction_reports
from gavelpoint.plans.ledger import Ledger, build_replay_changes
from tests.support import amount, timestamp_at, collect_rows, write_tables

CUSTOMERS = [{"customer_id": 3}, {"customer_id": 4}]


def listing(price=None, expiry=None):
    return {"kind": "list", "initial_bid_price": amount(price), "expire_date": expiry}


def bid(bid_amount=None, customer=3):
    return {"kind": "bid", "bid_amount": amount(bid_amount), "customer_id": customer}


def reschedule(expiry):
    return {"kind": "reschedule", "expire_date": expiry}


CANCEL = {"kind": "cancel"}
STATUS_REQUEST = {"kind": "status"}


class Case(NamedTuple):
    """Requests for one product, sent hourly from hour 0. Settlement runs at hour 5.5.

    ``results`` holds each request's expected stored amount, or its outcome if there is no
    amount. ``STATUS_REQUEST`` entries have no result.
    """

    calls: list[dict]
    results: list[str]
    auctions: list[tuple[str, int | None]]
    product: dict = {}


CLOSE_AT_CAP_CASES = {
    "a bid at the cap ends the auction": Case(
        [
            listing(),
            bid(),
            bid("30.05"),
            bid("999999"),
            reschedule(timestamp_at(hours=3)),
            bid(),
        ],
        ["30", "30.05", "TOO_LOW", "40", "NO_ACTIVE_AUCTION", "NO_ACTIVE_AUCTION"],
        [("Sold", 3)],
    ),
    "half the list price is rounded up": Case(
        [listing()],
        ["5.0001"],
        [("Active", None)],
        {"make_flag": True, "list_price": Decimal("10.0001")},
    ),
    "a future end of sale already excludes": Case(
        [listing("5"), bid()],
        ["INVALID_PRODUCT"] * 2,
        [],
        {"sell_end_date": timestamp_at(days=99)},
    ),
    "the first bid must beat the opening price": Case(
        [listing(), bid("30"), bid(), bid(), bid()],
        ["30", "TOO_LOW", "30.05", "30.10", "30.15"],
        [("Active", None)],
    ),
    "a rejected bid does not raise the minimum": Case(
        [listing("10"), bid("10.03"), bid("10.06")],
        ["10", "TOO_LOW", "10.06"],
        [("Active", None)],
    ),
    "the minimum is checked before the cap": Case(
        [listing("39.98"), bid("40"), bid(customer=4)],
        ["39.98", "TOO_LOW", "40"],
        [("Sold", 4)],
    ),
    "the cap may lie below the opening price": Case(
        [listing("50"), bid()], ["50", "40"], [("Sold", 3)]
    ),
    "the customer is checked last": Case(
        [listing(), bid("1", 99), bid("35", 99), bid("35", None), bid("31")],
        ["30", "TOO_LOW", "UNKNOWN_CUSTOMER", "UNKNOWN_CUSTOMER", "31"],
        [("Active", None)],
    ),
    "a bid at the very expiry is too late": Case(
        [listing(expiry=timestamp_at(hours=2)), bid(customer=4), bid()],
        ["30", "30.05", "EXPIRED"],
        [("Sold", 4)],
    ),
    "an overdue auction blocks relisting until it is settled": Case(
        [
            listing(expiry=timestamp_at(hours=-1)),
            listing(),
            *[STATUS_REQUEST] * 4,
            listing(),
        ],
        ["30", "ALREADY_ACTIVE", "30"],
        [("Expired", None), ("Active", None)],
    ),
    "settlement includes an expiry at its own moment": Case(
        [listing(expiry=timestamp_at(hours=5.5))], ["30"], [("Expired", None)]
    ),
    "clearing the expiry revives an overdue auction": Case(
        [listing(expiry=timestamp_at(hours=1)), bid(), reschedule(None), bid()],
        ["30", "EXPIRED", "ACCEPTED", "30.05"],
        [("Active", None)],
    ),
    "a relisting starts from its own opening price": Case(
        [listing(), bid("35"), CANCEL, CANCEL, listing(), bid()],
        ["30", "35", "ACCEPTED", "NO_ACTIVE_AUCTION", "30", "30.05"],
        [("Cancelled", None), ("Active", None)],
    ),
}
STAY_OPEN_CASES = {
    "a bid at the cap leaves the auction running": Case(
        [
            listing(),
            bid(),
            bid("30.05"),
            bid("999999"),
            reschedule(timestamp_at(hours=3)),
            bid(),
        ],
        ["30", "30.05", "TOO_LOW", "40", "ACCEPTED", "EXPIRED"],
        [("Sold", 3)],
    ),
    "the first of tied bids wins": Case(
        [
            listing(expiry=timestamp_at(hours=5)),
            bid("999999", 4),
            bid("40"),
            bid("999999"),
            bid(),
        ],
        ["30", "40", "TOO_LOW", "40", "40"],
        [("Sold", 4)],
    ),
}


def write_cases(folder, cases):
    products = []
    requests = [
        {"kind": "settle", "request_ts": timestamp_at(hours=5.5, milliseconds=-500)}
    ]
    for product_id, case in enumerate(cases):
        default_product = {
            "product_id": product_id,
            "make_flag": False,
            "list_price": Decimal(40),
        }
        products.append(default_product | case.product)
        for hour, request in enumerate(case.calls):
            requests.append(
                request
                | {"product_id": product_id, "request_ts": timestamp_at(hours=hour)}
            )
    log = [
        request | {"request_id": request_id}
        for request_id, request in enumerate(requests)
    ]
    return write_tables(
        folder, product=products, auction_request=log, sales_customer=CUSTOMERS
    )


@pytest.fixture(scope="module")
def played(spark, tmp_path_factory):
    """Run one replay per rule set and return the outcomes and auctions for each case."""
    results_by_case = {}
    for cases, close_at_cap in ((CLOSE_AT_CAP_CASES, True), (STAY_OPEN_CASES, False)):
        ledger = Ledger(
            spark, None, write_cases(tmp_path_factory.mktemp("cases"), cases.values())
        )
        result = ledger.replay(
            ledger.log(), COMMAND_KINDS, BidRules(close_at_cap=close_at_cap)
        )
        ledger.commit(build_replay_changes(result))
        outcomes = ledger["request_outcome"].orderBy("request_id").collect()
        auctions = ledger["auction"].orderBy("auction_id").collect()
        for product_id, name in enumerate(cases):
            results_by_case[name] = [
                [row for row in rows if row.product_id == product_id]
                for rows in (outcomes, auctions)
            ]
    return results_by_case


@pytest.mark.parametrize("name", CLOSE_AT_CAP_CASES | STAY_OPEN_CASES)
def test_replay_matches_expected_results(played, name):
    case, (outcomes, auctions) = (CLOSE_AT_CAP_CASES | STAY_OPEN_CASES)[name], played[
        name
    ]
    results = [
        row.stored_amount or row.initial_bid_price or row.outcome for row in outcomes
    ]
    assert results == [
        Decimal(text) if text[0].isdigit() else text for text in case.results
    ]
    assert [
        (row.auction_status, row.winning_customer_id) for row in auctions
    ] == case.auctions


@pytest.mark.parametrize("query", [auction_jobs.place_bids, auction_reports.check_bids])
def test_missing_threshold_rejects_all_bids(spark, odd_folder, query):
    outcomes_df = query(spark, odd_folder, threshold=None)
    distinct_df = outcomes_df.select(
        "outcome", "error_code", "stored_amount"
    ).distinct()
    assert collect_rows(distinct_df) == [("THRESHOLD_MISSING", 50010, None)]


def test_default_expiry_is_full_week_across_dst_transition(spark, tmp_path):
    request = listing() | {
        "request_id": 1,
        "request_ts": timestamp_at(days=64, milliseconds=500),
    }
    folder = write_tables(tmp_path, auction_request=[request])
    defaults_df = auction_reports.listing_defaults(spark, folder)
    assert collect_rows(defaults_df) == [
        (1, None, None, timestamp_at(days=71, seconds=1))
    ]


@pytest.mark.parametrize(
    "increment, multiplier", [("-0.05", "1"), ("0.00001", "1"), ("1", "-1")]
)
def test_threshold_rejects_negative_values_and_excess_decimal_places(
    increment, multiplier
):
    with pytest.raises(ValueError, match="at least 0"):
        Threshold(Decimal(increment), Decimal(multiplier))
