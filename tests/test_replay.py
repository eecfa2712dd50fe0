"""Test that replaying mixed request logs produces the same tables as sequential processing."""

import itertools
import os
from collections import Counter
from contextlib import nullcontext
from decimal import Decimal

import pytest

from gavelpoint.operators.auctions import entries
from gavelpoint.operators.auctions.rules import Threshold
from gavelpoint.plans import auction_jobs, auction_reports
from gavelpoint.sources.output import OutputFolder
from gavelpoint.sources.schemas import AUCTION_COLUMNS, BID_COLUMNS
from gavelpoint.streaming import auctions as streams
from tests import made_up
from tests.auction_model import ALL_KINDS, AuctionModel, came_in_time
from tests.support import (
    assert_same_rows,
    timestamp_at,
    finely_sliced,
    select_columns,
    read_tables,
    stopped_at_commit,
    write_table,
    write_tables,
)

OUTCOME_COLUMNS = ["request_id", "kind", "outcome", "auction_id", "stored_amount"]
REPLAY_TABLES = ("auction_request", "auction", "bid", "product", "sales_customer")


def assert_output_matches_model(spark, output_dir, model):
    output_folder = OutputFolder(spark, output_dir)
    outcomes_df = (
        output_folder["request_outcome"]
        .filter("outcome != 'LATE'")
        .select(OUTCOME_COLUMNS)
    )
    assert_same_rows(outcomes_df, select_columns(model.outcomes, OUTCOME_COLUMNS))
    assert_same_rows(
        output_folder["auction"], select_columns(model.auctions, AUCTION_COLUMNS)
    )
    assert_same_rows(output_folder["bid"], select_columns(model.bids, BID_COLUMNS))


def get_expected_request_results(model):
    return [
        (row["request_id"], row["outcome"] == "ACCEPTED", row.get("stored_amount"))
        for row in model.outcomes
        if row["kind"] != "settle"
    ]


def test_synthetic_log_covers_every_outcome(odd_tables):
    model = AuctionModel(odd_tables).run(odd_tables["auction_request"])
    assert len({(row["kind"], row["outcome"]) for row in model.outcomes}) == 14


def test_sample_log_replay_matches_model(spark, data_dir, tmp_path):
    tables = read_tables(data_dir / "sf0.01", *REPLAY_TABLES)
    model = AuctionModel(tables).run(tables["auction_request"])
    result_df = auction_jobs.replay_commands(spark, data_dir / "sf0.01", tmp_path)
    assert_same_rows(result_df, get_expected_request_results(model))
    assert_output_matches_model(spark, tmp_path, model)


def test_edge_case_replay_matches_model(spark, odd_tables, odd_folder, tmp_path):
    auction_jobs.replay_commands(spark, odd_folder, tmp_path)
    assert_output_matches_model(
        spark, tmp_path, AuctionModel(odd_tables).run(odd_tables["auction_request"])
    )


@pytest.mark.parametrize(
    "seed, increment, multiplier",
    [(2, "0.05", "1"), (3, "0.02", "1.1"), (4, "0", "0.9999")],
)
def test_slicing_hot_products_preserves_results(
    spark, fine_slices, tmp_path, seed, increment, multiplier
):
    tables = made_up.generate_auction_tables(seed, products=200)
    threshold = Threshold(Decimal(increment), Decimal(multiplier))
    input_dir = write_tables(tmp_path / "in", **tables)
    auction_jobs.replay_commands(
        spark, input_dir, tmp_path / "out", threshold=threshold
    )
    model = AuctionModel(tables, threshold.increment, threshold.multiplier)
    assert_output_matches_model(
        spark, tmp_path / "out", model.run(tables["auction_request"])
    )


def test_handles_amounts_up_to_decimal_limit(spark, tmp_path):
    max_amount = Decimal("999999999999999.9999")
    amounts = [
        Decimal(40),
        Decimal("91e13"),
        Decimal("99e13"),
        max_amount - Decimal("0.05"),
        max_amount,
    ]
    cases = itertools.product(
        amounts, [-max_amount, *amounts], [None, -max_amount, *amounts]
    )
    tables = dict.fromkeys(REPLAY_TABLES, []) | {"sales_customer": [{"customer_id": 1}]}
    rows = [
        dict.fromkeys(["product_id", "auction_id", "request_id"], case_id)
        | {
            "list_price": list_price,
            "initial_bid_price": initial_price,
            "bid_amount": bid_amount,
        }
        | dict.fromkeys(["sell_end_date", "discontinued_date", "expire_date"])
        | {
            "auction_status": "Active",
            "kind": "bid",
            "request_ts": timestamp_at(),
            "customer_id": 1,
        }
        for case_id, (list_price, initial_price, bid_amount) in enumerate(cases)
    ]
    tables |= dict.fromkeys(["product", "auction", "auction_request"], rows)
    input_dir = write_tables(tmp_path / "in", **tables)
    model = AuctionModel(tables).run(rows)
    for job in (auction_jobs.place_bids, auction_jobs.replay_commands):
        job(spark, input_dir, tmp_path / job.__name__)
        assert_output_matches_model(spark, tmp_path / job.__name__, model)
    columns = ["request_id", "outcome", "stored_amount"]
    checked_df = auction_reports.check_bids(spark, input_dir).select(columns)
    assert_same_rows(checked_df, select_columns(model.outcomes, columns))

    high_cap_options = {"threshold": Threshold(Decimal("0.05"), Decimal(2))}
    placed_df = auction_jobs.place_bids(spark, input_dir, **high_cap_options).select(
        columns
    )
    checked_df = auction_reports.check_bids(
        spark, input_dir, **high_cap_options
    ).select(columns)
    assert_same_rows(placed_df, checked_df.collect())
    quotes = auction_reports.quote_auctions(spark, input_dir).collect()
    assert {row.current_price for row in quotes if row.min_next_bid is None} == {
        max_amount
    }


def get_lookup_results(tables, log, columns):
    outcomes = AuctionModel(tables).run(log, (*ALL_KINDS, "status")).outcomes
    return select_columns(
        [outcome for outcome in outcomes if "bid_count" in outcome], columns
    )


def test_sample_log_lookups_match_model(spark, data_dir, empty_folder):
    tables = read_tables(data_dir / "sf0.01", *REPLAY_TABLES)
    result_df = auction_reports.answer_bid_lookups(spark, data_dir / "sf0.01")
    assert_same_rows(
        result_df,
        get_lookup_results(tables, tables["auction_request"], result_df.columns),
    )
    assert auction_reports.answer_bid_lookups(spark, empty_folder).isEmpty()


def test_lookups_are_point_in_time_correct(
    spark, odd_tables, odd_folder, fine_slices, tmp_path
):
    log = [
        request | {"kind": "status"} if request["request_id"] % 5 == 0 else request
        for request in odd_tables["auction_request"]
    ]
    path = write_table(tmp_path / "log.parquet", "auction_request", log)
    result_df = auction_reports.answer_bid_lookups(spark, odd_folder, requests=path)
    assert_same_rows(result_df, get_lookup_results(odd_tables, log, result_df.columns))


def test_lookups_for_selected_products_as_of_timestamp(
    spark, odd_tables, odd_folder, tmp_path
):
    log = odd_tables["auction_request"]
    options = {"products": range(20), "as_of": timestamp_at(hours=4)}
    early_requests = [
        request for request in log if request["request_ts"] < timestamp_at(hours=3)
    ]
    path = write_table(tmp_path / "early.parquet", "auction_request", early_requests)
    auction_jobs.replay_commands(spark, odd_folder, tmp_path / "out", requests=path)
    result_df = auction_reports.answer_bid_lookups(spark, tmp_path / "out", **options)
    requests = [
        {
            "kind": "status",
            "request_ts": timestamp_at(hours=4),
            "request_id": 10**9 + n,
            "product_id": n,
        }
        for n in range(20)
    ]
    requests += [request for request in log if request["kind"] != "status"]
    assert_same_rows(
        result_df, get_lookup_results(odd_tables, requests, result_df.columns)
    )
    assert auction_reports.answer_bid_lookups(
        spark, tmp_path / "out", as_of=timestamp_at()
    ).isEmpty()


def test_preview_counts_outcomes_without_writing(spark, odd_tables, odd_folder):
    log = odd_tables["auction_request"]
    files_before = os.listdir(odd_folder)
    date_by_id = {
        request["request_id"]: request["request_ts"].date() for request in log
    }
    outcomes = AuctionModel(odd_tables).run(log).outcomes
    counts = Counter(
        (date_by_id[row["request_id"]], row["kind"], row["outcome"]) for row in outcomes
    )
    preview_df = auction_reports.preview_request_outcomes(spark, odd_folder)
    assert_same_rows(preview_df, [(*group, count) for group, count in counts.items()])
    assert os.listdir(odd_folder) == files_before


@pytest.mark.parametrize("slicing", [nullcontext, finely_sliced])
def test_replay_matches_model_above_shared_settlement_limit(
    spark, odd_tables, odd_folder, tmp_path, monkeypatch, slicing
):
    monkeypatch.setattr(entries, "MAX_SHARED_SETTLEMENTS", 2)
    with slicing(spark):
        auction_jobs.replay_commands(spark, odd_folder, tmp_path)
    assert_output_matches_model(
        spark, tmp_path, AuctionModel(odd_tables).run(odd_tables["auction_request"])
    )


def test_interrupted_batches_resume_and_match_full_replay(
    spark, odd_tables, odd_folder, tmp_path
):
    with stopped_at_commit(2):
        auction_jobs.apply_request_batches(spark, odd_folder, tmp_path, batches=4)
    assert OutputFolder(spark, tmp_path).version == 1

    auction_jobs.compact_auction_tables(spark, odd_folder, tmp_path)
    result_df = auction_jobs.apply_request_batches(
        spark, odd_folder, tmp_path, batches=2
    )
    model = AuctionModel(odd_tables).run(odd_tables["auction_request"])
    assert_output_matches_model(spark, tmp_path, model)
    for auction in model.auctions:
        auction["bid_count"] = len(model.bids_on[auction["auction_id"]])
        auction["highest_bid"] = (model.top_bid(auction) or {}).get("bid_amount")
    assert_same_rows(result_df, select_columns(model.auctions, result_df.columns))


def test_replay_applies_appended_requests_incrementally(
    spark, odd_tables, odd_folder, tmp_path
):
    log = odd_tables["auction_request"]
    early_requests = [
        request for request in log if request["request_ts"] < timestamp_at(hours=3)
    ]
    path = write_table(tmp_path / "early.parquet", "auction_request", early_requests)
    auction_jobs.replay_commands(spark, odd_folder, tmp_path / "out", requests=path)
    auction_jobs.replay_commands(spark, odd_folder, tmp_path / "out")
    assert_output_matches_model(
        spark, tmp_path / "out", AuctionModel(odd_tables).run(log)
    )


def test_command_stream_resumes_and_matches_replay(
    spark, odd_tables, odd_folder, tmp_path
):
    with stopped_at_commit(2):
        streams.stream_commands(spark, odd_folder, tmp_path)
    result_df = streams.stream_commands(spark, odd_folder, tmp_path)

    log = odd_tables["auction_request"]
    model = AuctionModel(odd_tables).run(list(filter(came_in_time, log)))
    assert_output_matches_model(spark, tmp_path, model)
    assert_same_rows(
        result_df, [row[:2] for row in get_expected_request_results(model)]
    )

    output_folder = OutputFolder(spark, tmp_path)
    commands = [request for request in log if request["kind"] in ALL_KINDS]
    late_ids = {
        (request["request_id"],) for request in commands if not came_in_time(request)
    }
    assert_same_rows(output_folder["late_request"].select("request_id"), list(late_ids))
    assert output_folder.progress["CommandStream"]["late_requests"] == len(late_ids)
    assert output_folder["waiting_request"].isEmpty()


def test_settlement_stream_emits_each_closed_auction_exactly_once(
    spark, odd_tables, odd_folder, fine_slices, tmp_path
):
    with stopped_at_commit(3):
        streams.stream_settlements(spark, odd_folder, tmp_path)
    settlements_df = streams.stream_settlements(spark, odd_folder, tmp_path)

    model = AuctionModel(odd_tables | {"auction": [], "bid": []}, close_at_expiry=True)
    model.run(
        list(filter(came_in_time, odd_tables["auction_request"])), ("list", "bid")
    )
    for auction in model.auctions:
        auction["closed_ts"] = auction["updated_date"]
        auction["winning_amount"] = (model.top_bid(auction) or {}).get("bid_amount")
    assert {auction["auction_status"] for auction in model.auctions} == {
        "Sold",
        "Expired",
    }
    assert_same_rows(
        settlements_df, select_columns(model.auctions, settlements_df.columns)
    )
