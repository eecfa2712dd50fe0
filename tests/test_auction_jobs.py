"""Tests for auction job output, atomicity, idempotency and chained runs."""

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gavelpoint.operators.auctions.rules import (
    DEFAULT_THRESHOLD,
    STORED_THRESHOLD,
    Threshold,
    seed_threshold,
    resolve_threshold,
)
from gavelpoint.operators.constraints import ConstraintError
from gavelpoint.plans import auction_jobs as jobs
from gavelpoint.plans import auction_reports, ledger, quality
from gavelpoint.sources.output import OutputFolder, Replace
from gavelpoint.sources.schemas import AUCTION_COLUMNS, BID_COLUMNS, SCHEMAS
from gavelpoint.sources.tables import empty_table
from tests.auction_model import AuctionModel
from tests.support import (
    assert_same_rows,
    timestamp_at,
    select_columns,
    collect_rows,
    stopped_at_commit,
    write_tables,
)


def read_output_tables(spark, folder):
    output = OutputFolder(spark, folder)
    return {name: sorted(collect_rows(output[name]), key=repr) for name in output.paths}


def make_thresholds_df(spark, *rows):
    values = [tuple(map(Decimal, row)) for row in rows]
    return spark.createDataFrame(values, SCHEMAS["threshold"])


@pytest.mark.parametrize(
    "job",
    [
        jobs.ingest_requests,
        jobs.add_listings,
        jobs.append_rows,
        jobs.append_bids,
        jobs.change_threshold,
        jobs.repair_auction_tables,
        jobs.place_bids,
        jobs.settle_auctions,
        jobs.close_capped_auctions,
        jobs.cancel_listings,
        jobs.reschedule_auctions,
        jobs.purge_products,
        jobs.refresh_product_snapshot,
    ],
)
def test_job_is_atomic_and_idempotent(spark, odd_folder, tmp_path, job):
    with stopped_at_commit(1):
        job(spark, odd_folder, tmp_path)
    assert read_output_tables(spark, tmp_path) == {}
    job(spark, odd_folder, tmp_path)
    first_run = read_output_tables(spark, tmp_path)
    job(spark, odd_folder, tmp_path)
    assert first_run and read_output_tables(spark, tmp_path) == first_run


def test_setup_resets_existing_tables(spark, odd_folder, tmp_path):
    jobs.add_listings(spark, odd_folder, tmp_path / "used")
    for name in ("used", "new"):
        jobs.setup_auction_tables(spark, odd_folder, tmp_path / name)
    assert read_output_tables(spark, tmp_path / "used") == read_output_tables(
        spark, tmp_path / "new"
    )
    output = OutputFolder(spark, tmp_path / "used")
    assert (output["auction"].schema, output["bid"].schema) == (
        SCHEMAS["auction"],
        SCHEMAS["bid"],
    )
    assert resolve_threshold(output, STORED_THRESHOLD) == DEFAULT_THRESHOLD


@pytest.mark.parametrize(
    "ids, fault", [([1, 7, 7], "7 is repeated"), ([1, None], "is null")]
)
def test_setup_fails_on_duplicate_or_null_product_id(spark, tmp_path, ids, fault):
    products = [
        {"product_id": product_id, "list_price": Decimal(5)} for product_id in ids
    ]
    with pytest.raises(ConstraintError, match=f"product_id {fault}"):
        jobs.setup_auction_tables(
            spark, write_tables(tmp_path, product=products), tmp_path / "out"
        )
    assert read_output_tables(spark, tmp_path / "out") == {}


def test_default_threshold_is_seeded_only_when_table_is_empty(spark):
    assert collect_rows(seed_threshold(empty_table(spark, "threshold"))) == [
        (Decimal("0.05"), 1)
    ]
    assert collect_rows(seed_threshold(make_thresholds_df(spark, ("2", "0.5")))) == [
        (2, Decimal("0.5"))
    ]


def write_input_with_thresholds(spark, base_folder, folder, *rows):
    OutputFolder(spark, folder, base_folder).commit(
        {"threshold": Replace(make_thresholds_df(spark, *rows))}
    )
    return folder


def test_multiple_thresholds_raise_and_are_flagged_by_audit(
    spark, odd_folder, tmp_path
):
    folder = write_input_with_thresholds(
        spark, odd_folder, tmp_path, ("0.05", "1"), ("1", "2")
    )
    for job in (auction_reports.bid_limits, jobs.place_bids):
        with pytest.raises(ValueError, match="several rows"):
            job(spark, folder)
    findings = collect_rows(quality.audit_auctions(spark, folder))
    assert findings.count(("threshold_not_unique", None)) == 1


def test_empty_threshold_table_rejects_all_bids(spark, odd_folder, tmp_path):
    folder = write_input_with_thresholds(spark, odd_folder, tmp_path)
    assert {row.error_code for row in jobs.place_bids(spark, folder).collect()} == {
        50010
    }
    assert ("threshold_missing", None) in collect_rows(
        quality.audit_auctions(spark, folder)
    )


@pytest.mark.parametrize(
    "stored, old", [([], "0.05"), (["3"], "3"), (["3", "4"], "0.05")]
)
def test_change_threshold_stores_single_row_and_is_idempotent(
    spark, odd_folder, tmp_path, stored, old
):
    write_input_with_thresholds(
        spark, odd_folder, tmp_path, *((increment, "1") for increment in stored)
    )
    first_run = jobs.change_threshold(spark, odd_folder, tmp_path).collect()
    assert {row.old_min_next_bid - row.current_price for row in first_run} == {
        Decimal(old)
    }
    assert_same_rows(jobs.change_threshold(spark, odd_folder, tmp_path), first_run)
    assert read_output_tables(spark, tmp_path)["threshold"] == [(1, Decimal("0.85"))]


@pytest.fixture(scope="module")
def changed_folder(spark, odd_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("changed")
    jobs.change_threshold(spark, odd_folder, folder)
    return folder


@pytest.mark.parametrize(
    "job",
    [
        jobs.place_bids,
        jobs.close_capped_auctions,
        auction_reports.bid_limits,
        auction_reports.check_bids,
        auction_reports.quote_auctions,
        quality.audit_auctions,
        quality.audit_bids,
    ],
)
def test_job_uses_stored_threshold_by_default(spark, odd_folder, changed_folder, job):
    expected = collect_rows(
        job(spark, odd_folder, threshold=Threshold(Decimal(1), Decimal("0.85")))
    )
    assert_same_rows(job(spark, changed_folder), expected)
    assert set(collect_rows(job(spark, odd_folder))) != set(expected)


@pytest.mark.parametrize(
    "job, sells", [(jobs.place_bids, True), (jobs.place_bids_keep_open, False)]
)
def test_bidding_stores_bids_and_sales(
    spark, odd_tables, odd_folder, tmp_path, job, sells
):
    job(spark, odd_folder, tmp_path)
    model = AuctionModel(odd_tables, close_at_cap=sells)
    model.run(odd_tables["auction_request"], ("bid",))
    output = OutputFolder(spark, tmp_path)
    assert_same_rows(output["bid"], select_columns(model.bids, BID_COLUMNS))
    assert_same_rows(output["auction"], select_columns(model.auctions, AUCTION_COLUMNS))
    assert ("auction" in output.paths) == sells


def test_ingest_partitions_valid_requests_by_day_and_quarantines_invalid(
    spark, odd_folder, tmp_path
):
    verdicts_df = jobs.ingest_requests(spark, odd_folder, tmp_path)
    output = OutputFolder(spark, tmp_path)
    valid_df = verdicts_df.filter("verdict = 'VALID'")
    invalid_df = verdicts_df.filter("verdict != 'VALID'")
    day_columns = ["request_id", "request_day"]
    assert_same_rows(
        output["valid_request"].select(day_columns),
        collect_rows(valid_df.select(day_columns)),
    )
    verdict_columns = ["request_id", "verdict"]
    assert_same_rows(
        output["quarantined_request"].select(verdict_columns),
        collect_rows(invalid_df.select(verdict_columns)),
    )
    assert (
        Path(next(tmp_path.glob("*/valid_request"))) / "request_day=2025-01-01"
    ).is_dir()


def test_rejected_inserts_record_violated_constraint(spark, data_dir, tmp_path):
    jobs.append_rows(spark, data_dir / "sf0.01", tmp_path)
    rejected_df = OutputFolder(spark, tmp_path)["refused_row"]
    assert {row.broken_constraint for row in rejected_df.collect()} == {
        "product_id_not_null",
        "initial_bid_price_not_null",
        "product_id_foreign_key",
        "one_active_auction_per_product",
    }


def test_only_first_cancellation_per_product_succeeds(
    spark, odd_tables, odd_folder, tmp_path
):
    jobs.cancel_listings(spark, odd_folder, tmp_path)
    model = AuctionModel(odd_tables).run(odd_tables["auction_request"], ("cancel",))
    output = OutputFolder(spark, tmp_path)
    columns = ["request_id", "outcome", "auction_id"]
    assert_same_rows(
        output["request_outcome"].select(columns),
        select_columns(model.outcomes, columns),
    )
    assert output["bid"].count() == len(odd_tables["bid"])


def test_purge_neither_creates_nor_removes_orphan_bids(spark, odd_folder, tmp_path):
    jobs.purge_products(spark, odd_folder, tmp_path)
    before, after = (
        collect_rows(
            quality.orphan_rows(spark, folder).filter("foreign_key = 'bid.auction_id'")
        )
        for folder in (odd_folder, tmp_path)
    )
    assert before
    assert_same_rows(after, before)


def test_snapshot_refresh_excludes_only_deleted_products(spark, data_dir, tmp_path):
    actions_df = jobs.refresh_product_snapshot(spark, data_dir / "sf0.01", tmp_path)
    assert {row.action for row in actions_df.collect()} == {
        "insert",
        "keep",
        "retain",
        "delete",
    }
    expected_df = actions_df.filter("action != 'delete'").select("product_id")
    snapshot_df = OutputFolder(spark, tmp_path)["auction_product"]
    assert_same_rows(snapshot_df.select("product_id"), collect_rows(expected_df))


def test_jobs_can_be_chained_in_same_folder(spark, data_dir, tmp_path):
    jobs.setup_auction_tables(spark, data_dir / "sf0.001", tmp_path)
    jobs.add_listings(spark, tmp_path, tmp_path)
    jobs.place_bids(spark, tmp_path, tmp_path)
    auctions_df = jobs.settle_auctions(spark, tmp_path, tmp_path)
    assert {"Active", "Sold"} <= {row.auction_status for row in auctions_df.collect()}
    assert quality.audit_settlements(spark, tmp_path).isEmpty()
    assert quality.orphan_rows(spark, tmp_path).isEmpty()
    assert quality.duplicate_active_auctions(spark, tmp_path).isEmpty()


def test_incremental_ingest_counts_deliveries_and_deduplicates_requests(
    spark, tmp_path
):
    first, second = (
        {"request_id": n, "kind": "settle", "request_ts": timestamp_at(days=n)}
        for n in (1, 2)
    )
    jobs.ingest_requests(
        spark, write_tables(tmp_path, auction_request=[first]), tmp_path / "out"
    )
    updated_folder = write_tables(tmp_path, auction_request=[first, first, second])
    ingested_df = jobs.ingest_requests(spark, updated_folder, tmp_path / "out")
    assert_same_rows(ingested_df.select("request_id", "deliveries"), [(1, 2), (2, 1)])
    assert OutputFolder(spark, tmp_path / "out")["valid_request"].count() == 2


def test_new_auction_does_not_inherit_orphan_bid(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        product=[{"product_id": 1, "make_flag": False, "list_price": 40}],
        bid=[
            {
                "bid_id": 1,
                "auction_id": 1,
                "customer_id": 99,
                "bid_amount": 5,
                "bid_date": timestamp_at(),
            }
        ],
        auction_request=[
            {
                "request_id": 1,
                "kind": "list",
                "request_ts": timestamp_at(),
                "product_id": 1,
            }
        ],
    )
    jobs.add_listings(spark, folder, tmp_path / "out")
    (auction,) = jobs.settle_auctions(
        spark, folder, tmp_path / "out", timestamp_at(days=9)
    ).collect()
    assert (auction.auction_status, auction.winning_customer_id) == ("Expired", None)


def test_each_bid_request_is_inserted_or_rejected_with_violated_constraint(
    spark, odd_tables, odd_folder, tmp_path
):
    inserted_count = jobs.append_bids(spark, odd_folder, tmp_path).count() - len(
        odd_tables["bid"]
    )
    rejected_rows = OutputFolder(spark, tmp_path)["refused_bid"].collect()
    request_ids = {
        row["request_id"]
        for row in odd_tables["auction_request"]
        if row["kind"] == "bid"
    }
    assert inserted_count + len(rejected_rows) == len(request_ids)
    constraints = {
        "auction_id_foreign_key",
        "customer_id_not_null",
        "customer_id_foreign_key",
    }
    assert {row.broken_constraint for row in rejected_rows} == constraints


def test_repair_keeps_or_quarantines_all_rows_and_passes_audits(
    spark, odd_tables, odd_folder, tmp_path
):
    jobs.repair_auction_tables(spark, odd_folder, tmp_path)
    output = read_output_tables(spark, tmp_path)
    for name in ("auction", "bid"):
        ids = [row[:1] for row in output[name] + output[f"quarantined_{name}"]]
        assert_same_rows(ids, select_columns(odd_tables[name], [f"{name}_id"]))
    constraints = {
        row[-1] for row in output["quarantined_auction"] + output["quarantined_bid"]
    }
    assert constraints == {
        f"{name}_id_foreign_key" for name in ("product", "auction", "customer")
    }
    audits = (
        quality.orphan_rows,
        quality.duplicate_active_auctions,
        quality.audit_settlements,
    )
    assert all(audit(spark, tmp_path).isEmpty() for audit in audits)


def test_first_commit_writes_only_new_bids(spark, odd_folder, tmp_path):
    accepted_count = (
        jobs.place_bids(spark, odd_folder, tmp_path)
        .filter("outcome = 'ACCEPTED'")
        .count()
    )
    assert (
        sum(len(pq.read_table(path)) for path in tmp_path.glob("*/bid"))
        == accepted_count
    )


def test_rerun_pushes_down_timestamp_filter_on_outcomes(
    spark, odd_folder, tmp_path, monkeypatch, capsys
):
    jobs.cancel_listings(spark, odd_folder, tmp_path)
    monkeypatch.setattr(ledger, "checkpoint", lambda df: df)
    auction_ledger = ledger.Ledger(spark, tmp_path)
    pending_df = auction_ledger.undecided(auction_ledger.log(), "cancel")
    pending_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(request_ts", capsys.readouterr().out
    )
    assert pending_df.isEmpty()


def test_compaction_merges_and_sorts_batch_output(spark, odd_folder, tmp_path):
    jobs.apply_request_batches(spark, odd_folder, tmp_path)
    before = read_output_tables(spark, tmp_path)
    assert all(
        len(OutputFolder(spark, tmp_path).paths[name]) >= 3
        for name in ledger.STORAGE_ORDER
    )
    jobs.compact_auction_tables(spark, odd_folder, tmp_path)
    assert read_output_tables(spark, tmp_path) == before
    for name, sort_columns in ledger.STORAGE_ORDER.items():
        (path,) = OutputFolder(spark, tmp_path).paths[name]
        files = sorted(Path(path.removeprefix("file:")).glob("*.parquet"))
        keys = [
            key
            for file in files
            for key in collect_rows(pq.read_table(file, columns=list(sort_columns)))
        ]
        assert len(keys) == len(before[name]) and keys == sorted(keys)


@pytest.mark.parametrize(
    "report",
    [
        auction_reports.active_auctions,
        auction_reports.active_bids,
        auction_reports.highest_active_bid,
        auction_reports.latest_active_bid,
        auction_reports.quote_auctions,
    ],
)
def test_report_filters_by_product_ids(spark, odd_folder, report):
    expected = collect_rows(report(spark, odd_folder).filter("product_id < 20"))
    assert expected
    assert_same_rows(report(spark, odd_folder, products=range(20)), expected)
    assert report(spark, odd_folder, products=[]).isEmpty()


def test_status_lookup_by_product_does_not_require_request(
    spark, odd_tables, odd_folder
):
    actual_df = auction_reports.auction_status(spark, odd_folder, products=[2, 5])
    expected = [row for row in odd_tables["auction"] if row["product_id"] in (2, 5)]
    assert_same_rows(actual_df, select_columns(expected, actual_df.columns))


@pytest.mark.parametrize(
    "report",
    [
        auction_reports.auction_status,
        auction_reports.bid_history,
        auction_reports.check_bids,
        auction_reports.listing_defaults,
    ],
)
def test_report_accepts_custom_request_log(
    spark, odd_tables, odd_folder, tmp_path, report
):
    log = odd_tables["auction_request"][::2]
    other_folder = write_tables(tmp_path, **odd_tables | {"auction_request": log})
    expected = collect_rows(report(spark, other_folder))
    assert expected
    actual_df = report(spark, odd_folder, requests=tmp_path / "auction_request.parquet")
    assert_same_rows(actual_df, expected)
