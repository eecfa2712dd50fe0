"""Tests for streaming job recovery and incremental file processing."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from gavelpoint.sources.output import OutputFolder
from gavelpoint.sources.tables import SchemaError
from gavelpoint.streaming import auctions, boards, results_sql, traffic
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_rows,
    run_sql,
    write_table,
    write_tables,
)


def make_bid_request(request_id, made, received=None, **overrides):
    """Build a minimum bid request for customer 1 on product 1, with times given in minutes."""
    return {
        "request_id": request_id,
        "kind": "bid",
        "request_ts": timestamp_at(minutes=made),
        "received_ts": timestamp_at(minutes=made if received is None else received),
        "product_id": 1,
        "customer_id": 1,
    } | overrides


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that adds a request file, runs a job and returns its cumulative output."""
    products = [
        {"product_id": n, "make_flag": False, "list_price": Decimal(40)} for n in (1, 2)
    ]
    auction = dict(
        auction_id=1, product_id=1, initial_bid_price=10, auction_status="Active"
    )
    input_dir = write_tables(
        tmp_path / "in",
        product=products,
        auction=[auction],
        sales_customer=[{"customer_id": 1}],
    )

    def write_and_run(job, *requests, **options):
        source = tmp_path / "source"
        if requests:
            file_index = len(list(source.glob("*")))
            write_table(
                source / f"{file_index}.parquet", "auction_request", list(requests)
            )
        return sorted(
            collect_rows(job(spark, input_dir, tmp_path / "out", source, **options))
        )

    return write_and_run


@pytest.mark.parametrize(
    "job, statement",
    [
        (boards.stream_quotes, results_sql.QUOTE_BOARD),
        (boards.stream_outbid_notices, results_sql.OUTBID_NOTICES),
        (boards.stream_market_gap, results_sql.MARKET_GAPS),
        (traffic.stream_bid_activity, results_sql.BID_ACTIVITY),
        (traffic.stream_bidder_sessions, results_sql.BIDDER_SESSIONS),
    ],
    ids=["quotes", "outbid_notices", "market_gap", "bid_activity", "bidder_sessions"],
)
def test_batch_replay_is_idempotent(
    spark, odd_folder, tmp_path, monkeypatch, job, statement
):
    original_commit = OutputFolder.commit

    def commit_then_fail(output_folder, *args):
        original_commit(output_folder, *args)
        if output_folder.version == 2:
            raise OSError("stopped on purpose")

    monkeypatch.setattr(OutputFolder, "commit", commit_then_fail)
    with pytest.raises(Exception, match="stopped on purpose"):
        job(spark, odd_folder, tmp_path)
    assert_same_rows(
        job(spark, odd_folder, tmp_path), collect_rows(run_sql(odd_folder, statement))
    )


def test_bids_are_processed_in_event_time_order_and_deduplicated(feed):
    first = make_bid_request(1, made=5)
    delayed = make_bid_request(2, made=1, received=11)
    late = make_bid_request(3, 2, received=30)
    assert feed(auctions.stream_bids, first) == []
    expected_outcomes = [
        (1, "ACCEPTED", 1, Decimal("10.10")),
        (2, "ACCEPTED", 1, Decimal("10.05")),
        (3, "LATE", None, None),
    ]
    assert feed(auctions.stream_bids, first, delayed, late) == expected_outcomes

    out_of_order = make_bid_request(4, made=3)
    quarantined = (4, "OUT_OF_ORDER", None, None)
    final_outcomes = feed(
        auctions.stream_bids,
        delayed,
        late,
        out_of_order,
        make_bid_request(5, 31),
        end_of_input=True,
    )
    assert final_outcomes == [
        *expected_outcomes,
        quarantined,
        (5, "ACCEPTED", 1, Decimal("10.15")),
    ]
    with pytest.raises(Exception, match="after the end of its input"):
        feed(auctions.stream_bids, make_bid_request(6, made=40))


def test_auction_for_idle_product_settles_when_watermark_reaches_expiry(feed):
    listing = make_bid_request(
        1, made=0, kind="list", expire_date=timestamp_at(minutes=20)
    )
    bids = make_bid_request(2, made=1), make_bid_request(3, made=29, product_id=2)
    assert feed(auctions.stream_settlements, listing, *bids) == []
    settlements = feed(
        auctions.stream_settlements,
        make_bid_request(4, made=30, kind="status", product_id=2),
    )
    assert settlements == [
        (1, 1, timestamp_at(minutes=20), "Sold", 1, Decimal("30.05"))
    ]


def test_bid_at_exact_session_gap_extends_session_across_batches(feed):
    job = traffic.stream_bidder_sessions
    assert (
        feed(
            job,
            make_bid_request(1, made=0),
            make_bid_request(2, made=40, customer_id=2),
        )
        == []
    )
    sessions = feed(
        job,
        make_bid_request(3, made=30, received=40),
        make_bid_request(4, made=60.001),
        end_of_input=True,
    )
    assert sessions == [
        (1, timestamp_at(), timestamp_at(minutes=30), 2, 2),
        (1, timestamp_at(minutes=60.001), timestamp_at(minutes=60.001), 1, 1),
        (2, timestamp_at(minutes=40), timestamp_at(minutes=40), 1, 1),
    ]


def test_closed_windows_are_emitted_before_end_of_input(feed):
    windows = feed(
        traffic.stream_bid_activity,
        make_bid_request(1, made=0, bid_amount=Decimal(7)),
        make_bid_request(2, 45),
    )
    assert windows == [(1, timestamp_at(minutes=-30), 1, 0, 7)]


def test_stream_reprocesses_input_after_reset(spark, feed, tmp_path):
    windows = feed(
        traffic.stream_bid_activity, make_bid_request(1, made=0), end_of_input=True
    )
    OutputFolder(spark, tmp_path / "out").commit({}, reset=True)
    assert len(windows) == 2
    assert feed(traffic.stream_bid_activity, end_of_input=True) == windows


def test_running_stream_processes_new_files(spark, odd_tables, odd_folder, tmp_path):
    bids = odd_tables["bid"]
    source = tmp_path / "source"
    write_table(source / "first.parquet", "bid", bids[::2])
    job = boards.QuoteStream(OutputFolder(spark, tmp_path / "out", odd_folder))
    query = job.start(source, max_files=1, processingTime="1 second")
    try:
        query.processAllAvailable()
        write_table(source / ".arriving", "bid", bids[1::2])
        (source / ".arriving").rename(source / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(odd_folder, results_sql.QUOTE_BOARD)
    assert_same_rows(job.tables["quote_board"], collect_rows(expected))


def test_output_folder_rejects_different_checkpoint(feed, tmp_path):
    feed(
        traffic.stream_bid_activity,
        make_bid_request(1, made=0),
        checkpoint=tmp_path / "one",
    )
    with pytest.raises(ValueError, match="belongs to checkpoint"):
        feed(traffic.stream_bid_activity, checkpoint=tmp_path / "other")


def test_bids_with_same_timestamp_can_arrive_out_of_order(spark, odd_folder, tmp_path):
    def write_and_run(*bid_ids, **options):
        bids = [
            dict(
                bid_id=n,
                auction_id=1,
                customer_id=n,
                bid_amount=9 + n,
                bid_date=timestamp_at(days=n > 1),
            )
            for n in bid_ids
        ]
        write_table(tmp_path / "source" / f"{bid_ids[0]}.parquet", "bid", bids)
        folders = odd_folder, tmp_path / "out", tmp_path / "source"
        return sorted(
            collect_rows(boards.stream_outbid_notices(spark, *folders, **options))
        )

    assert write_and_run(1, 3) == []
    assert write_and_run(2, end_of_input=True) == [(2, 1, 11, 1, 10), (3, 1, 12, 2, 11)]


def test_batch_size_is_configurable(spark, odd_tables, odd_folder, tmp_path):
    for part in range(4):
        write_table(
            tmp_path / "source" / f"{part}.parquet", "bid", odd_tables["bid"][part::4]
        )
    expected = collect_rows(run_sql(odd_folder, results_sql.QUOTE_BOARD))
    batch_configs = {
        "stored": {"batches": 2},
        "files": {"source": tmp_path / "source", "max_files": 2},
    }
    for name, batch_config in batch_configs.items():
        quote_board_df = boards.stream_quotes(
            spark, odd_folder, tmp_path / name, **batch_config
        )
        assert_same_rows(quote_board_df, expected)
        assert OutputFolder(spark, tmp_path / name).version == 2


def test_missing_column_in_later_file_raises_schema_error(feed, tmp_path):
    feed(auctions.stream_bids, make_bid_request(1, made=0))
    valid_table = pq.read_table(tmp_path / "source" / "0.parquet")
    pq.write_table(
        valid_table.drop_columns("bid_amount"), tmp_path / "source" / "1.parquet"
    )
    with pytest.raises(SchemaError, match="auction_request lacks column bid_amount"):
        feed(auctions.stream_bids)
