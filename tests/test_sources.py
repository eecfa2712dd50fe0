"""Test schema-validated table reads, output commits and batching."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gavelpoint import session
from gavelpoint.operators.relational import create_small_df
from gavelpoint.plans import auction_jobs, market_jobs, quality
from gavelpoint.sources import files, output
from gavelpoint.sources.batches import split_into_batches, stage_batches
from gavelpoint.sources.output import Append, OutputFolder, Replace, Upsert
from gavelpoint.sources.tables import InputTables, SchemaError, verify_schema
from gavelpoint.streaming.auctions import stream_bids
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_rows,
    write_table,
    write_tables,
)


def create_id_value_df(spark, *rows):
    return create_small_df(spark, rows, "id long, value string")


@pytest.mark.parametrize(
    "columns, message",
    [
        (
            {"customer_id": [1], "person_id": [1]},
            "sales_customer lacks column store_id",
        ),
        (
            {"customer_id": ["1"], "person_id": [1], "store_id": [1]},
            "sales_customer has column customer_id as string, not bigint",
        ),
    ],
)
def test_schema_error_identifies_table_and_column(spark, tmp_path, columns, message):
    input_dir = write_tables(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "sales_customer.parquet")
    with pytest.raises(SchemaError, match=message):
        quality.load_tables(spark, input_dir)


def test_job_fails_on_request_log_with_missing_column(spark, odd_folder, tmp_path):
    input_dir = write_tables(tmp_path)
    log_path = tmp_path / "auction_request.parquet"
    assert InputTables(spark, input_dir)["auction_request"].isEmpty()
    pq.write_table(
        pq.read_table(log_path).rename_columns({"bid_amount": "amount"}), log_path
    )
    for kwargs in ({"folder": input_dir}, {"folder": odd_folder, "requests": log_path}):
        with pytest.raises(
            SchemaError, match="auction_request lacks column bid_amount"
        ):
            auction_jobs.place_bids(spark, **kwargs)


def test_appends_to_partitioned_base_table(spark, odd_tables, tmp_path):
    write_table(
        tmp_path / "in/bid.parquet/year=2024/part.parquet", "bid", odd_tables["bid"]
    )
    output_folder = OutputFolder(spark, tmp_path / "out", tmp_path / "in")
    output_folder.commit({"bid": Append(output_folder["bid"].limit(1))})
    assert output_folder["bid"].count() == len(odd_tables["bid"]) + 1


def test_counts_late_arriving_orders_with_same_booking_timestamp(
    spark, odd_tables, tmp_path
):
    orders = sorted(
        odd_tables["sales_order_header"], key=lambda order: order["booked_ts"]
    )
    timestamps = [order["booked_ts"] for order in orders]
    most_common_index = timestamps.index(max(timestamps, key=timestamps.count))
    for end in (
        most_common_index + 1,
        most_common_index + 2,
        most_common_index + 3,
        None,
        None,
    ):
        input_dir = write_tables(
            tmp_path, **odd_tables | {"sales_order_header": orders[:end]}
        )
        totals_df = market_jobs.refresh_city_sales(
            spark, input_dir, tmp_path / "out", batches=1
        )
    assert_same_rows(
        totals_df, collect_rows(market_jobs.refresh_city_sales(spark, input_dir))
    )


def test_schema_error_identifies_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table product is missing"):
        quality.load_tables(spark, tmp_path)


def test_reports_null_violations_and_duplicate_keys(spark, tmp_path):
    bid = {"bid_id": 5, "auction_id": 1, "bid_amount": 3, "bid_date": timestamp_at()}
    auction = {"auction_id": 1, "auction_status": "", "listed_date": timestamp_at()}
    input_dir = write_tables(
        tmp_path, auction=[auction], bid=[bid, bid | {"customer_id": 2}]
    )
    assert_same_rows(
        quality.null_violations(spark, input_dir),
        [
            ("auction", 1, "product_id"),
            ("auction", 1, "initial_bid_price"),
            ("bid", 5, "customer_id"),
        ],
    )
    assert collect_rows(quality.duplicate_keys(spark, input_dir)) == [("bid", 5, 2)]


def test_multi_table_commit_is_atomic_on_write_failure(spark, tmp_path):
    output_folder = OutputFolder(spark, tmp_path)
    output_folder.commit(
        {"good": Replace(create_id_value_df(spark, (1, "old")))}, {"step": 1}
    )
    failing_df = spark.range(1).selectExpr("cast(raise_error('broken') as int) as id")
    changes = {
        "good": Append(create_id_value_df(spark, (2, "new"))),
        "bad": Replace(failing_df),
    }
    with pytest.raises(Exception, match="broken"):
        output_folder.commit(changes, {"step": 2})
    reopened = OutputFolder(spark, tmp_path)
    assert (collect_rows(reopened["good"]), reopened.progress) == (
        [(1, "old")],
        {"step": 1},
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    second_writer = OutputFolder(spark, tmp_path)
    first_writer.commit({"table": Replace(create_id_value_df(spark, (1, "first")))})
    with pytest.raises(FileExistsError):
        second_writer.commit(
            {"table": Replace(create_id_value_df(spark, (1, "second")))}
        )
    assert collect_rows(OutputFolder(spark, tmp_path)["table"]) == [(1, "first")]


def test_upserts_write_change_sets_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(output, "MAX_CHANGE_SETS", 2)
    output_folder = OutputFolder(spark, tmp_path)
    expected = {}
    path_counts = []
    for step in range(5):
        updates = {step: f"new in {step}", step // 2: f"changed in {step}"}
        output_folder.commit(
            {"table": Upsert(create_id_value_df(spark, *updates.items()), ["id"])}
        )
        expected |= updates
        assert_same_rows(output_folder["table"], list(expected.items()))
        path_counts.append(len(output_folder.paths["table"]))
    assert path_counts == [1, 2, 3, 1, 2]


def test_branch_inherits_base_snapshot_and_isolates_later_commits(
    spark, odd_folder, tmp_path
):
    trunk = OutputFolder(spark, tmp_path / "trunk", odd_folder)
    trunk.commit(
        {"table": Append(create_id_value_df(spark, (1, "shared")))}, {"step": 1}
    )
    branch = OutputFolder(spark, tmp_path / "a branch", tmp_path / "trunk")
    branch.commit({"table": Append(create_id_value_df(spark, (2, "branch")))})
    trunk.commit(
        {"table": Append(create_id_value_df(spark, (3, "trunk")))}, {"step": 2}
    )

    reopened = OutputFolder(spark, tmp_path / "a branch")
    assert_same_rows(reopened["table"], [(1, "shared"), (2, "branch")])
    assert_same_rows(trunk["table"], [(1, "shared"), (3, "trunk")])
    assert reopened.progress == {"step": 1} and "product" in reopened


def test_append_rejects_schema_mismatch(spark, tmp_path):
    output_folder = OutputFolder(spark, tmp_path)
    output_folder.commit({"table": Append(create_id_value_df(spark, (1, "one")))})
    with pytest.raises(ValueError, match="must be struct<id:bigint,value:string>"):
        output_folder.commit({"table": Append(spark.range(1))})


def test_batches_are_ordered_and_keep_equal_timestamps_together(spark, odd_folder):
    bids_df = InputTables(spark, odd_folder)["bid"].select("bid_date", "bid_id")
    batches = [
        sorted(collect_rows(batch))
        for batch, _ in split_into_batches(bids_df, "bid_date", 4)
    ]
    assert len(batches) == 4
    assert sum(batches, []) == sorted(collect_rows(bids_df))
    assert all(
        batch[-1][0] < next_batch[0][0]
        for batch, next_batch in zip(batches, batches[1:])
    )


def test_batch_staging_resumes_after_interruption(spark, odd_folder, tmp_path):
    bids_df = InputTables(spark, odd_folder)["bid"]
    staging_dir = str(tmp_path / "inbox")
    next(stage_batches(bids_df, "bid_date", 3, staging_dir))
    list(stage_batches(bids_df, "bid_date", 2, staging_dir))
    assert list(stage_batches(bids_df, "bid_date", 2, staging_dir)) == []
    assert_same_rows(spark.read.parquet(f"{staging_dir}/*"), collect_rows(bids_df))


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert session.new_shared_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "fault", ["lacks column bid_amount", "has column bid_amount as string"]
)
def test_schema_mismatch_in_single_file_fails_job(spark, odd_folder, tmp_path, fault):
    valid_table = pq.read_table(f"{odd_folder}/auction_request.parquet")
    log_dir = tmp_path / "call log"
    # The invalid file is synthetic, built only for this test.
    invalid_table = valid_table.drop_columns("bid_amount")
    if "string" in fault:
        invalid_table = invalid_table.append_column(
            "bid_amount", valid_table["bid_amount"].cast("string")
        )
    log_dir.mkdir()
    for i, table in enumerate([valid_table, valid_table, invalid_table, valid_table]):
        pq.write_table(table, log_dir / f"{i}.parquet")
        os.utime(log_dir / f"{i}.parquet", (1000 + i,) * 2)
    with pytest.raises(SchemaError, match=f"{fault}.*/2.parquet"):
        auction_jobs.place_bids(spark, odd_folder, requests=log_dir)
    with pytest.raises(SchemaError, match=f"{fault}.*/2.parquet"):
        stream_bids(spark, odd_folder, tmp_path / "out", source=log_dir)


def test_verified_files_are_not_read_again(spark, odd_tables, tmp_path, monkeypatch):
    paths_read = []
    original_layout = files.parquet_layout
    verified = ()
    monkeypatch.setattr(
        files,
        "parquet_layout",
        lambda *args: paths_read.append(args[1]) or original_layout(*args),
    )
    for names in ("abc", "def"):
        for name in names:
            write_table(tmp_path / f"{name}.parquet", "bid", odd_tables["bid"])
        verified = verify_schema(spark, "bid", str(tmp_path), verified=verified)
    assert len(paths_read) == len(set(paths_read)) == len(verified) == 6
