"""Tests for the command-line interface."""

import pytest

from gavelpoint import cli
from gavelpoint.functions.money import to_money
from gavelpoint.sources.output import OutputFolder, Replace
from tests.support import timestamp_at, collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_prints_help(capsys):
    for name in cli.commands():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert f"gavelpoint {name}" in capsys.readouterr().out


def test_prints_report_to_stdout(run, odd_folder, capsys):
    assert run("state_ranking", odd_folder, "--country", "Canada") == 0
    stdout = capsys.readouterr().out
    assert "Maryland" in stdout and "Oregon" not in stdout


def test_saves_report_as_csv(spark, run, odd_folder, tmp_path):
    run(
        "top_resellers",
        odd_folder,
        "--limit",
        3,
        "--save",
        tmp_path / "top",
        "--format",
        "csv",
    )
    assert (
        spark.read.csv(str(tmp_path / "top"), header=True).select("store_name").count()
        == 3
    )


def test_job_accepts_as_of_and_output_options(spark, run, odd_folder, tmp_path):
    run(
        "settle_auctions",
        odd_folder,
        "--output",
        tmp_path,
        "--as-of",
        "2025-01-31T01:00+01:00",
    )
    auctions_df = OutputFolder(spark, tmp_path)["auction"]
    assert collect_rows(auctions_df.selectExpr("max(updated_date)")) == [
        (timestamp_at(days=30),)
    ]


def test_handles_explicit_stored_and_missing_threshold(
    spark, run, odd_folder, tmp_path, capsys
):
    run("setup_auction_tables", odd_folder, "--output", tmp_path)
    output = OutputFolder(spark, tmp_path)
    output.commit(
        {"threshold": Replace(output["threshold"].withColumn("increment", to_money(7)))}
    )
    for options, increment in (
        ([], "|7.0000"),
        (["--threshold", "2.5,0.9"], "|2.5000"),
    ):
        capsys.readouterr()
        assert run("bid_limits", tmp_path, *options) == 0
        assert increment in capsys.readouterr().out
    assert run("quote_auctions", tmp_path, "--threshold", "none") == 1
    assert "needs a threshold" in capsys.readouterr().err


def test_commands_use_updated_threshold_and_require_exactly_one_row(
    spark, run, odd_folder, tmp_path, capsys
):
    assert (
        run("change_threshold", odd_folder, "--output", tmp_path, "--increment", "3")
        == 0
    )
    assert (
        run(
            "quote_auctions",
            tmp_path,
            "--products",
            2,
            5,
            "--save",
            tmp_path / "quotes",
        )
        == 0
    )
    quotes = spark.read.parquet(str(tmp_path / "quotes")).collect()
    assert {row.min_next_bid - row.current_price for row in quotes} == {3}
    assert {row.product_id for row in quotes} <= {2, 5}

    output = OutputFolder(spark, tmp_path)
    threshold_df = output["threshold"]
    for invalid_df, error in (
        (threshold_df.union(threshold_df), "several rows"),
        (threshold_df.limit(0), "needs a threshold"),
    ):
        output.commit({"threshold": Replace(invalid_df)})
        assert run("bid_limits", tmp_path) == 1
        assert error in capsys.readouterr().err


def test_missing_table_is_reported_without_traceback(run, tmp_path, capsys):
    assert run("winning_bids", tmp_path) == 1
    assert "bid.parquet" in capsys.readouterr().err
