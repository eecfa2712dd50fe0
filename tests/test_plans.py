"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import least, lit

from gavelpoint.operators.auctions import (
    chaining,
    closing,
    desk,
    entries,
    replay,
    sequencing,
)
from gavelpoint.operators.auctions.rules import BidRules
from gavelpoint.operators.ordered import Slicing, plan_slices
from gavelpoint.operators.relational import join_aggregate, create_small_df
from gavelpoint.plans import auction_reports, market_reports, quality, site_selection
from gavelpoint.session import defaults
from gavelpoint.sources.tables import InputTables
from tests.support import timestamp_at


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "report",
    [
        auction_reports.bid_history,
        auction_reports.check_bids,
        auction_reports.daily_auction_book,
        market_reports.store_candidates,
        market_reports.territory_city_sales,
        quality.audit_bids,
        site_selection.catchment_demand,
        site_selection.conflict_free_candidates,
        site_selection.nearest_reseller,
    ],
)
def test_reports_use_equi_joins_without_python_udfs_or_free_text(
    spark, odd_folder, capsys, report
):
    plan = get_query_plan(report(spark, odd_folder), capsys)
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow", plan)
    assert not re.search("client_note|order_note|product_text|store_profile", plan)


def test_filters_are_pushed_down(spark, odd_folder, capsys):
    plan = get_query_plan(market_reports.city_demand(spark, odd_folder), capsys)
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for condition in (
        "state_name,Maryland",
        "person_type,IN",
        "online_order_flag,true",
    ):
        assert f"EqualTo({condition})" in pushed_filters


def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    df = spark.range(50_000, numPartitions=8).withColumn("key", least("id", lit(100)))
    with defaults(spark, spark_conf):
        joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize("ranking", ["settled", "open_auctions", "latest_active_bid"])
def test_bids_are_pruned_before_ranking(spark, odd_folder, ranking):
    auctions_df, bids_df = (
        InputTables(spark, odd_folder)[name] for name in ("auction", "bid")
    )
    df = {
        "settled": closing.settle_expired_auctions(
            auctions_df, bids_df, timestamp_at()
        ),
        "open_auctions": replay.open_auctions(auctions_df, bids_df),
        "latest_active_bid": auction_reports.latest_active_bid(spark, odd_folder),
    }[ranking]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"Aggregate .*max\(struct.*\n(.*Project.*\n)*.*Join LeftSemi", plan
    )


NUM_REQUESTS = 400_000
# Hot product scenarios: (step, bid amount, price cap, number of active auctions).
# The step and bid amount are SQL expressions evaluated for each request ID.
HOT_KEY_SCENARIOS = {
    "leaping offers": (
        desk.BID,
        "if(id % 10 = 0, null, id * 0.03 + id * 79 % 20 / 100)",
        1e8,
        500,
    ),
    "cent by cent": (desk.BID, "id * 0.01", 1e8, 1),
    "listings and new expiries": (
        f"case id % 10 when 3 then {desk.LIST} when 7 then {desk.RESCHEDULE} else {desk.BID} end",
        "id * 0.01",
        3000,
        1,
    ),
    "stacked auctions that sell": (
        desk.BID,
        "if(id % 10 = 0, null, id % 1100 * 0.01)",
        10,
        500,
    ),
}


@pytest.mark.parametrize("name", HOT_KEY_SCENARIOS)
def test_slicing_limits_rows_per_task_for_hot_product(spark, monkeypatch, name):
    step_expr, amount_expr, price_cap, num_auctions = HOT_KEY_SCENARIOS[name]
    requests_df = spark.range(NUM_REQUESTS).selectExpr(
        "1L as product_id",
        "id as time",
        "id as request_id",
        f"{step_expr} as step",
        "id % 7 as customer_id",
        f"cast({amount_expr} as decimal(19, 4)) as amount",
        f"if(step = {desk.LIST}, 1000 + id, null) as auction_id",
        f"if(step = {desk.BID}, null, id + id % 13) as expires",
    )
    state_rows = [
        (desk.CAP, None, int(price_cap)),
        *((desk.RUNNING, n, n % 3) for n in range(num_auctions)),
    ]
    state_df = create_small_df(
        spark, state_rows, "step int, auction_id long, amount long"
    ).withColumns(
        {"product_id": lit(1)} | dict.fromkeys(["time", "request_id"], lit(desk.ABSENT))
    )
    (slicing,) = plan_slices(requests_df, ["product_id"], entries.order())
    unsliced = sequencing.process_in_order(
        [requests_df, state_df], Slicing(()), [BidRules()]
    ).toArrow()

    original_chain_slices = chaining.chain_slices
    num_passes, num_rows, num_chars = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    def chain_slices_spy(initial_state, summaries, *args):
        num_passes.add(1)
        num_rows.add(len(initial_state) + len(summaries))
        num_chars.add(sum(map(len, summaries["summary"].to_pylist())))
        return original_chain_slices(initial_state, summaries, *args)

    monkeypatch.setattr(chaining, "chain_slices", chain_slices_spy)
    sliced = sequencing.process_in_order(
        [requests_df, state_df], slicing, [BidRules()]
    ).toArrow()
    assert (
        num_passes.value <= 6
        and num_rows.value < NUM_REQUESTS / 100
        and num_chars.value < NUM_REQUESTS
    )
    assert len(sliced) <= len(unsliced) + len(slicing.cuts)
    assert (
        max(sliced["slice"].value_counts().field("counts").to_pylist())
        < NUM_REQUESTS / 10
    )

    def get_outcomes(result):
        requests = result.filter(pc.field("outcome") != desk.ABSENT).sort_by(
            "request_id"
        )
        return requests.select(["request_id", "outcome", "auction_id", "amount"])

    assert get_outcomes(sliced).equals(get_outcomes(unsliced))
