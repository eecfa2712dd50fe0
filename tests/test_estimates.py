"""Check that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from gavelpoint.operators.estimates import find_heavy_hitters
from gavelpoint.plans import estimates, estimates_sql
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, data_dir, odd_folder, empty_folder):
    return {"sample": data_dir / "sf0.1", "odd": odd_folder, "empty": empty_folder}[
        request.param
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        (estimates.approx_buyers, estimates_sql.EXACT_BUYERS),
        (estimates.approx_weekly_bidders, estimates_sql.EXACT_WEEKLY_BIDDERS),
    ],
    ids=["buyers", "weekly_bidders"],
)
def test_approx_distinct_counts_are_within_tolerance(spark, folder, query, statement):
    approx = sorted(collect_rows(query(spark, folder)))
    exact = sorted(collect_rows(run_sql(folder, statement)))
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(approx, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    approx = sorted(collect_rows(estimates.approx_order_values(spark, folder)))
    exact = sorted(collect_rows(run_sql(folder, estimates_sql.SORTED_ORDER_VALUES)))
    assert [row[:3] for row in approx] == [
        (*group, len(values)) for *group, values in exact
    ]
    for row, (*_, values) in zip(approx, exact):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_finds_heavy_hitter_at_exact_threshold_among_rare_ids(spark):
    row_id = col("id")
    subject = when(row_id < 100, -1).when(row_id < 199, -2).when(row_id >= 5000, row_id)
    df = spark.range(100_000, numPartitions=5).select(subject.alias("subject"))
    assert_same_rows(
        find_heavy_hitters(df, {"any": "subject"}, 0.001), [("any", -1, 100)]
    )
