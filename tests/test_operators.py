"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gavelpoint.operators import ordered
from gavelpoint.operators.components import connected_components
from gavelpoint.operators.relational import create_small_df
from gavelpoint.session import defaults
from tests.brute_force import find_component_ids
from tests.support import assert_same_rows

ORDER_COLUMNS = ("time", "id")


@pytest.fixture(scope="module")
def events():
    rng = random.Random(0)
    return [
        (
            rng.choice([1, 1, 2, rng.randint(3, 60)]),
            rng.randint(-3, 9),
            event_id,
            rng.randint(0, 999),
        )
        for event_id in rng.sample(range(-500, 500), 600)
    ]


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates_span_slice_boundaries(spark, fine_slices, events, key):
    df = create_small_df(
        spark, events, "key long, time long, id long, value long"
    ).repartition(3)
    order_by = [col(name) for name in ORDER_COLUMNS]
    df = ordered.with_preceding_max(df, "top", col("value"), key, order_by)
    df = ordered.with_preceding_count(df, "small", col("value") < 300, key, order_by)

    preceding_by_key, expected = defaultdict(list), []
    for event in sorted(events, key=lambda event: event[1:3]):
        values = preceding_by_key[key and event[0]]
        expected.append(
            (*event, max(values, default=None), sum(value < 300 for value in values))
        )
        values.append(event[3])
    assert_same_rows(df, expected)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    num_rows = 1_500_000
    df = spark.range(num_rows).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key"),
        lit(7).alias("time"),
        "id",
    )
    order_by = [col(name) for name in ORDER_COLUMNS]
    (slicing,) = ordered.plan_slices(df, ["key"], order_by)
    slice_counts_df = df.groupBy("key", slicing.number(col("key"), order_by)).count()
    assert {boundary[0] for boundary in slicing.cuts} == {-1}
    assert slice_counts_df.agg(F.max("count")).first()[0] < num_rows / 10


def test_binary_search_count_includes_equal_boundaries(spark):
    boundaries = sorted({(i // 3, i % 5) for i in range(0, 40, 2)})
    positions = list(itertools.product(range(-1, 15), range(-1, 6)))
    actual_df = create_small_df(spark, positions, "a long, b long").withColumn(
        "count", ordered.count_at_or_before(boundaries, [col("a"), col("b")])
    )
    assert_same_rows(
        actual_df, [(*pos, sum(b <= pos for b in boundaries)) for pos in positions]
    )


@pytest.fixture(params=[7, 10_000])
def batch_rows(request, spark):
    with defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(request.param)}
    ):
        yield


def test_connected_components_of_chains_stars_and_cycles(spark, batch_rows):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *((2500, leaf) for leaf in range(2000, 2100)),
        *((rng.randint(3000, 3200), rng.randint(3201, 3400)) for _ in range(200)),
        (-1, -2),
        (-2, -1),
    ]
    rng.shuffle(edges)
    actual_df = connected_components(
        create_small_df(spark, [*edges, (9999, 9999)], "a long, b long")
    )
    assert_same_rows(actual_df, list(find_component_ids(edges).items()))
