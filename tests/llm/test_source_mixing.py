import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gavelpoint.llm.source_mixing import (
    cyclic_weights,
    document_sizes,
    mix_documents,
    plan_mix,
    with_copy_counts,
)
from gavelpoint.operators import relational
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
)

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "é", "～", "😀", None]
    sizes_df = create_small_df(
        spark, [(0, source, 1) for source in sources[::-1] * 2], SIZES
    )
    assert dict(cyclic_weights(sizes_df, (1, 2, 3)).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    source_sizes = {"tiny": 10, "small": 90, "large": 600, None: 300, "blank": 0}
    sizes_df = create_small_df(
        spark, [(0, *item) for item in source_sizes.items()], SIZES
    )
    weights = [
        ("tiny", 3.0),
        ("small", 2.0),
        ("large", 1.0),
        (None, 3.0),
        ("blank", 1.0),
    ]
    plan = plan_mix(sizes_df, create_small_df(spark, weights, WEIGHTS))
    expected = {"tiny": 30, "small": 270, "large": 175, None: 525, "blank": 0}
    assert dict(plan.select("source", "target").collect()) == pytest.approx(expected)
    capped_plan = plan_mix(
        sizes_df, create_small_df(spark, weights[:2], WEIGHTS), share=9
    )
    rates = {row.source: row.rate for row in capped_plan.collect() if row.rate}
    assert rates == {"tiny": 3, "small": 3}


@pytest.mark.parametrize("trials, tolerance", [(1, 0.1), (32, 0.01)])
def test_copy_counts_round_sampling_rate_and_approximate_target(
    spark, monkeypatch, trials, tolerance
):
    rows = [(n, "hot" if n % 2 else f"s{n % 6}", 1 + n % 50) for n in range(6000)]
    sizes_df = create_small_df(spark, rows, SIZES)
    plan = plan_mix(sizes_df, cyclic_weights(sizes_df, (1, 2, 3)), trials=trials)
    copy_counts_df = with_copy_counts(sizes_df, plan)
    sampled_sizes = Counter()
    for row in copy_counts_df.collect():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(
        dict(plan.select("source", "target").collect()), rel=tolerance
    )

    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    actual = (
        mix_documents(sizes_df.repartition(5), plan).select("doc_id", "copy").collect()
    )
    expected = [
        (n, copy)
        for n, count in collect_by_id(copy_counts_df, "copies").items()
        for copy in range(count)
    ]
    assert sorted(actual) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents_df(spark)
    sizes_df = document_sizes(docs)
    expected = dict(enumerate([0, 0, 0, 1, 2, 9, 6, 6, 1, 80_000])) | {None: 0}
    assert collect_by_id(sizes_df, "size") == expected
    plan = plan_mix(sizes_df, cyclic_weights(docs, (1, 2, 3)))
    mixed_df = mix_documents(docs, plan)
    copy_counts_df = with_copy_counts(docs, plan)
    assert mixed_df.columns == docs.columns and mixed_df.first()["rate"] == "extra"
    assert mixed_df.count() == copy_counts_df.agg(F.sum("copies")).first()[0]
    assert (
        collect_by_id(copy_counts_df, "copies")[7]
        == collect_by_id(copy_counts_df, "copies")[None]
        == 3
    )

    empty_df = document_sizes(make_documents_df(spark, []))
    assert (
        mix_documents(
            docs, plan_mix(empty_df, cyclic_weights(empty_df, (1,)))
        ).collect()
        == []
    )
