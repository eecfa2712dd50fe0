import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from gavelpoint.llm import frames
from gavelpoint.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    draw_swap_index,
    write_shards,
)
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
)


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = {
        shard: sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    }
    shard_sizes = list(map(len, slots_by_shard.values()))
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def collect_ordered_ids(sharded_df) -> list[int]:
    return [
        row.doc_id
        for row in sorted(sharded_df.select("shard", "slot", "doc_id").collect())
    ]


def test_fisher_yates_matches_sequential_reference(spark):
    counts_df = create_small_df(
        spark, list(enumerate([1, 2, 3, 4, 17, 5000])), "bucket long, count long"
    )
    steps_df = counts_df.withColumn(
        "step", explode(expr("sequence(0, int(count) - 1)"))
    )
    swaps_df = steps_df.select(
        "bucket", "step", draw_swap_index(7, col("bucket"), col("step"))
    )
    permutations = defaultdict(list)
    for bucket, step, swap_index in sorted(swaps_df.collect()):
        permutation = permutations[bucket]
        permutation.append(step)
        permutation[step], permutation[swap_index] = (
            permutation[swap_index],
            permutation[step],
        )
    expected = {
        bucket: np.argsort(permutation).tolist()
        for bucket, permutation in permutations.items()
    }
    assert dict(fisher_yates(counts_df, 7).collect()) == expected


def test_permutations_are_uniformly_distributed(spark):
    counts_df = spark.range(12_000).select(
        col("id").alias("bucket"), lit(4).alias("count")
    )
    frequencies = Counter(
        tuple(row.cells) for row in fisher_yates(counts_df, 0).collect()
    )
    assert (
        len(frequencies) == 24
        and 400 < min(frequencies.values())
        and max(frequencies.values()) < 600
    )


def test_order_is_random_and_depends_only_on_seed(spark, monkeypatch):
    monkeypatch.setattr(frames, "STRETCH", 5)
    docs = make_documents_df(spark, ["copy"] * 1003)
    options = {"bucket_bytes": 10_000}
    sharded_df = shuffle_into_shards(docs, 16, **options)
    assert_balanced_and_contiguous(sharded_df.collect(), 16)
    order = collect_ordered_ids(sharded_df)
    assert (
        sorted(order) == list(range(1003))
        and abs(np.corrcoef(order, range(1003))[0, 1]) < 0.1
    )
    assert np.mean(np.diff(order) > 0) == pytest.approx(0.5, abs=0.05)
    assert (
        collect_ordered_ids(shuffle_into_shards(docs.repartition(7), 16, **options))
        == order
    )
    assert (
        collect_ordered_ids(shuffle_into_shards(docs, 16, seed=1, **options)) != order
    )


def test_plan_shuffles_records_once_without_python_udfs(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))
    plan = get_executed_plan(shuffle_into_shards(docs, 16))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_write_shards_round_trips_edge_case_rows_and_empty_input(spark, tmp_path):
    docs = make_edge_case_documents_df(spark)
    written_df = write_shards(shuffle_into_shards(docs, 16), str(tmp_path / "odd"))
    assert_balanced_and_contiguous(written_df.collect(), 16)
    before, after = (
        Counter(df.drop("shard", "slot").collect()) for df in (docs, written_df)
    )
    assert before == after
    empty_df = shuffle_into_shards(make_documents_df(spark, []), 16)
    assert write_shards(empty_df, str(tmp_path / "empty")).collect() == []
