import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from gavelpoint.llm.nearest_neighbours import build_index, measure_recall, search_index
from gavelpoint.llm.small_world import NO_NODE, HnswGraph
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import EMBEDDING_SCHEMA


def brute_force_knn(
    vectors: dict[int, list], query_ids, k: int
) -> dict[tuple[int, int], tuple]:
    """Return the exact nearest neighbours as a map of (query_id, rank) to (vec_id, distance)."""
    neighbours = {}
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        neighbours |= {
            (query_id, rank + 1): (vec_id, distance)
            for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k])
        }
    return neighbours


def recall(rows, vectors: dict[int, list], query_ids) -> float:
    expected = brute_force_knn(vectors, query_ids, 10)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for query_id, _, vec_id, distance in rows:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    expected_pairs = {
        (query_id, vec_id) for (query_id, _), (vec_id, _) in expected.items()
    }
    return len(expected_pairs & {(row[0], row[2]) for row in rows}) / len(
        expected_pairs
    )


def test_hnsw_graph_is_layered_and_navigable_with_narrow_beam():
    vectors, queries = np.split(np.random.default_rng(0).normal(size=(2100, 8)), [2000])
    graph = HnswGraph.build(vectors, degree=8, beam=40)
    assert graph.layer_sizes.tolist() == [2000, 250, 31, 3]
    for level, size in enumerate(graph.layer_sizes):
        for node, links in enumerate(graph.layer(level)):
            neighbours = links[links != NO_NODE]
            assert (
                0 < len(set(neighbours)) == len(neighbours)
                and node not in neighbours
                and neighbours.max() < size
            )
    nearest = ((queries[:, None] - vectors) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(graph.search(queries, 12)[:, 0] == nearest) >= 0.95


@pytest.mark.parametrize("spread", [0.02, 10])
def test_recall_across_shards_and_blocks(spark, tmp_path, spread):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 32))[rng.integers(12, size=3000)]
    vectors = dict(enumerate(rng.normal(centroids, spread).astype(np.float32).tolist()))
    embeddings = create_small_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    build_index(embeddings, shard_rows=1000).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(index.select(explode("member_ids")).collect()) == [
        (vec_id,) for vec_id in vectors
    ]
    rows = search_index(
        index, embeddings.filter("vec_id % 100 = 0"), 10, block_rows=12
    ).collect()
    assert index.count() == 3 and recall(rows, vectors, range(0, 3000, 100)) >= 0.97


def test_measured_recall_matches_brute_force(spark):
    points = np.random.default_rng(2).normal(size=(2000, 32)).astype(np.float32)
    vectors = dict(enumerate(points.tolist()))
    embeddings = create_small_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    sparse_index = build_index(embeddings, degree=4, beam=8)
    queries = embeddings.filter("vec_id % 100 = 0")
    rows = search_index(sparse_index, queries, 10, beam=11).collect()
    true_recall = recall(rows, vectors, range(0, 2000, 100))
    assert measure_recall(sparse_index, queries, 10, beam=11) == true_recall < 0.9


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = {n: [1.0, 0.0] if n % 3 == 0 else [float(n % 7), 1.0] for n in range(900)}
    embeddings = create_small_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    neighbours_df = search_index(
        build_index(embeddings, shard_rows=300),
        embeddings.filter("vec_id % 100 = 0"),
        10,
    )
    actual = {
        (query_id, rank): (vec_id, pytest.approx(distance))
        for query_id, rank, vec_id, distance in neighbours_df.collect()
    }
    assert actual == brute_force_knn(vectors, range(0, 900, 100), 10)


def test_handles_edge_case_rows_and_empty_tables(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [(10, [1.0, 1.0])] * 2 + [
        (11, [1.0, 2.0]),
        (12, [2.0**127, 1.0]),
        (13, [1.0]),
    ]
    embeddings = create_small_df(
        spark,
        [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows],
        EMBEDDING_SCHEMA,
    )
    embeddings = embeddings.withColumns(
        dict.fromkeys(["shard", "dimension", "rank", "distance"], lit("x"))
    )
    neighbours_df = search_index(build_index(embeddings), embeddings, 10).select(
        "query_id", "rank", "vec_id"
    )
    expected = [
        (10, 1, 11),
        (10, 2, 12),
        (11, 1, 10),
        (11, 2, 12),
        (12, 1, 10),
        (12, 2, 11),
    ]
    assert sorted(neighbours_df.collect()) == expected
    empty_df = embeddings.limit(0)
    assert search_index(build_index(empty_df), embeddings, 10).collect() == []
    assert search_index(build_index(embeddings), empty_df, 10).collect() == []
