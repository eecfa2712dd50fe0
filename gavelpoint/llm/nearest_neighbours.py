"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of identical or similar
vectors do not cause skew. Each block of queries searches every shard, and the per-shard results
are merged. The index is a DataFrame with one row of flat arrays per shard, and can be persisted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gavelpoint.llm.arrays import lengths_to_bounds, concat_ranges
from gavelpoint.llm.small_world import NO_NODE, BATCH_SIZE, HnswGraph
from gavelpoint.operators.ordered import get_max_id
from gavelpoint.session import checkpoint, get_parallelism

SEARCH_BEAM = 160
INDEX_SCHEMA = (
    "shard long, dimension int, degree int, vectors array<double>, layer_sizes array<int>, "
    "neighbours array<int>, member_bounds array<long>, member_ids array<long>"
)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` (cast to doubles) and ``dimension`` for each valid row.

    A row is dropped if its id is null, or if its vector is null, empty or all zeros, or has a null
    or non-finite component.
    """
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.withColumn("dimension", size("embedding"))


def build_index(
    df: DataFrame, *, shard_rows: int = 10_000, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build an index of all valid vectors, with at most roughly ``shard_rows`` rows per shard.

    ``degree`` and ``beam`` are the HNSW parameters M and efConstruction. Identical vectors in a
    shard share one node. Duplicate rows are dropped. The index is empty if no row is valid.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        ids = shard["vec_id"].to_numpy()
        vectors = _embedding_matrix(shard)
        _, first_rows, inverse = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        node_rows, row_to_node = np.unique(
            first_rows[inverse.ravel()], return_inverse=True
        )
        graph = HnswGraph.build(vectors[node_rows], degree, beam)
        arrays = {
            "vectors": graph.vectors.ravel(),
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "member_bounds": lengths_to_bounds(np.bincount(row_to_node)),
            "member_ids": ids[np.lexsort((ids, row_to_node))],
        }
        key_cols = {name: shard[name][:1] for name in ("shard", "dimension")}
        list_cols = {
            name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
        }
        return pa.table(key_cols | {"degree": np.int32([degree])} | list_cols)

    vectors = filter_valid_vectors(df).distinct().withColumn("draw", xxhash64("vec_id"))
    num_shards = _num_partitions(df, shard_rows)
    sharded = vectors.withColumn("shard", pmod("draw", lit(num_shards)))
    return checkpoint(
        _repartition_and_group(sharded, "shard", "dimension").applyInArrow(
            build_shard, INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int | None = SEARCH_BEAM,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid query, excluding its own id.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``distance``. Ties are
    broken by lowest id, and duplicate queries are dropped. Only vectors of the query's dimension
    are candidates, so a query may get fewer than ``k`` results. A larger ``beam`` improves recall,
    and ``None`` runs a brute-force search.
    """

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            _search_shard(shard, block.slice(start, BATCH_SIZE), k, beam)
            for start in range(0, len(block) if len(shard) else 0, BATCH_SIZE)
        ]
        return pa.concat_tables(results) if results else pa.table({})

    num_blocks = _num_partitions(queries, block_rows)
    num_shards = get_max_id(index, "shard") + 1
    query_df = filter_valid_vectors(queries).distinct()
    query_df = query_df.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
    keys = ("shard", "block", "dimension")
    candidates = (
        _repartition_and_group(
            index.withColumn("block", _explode_range(num_blocks)), *keys
        )
        .cogroup(
            _repartition_and_group(
                query_df.withColumn("shard", _explode_range(num_shards)), *keys
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, distance double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(col("rank") <= k)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM
) -> float | None:
    """Return recall@k against a brute-force search, or ``None`` if there are no true neighbours.

    A result at the same distance as a true neighbour counts as a hit.
    """
    exact = search_index(index, queries, k, beam=None).groupBy("query_id")
    exact = checkpoint(
        exact.agg(F.max("distance").alias("reach"), F.count("*").alias("wanted"))
    )
    approximate = search_index(index, queries, k, beam=beam).join(exact, "query_id")
    num_expected = exact.agg(F.sum("wanted")).first()[0]
    return (
        num_expected and approximate.filter("distance <= reach").count() / num_expected
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count so AQE cannot coalesce small, slow groups."""
    return df.repartition(4 * get_parallelism(df.sparkSession), *keys).groupBy(*keys)


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Find each query's ``k + 1`` nearest nodes plus ties, and each node's ``k + 1`` lowest ids."""

    def get_array(name: str) -> np.ndarray:
        return shard[name][0].values.to_numpy()

    queries = _embedding_matrix(block)
    bounds = get_array("member_bounds")
    vectors = get_array("vectors").reshape(-1, queries.shape[1])
    degree = shard["degree"][0].as_py()
    graph = HnswGraph(
        vectors, degree, get_array("layer_sizes"), get_array("neighbours")
    )
    nodes = (
        graph.search(queries, max(beam, k + 1)) if beam else graph.scan(queries, k + 1)
    )
    distances = np.sqrt(graph.distances(queries, nodes))
    query_idx, rank = np.nonzero(
        (nodes != NO_NODE) & (distances <= distances[:, k, None])
    )
    num_members = np.minimum(np.diff(bounds)[nodes[query_idx, rank]], k + 1)
    results = {
        "query_id": np.repeat(block["vec_id"].to_numpy()[query_idx], num_members),
        "vec_id": get_array("member_ids")[
            concat_ranges(bounds[nodes[query_idx, rank]], num_members)
        ],
        "distance": np.repeat(distances[query_idx, rank], num_members),
    }
    return pa.table(results).filter(results["query_id"] != results["vec_id"])
