"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long chain
converges in a number of iterations roughly logarithmic in its length, and the edge count never
grows. A node's neighbours are only aggregated to their minimum, never collected into a list.
Between iterations, tasks apply path compression within each record batch, which needs no shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gavelpoint.operators.relational import join_aggregate
from gavelpoint.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the minimum id in that component.

    ``input_edges`` has two id columns. Edge direction, duplicates and self-loops are ignored.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = checkpoint(_compress_paths(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_compress_paths(_small_star(_large_star(edges))))
    roots = edges.select("low", "low").toDF("node", "component").distinct()
    return roots.union(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum node in its neighbourhood."""
    return join_aggregate(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum node among them."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_aggregate(edges, _min_neighbours(edges, "high"), "high")
        .select(source_node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the minimum node reachable within its batch of edges."""

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            is_leaf = nodes[root] != nodes
            yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    return edges.mapInArrow(compress_batches, "high long, low long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower-id neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), F.sum("is_high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()
