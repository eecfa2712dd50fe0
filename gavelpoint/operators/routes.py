"""Multi-source shortest paths: the nearest origin for every node of a weighted, directed graph.

Edges are relaxed from all origins at once, as in Bellman-Ford, and each node keeps only its best
label. The state is therefore one row per node regardless of the number of origins, and each
iteration propagates only the labels that the previous one improved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gavelpoint.operators.relational import broadcast_if_small
from gavelpoint.session import checkpoint, checkpoint_all


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, cost_limit: int
) -> DataFrame:
    """Return the nearest ``origin`` and its ``cost`` per ``node`` reachable under ``cost_limit``.

    ``edges`` lead from ``node`` to ``next_node`` at a positive ``cost``. ``origins`` maps each
    source ``node`` to an ``origin`` id. Ties are broken by lowest id.
    """
    valid_edges = edges.filter(
        (col("cost") < cost_limit) & (col("node") != col("next_node"))
    )
    source_nodes = origins.groupBy("node").agg(F.min("origin").alias("origin"))
    valid_edges, labels = checkpoint_all(
        valid_edges.groupBy("node", "next_node").agg(F.min("cost").alias("step")),
        source_nodes.filter(lit(cost_limit > 0)).withColumns(
            {"cost": lit(0), "is_new": lit(True)}
        ),
    )
    while frontier_size := labels.filter("is_new").count():
        candidates = (
            valid_edges.join(
                broadcast_if_small(labels.filter("is_new"), frontier_size), "node"
            )
            .withColumns({"node": col("next_node"), "cost": col("cost") + col("step")})
            .filter(col("cost") < cost_limit)
            .select(labels.columns)
        )
        # On a tie the existing label is kept, so an equal candidate is not propagated.
        best = F.min(struct("cost", "origin", "is_new")).alias("best")
        merged = (
            labels.withColumn("is_new", lit(False))
            .union(candidates)
            .groupBy("node")
            .agg(best)
        )
        labels = checkpoint(merged.select("node", "best.*"))
    return labels.select("node", "origin", col("cost").cast("long"))
