"""Item-based product recommendations from co-occurrence in customers' bid histories.

Two products are related when customers bid on one shortly after the other. Only products within a
context window are paired, so the pair count grows linearly rather than quadratically with history
length. A product's score for a customer is its maximum similarity to any product they have bid on.
Popular products fill any remaining slots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    sqrt,
    stack,
    struct,
    unix_micros,
    when,
)

from gavelpoint.operators.ordered import with_preceding_count
from gavelpoint.operators.relational import join_aggregate, union_all
from gavelpoint.session import checkpoint

# Default context window: the maximum distance between co-occurring products in a bid history.
CONTEXT_SIZE = 4
# Fixed-point scale for storing similarities in [0, 1] as integers.
SCORE_SCALE = 10**9
# Related-product lists are joined in tiers that double in size, starting from this size.
FIRST_TIER_SIZE = 16


@dataclass(frozen=True)
class HitCounts:
    """Counts of customers who later bid on a product recommended to them."""

    customers: int
    model_hits: int
    baseline_hits: int


class Recommender:
    """Item-based recommender fitted on ``bids`` (``customer_id``, ``product_id``, ``bid_date``).

    Each product is paired with the next ``context_size`` products in a customer's history, so
    larger values produce more pairs.
    """

    def __init__(
        self, bids: DataFrame, suggestions: int, context_size: int = CONTEXT_SIZE
    ):
        if context_size < 1:
            raise ValueError(f"context must be at least 1, not {context_size}")
        self._suggestions = suggestions
        self._context = context_size
        first_bids = checkpoint(
            bids.groupBy("customer_id", "product_id").agg(
                F.min("bid_date").alias("since")
            )
        )
        bidder_counts = first_bids.groupBy("product_id").agg(
            count("*").alias("bidders")
        )
        self._popular = checkpoint(
            _with_row_index(bidder_counts, None, -col("bidders"), col("product_id"))
        )
        history_lengths = first_bids.groupBy("customer_id").agg(
            count("*").alias("length")
        )
        indexed_bids = _with_row_index(
            first_bids, "customer_id", unix_micros("since"), col("product_id")
        )
        self._history = checkpoint(
            join_aggregate(
                indexed_bids.drop("since"), history_lengths, "customer_id"
            ).join(self._popular.drop("place"), "product_id")
        )

    def personal(self) -> DataFrame:
        """Return each customer's top-scoring products among those they have not bid on."""
        return self._best_unseen(self._related_candidates(), self._popular_candidates())

    def most_popular(self) -> DataFrame:
        """Return the popularity baseline: each customer's unseen products with the most bidders."""
        return self._best_unseen(self._popular_candidates())

    def _related_products(self) -> DataFrame:
        """Rank each ``seed`` product's related products by descending cosine similarity."""
        item = struct("product_id", "bidders")
        next_positions = explode(
            sequence(col("place") + 1, col("place") + self._context)
        )
        earlier = self._history.select(
            "customer_id", next_positions.alias("place"), item.alias("one")
        )
        later = self._history.select("customer_id", "place", item.alias("other"))
        weight = SCORE_SCALE / sqrt(
            col("one.bidders").cast("double") * col("other.bidders")
        )
        id_cols = ["one.product_id", "other.product_id"]
        symmetric_pairs = stack(lit(2), *id_cols, *reversed(id_cols)).alias(
            "seed", "product_id"
        )
        similarities = checkpoint(
            earlier.join(later, ["customer_id", "place"])
            .select(symmetric_pairs, ceil(weight).alias("score"))
            .groupBy("seed", "product_id")
            .agg(F.sum("score").alias("score"))
        )
        return _with_row_index(similarities, "seed", -col("score"), col("product_id"))

    def _related_candidates(self) -> DataFrame:
        """Return the top related products for each product in a customer's history.

        Lower-ranked products can be pruned because enough unseen products score at least as high.
        """
        depth = col("length") + self._suggestions - 1
        lookup_keys = self._history.select(
            "customer_id",
            col("product_id").alias("seed"),
            depth.alias("depth"),
            explode(sequence(lit(0), _tier(depth))).alias("tier"),
        )
        related = self._related_products().withColumn("tier", _tier(col("place")))
        return lookup_keys.join(related, ["seed", "tier"]).filter(
            col("place") < col("depth")
        )

    def _popular_candidates(self) -> DataFrame:
        """Return the most popular products, plus one extra per product the customer has bid on."""
        max_rank = col("place") + self._suggestions
        ranks = sequence(when(col("place") == 0, 0).otherwise(max_rank), max_rank)
        lookup_keys = self._history.select("customer_id", explode(ranks).alias("place"))
        return lookup_keys.join(self._popular, "place").withColumn(
            "score", -col("place")
        )

    def _best_unseen(self, *candidates: DataFrame) -> DataFrame:
        key_cols = ["customer_id", "product_id"]
        seen = self._history.select(*key_cols, lit(True).alias("is_seen"))
        rank_window = Window.partitionBy("customer_id").orderBy(
            desc("score"), "product_id"
        )
        return (
            union_all([seen, *(df.select(*key_cols, "score") for df in candidates)])
            .groupBy(key_cols)
            .agg(F.max("score").alias("score"), bool_or("is_seen").alias("is_seen"))
            .filter(col("is_seen").isNull())
            .withColumn("suggestion_rank", row_number().over(rank_window))
            .filter(col("suggestion_rank") <= self._suggestions)
            .select("customer_id", "suggestion_rank", "product_id")
        )


def count_hits(
    personalised: DataFrame, baseline: DataFrame, holdout_bids: DataFrame
) -> HitCounts:
    """Evaluate personalised and baseline recommendations against held-out bids."""
    join_keys = ["customer_id", "product_id"]
    holdout_pairs = holdout_bids.select(
        *join_keys, lit(True).alias("is_hit")
    ).distinct()
    suggestions = union_all([personalised.withColumn("is_model", lit(True)), baseline])
    customer_hits = (
        suggestions.join(holdout_pairs, join_keys, "left")
        .groupBy("customer_id")
        .agg(
            bool_or(col("is_hit") & col("is_model")).alias("model"),
            bool_or(col("is_hit") & col("is_model").isNull()).alias("baseline"),
        )
    )
    counts = customer_hits.agg(count("*"), count_if("model"), count_if("baseline"))
    return HitCounts(*counts.first())


def _with_row_index(
    df: DataFrame, partition_key: str | None, *order_by: Column
) -> DataFrame:
    """Add ``place``, the zero-based row index within each ``partition_key`` group."""
    return with_preceding_count(df, "place", lit(True), partition_key, order_by)


def _tier(rank: Column) -> Column:
    return ceil(log2(floor(rank / FIRST_TIER_SIZE) + 1))
