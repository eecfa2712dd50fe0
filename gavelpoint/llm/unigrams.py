"""An exact unigram model, used as the baseline for more complex language models.

The vocabulary is unbounded, so it is kept as a DataFrame. The most frequent words would be hot
join keys, so they are broadcast; all other words are looked up with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    split,
    zeroifnull,
)

from gavelpoint.llm.frames import broadcast_value
from gavelpoint.llm.texts import chunks
from gavelpoint.session import checkpoint

PSEUDO_COUNT = 0.5
# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
# Chunks are large because tasks pre-aggregate word counts per chunk before the shuffle.
CHUNK_BYTES = 1 << 24
TIERS_PER_DOUBLING = 4
# A hash join avoids a sort but cannot spill, so it is only used up to this size per partition.
HASHED_BYTES, ROW_BYTES = 1 << 24, 64


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` per ``token``, total and distinct token counts, and estimated table size."""

    counts: DataFrame
    tokens: int
    distinct: int
    table_bytes: int


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count all words after ASCII lowercasing, plus one end token per row."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"token": [END], "count": [len(batch)]})
            for rows in chunks(batch["text"], CHUNK_BYTES):
                tokens, counts = (
                    _split_words(batch["text"][rows]).flatten().value_counts().flatten()
                )
                chunk_counts = pa.record_batch({"token": tokens, "count": counts})
                yield chunk_counts.filter(pc.not_equal(tokens, ""))
                pa.default_memory_pool().release_unused()

    texts = docs.select(coalesce("text", lit("")).alias("text"))
    partial_counts = texts.mapInArrow(count_tokens, "token string, count long")
    counts = checkpoint(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    totals = F.sum("count"), count("*"), F.sum(octet_length("token") + ROW_BYTES)
    return UnigramModel(counts, *counts.agg(*map(zeroifnull, totals)).first())


def unigram_scores(
    docs: DataFrame, model: UnigramModel, max_broadcast_words: int = 400_000
) -> DataFrame:
    """Return ``n_tokens``, in-vocabulary ``n_known`` and ``log10_probability`` per ``doc_id``.

    Additive smoothing adds 0.5 to the count of every token, including a single out-of-vocabulary
    token. A null or empty text consists of just the end token. Rows with the same id are scored as
    one document. ``max_broadcast_words`` limits how many words, of up to 32 bytes each, are
    broadcast; it does not affect the results.
    """
    get_top_tokens = broadcast_value(
        docs.sparkSession, _frequent_tokens(model.counts, max_broadcast_words)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"], CHUNK_BYTES):
                yield _score_frequent_tokens(batch[rows], get_top_tokens())
                pa.default_memory_pool().release_unused()

    partial_scores = checkpoint(
        docs.select(
            col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
        ).mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, n_known long, gain double, rare string",
        )
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = model.table_bytes <= HASHED_BYTES * num_partitions
    rare_scores = (
        partial_scores.filter(col("rare") != "")
        .select("doc_id", explode(split("rare", " ")).alias("token"))
        .join(
            model.counts.hint("shuffle_hash") if use_hash_join else model.counts,
            "token",
        )
        .select(
            "doc_id",
            lit(0).alias("n_tokens"),
            lit(1).alias("n_known"),
            log10(col("count") / PSEUDO_COUNT + 1).alias("gain"),
        )
    )
    oov_log_prob = np.log10(
        PSEUDO_COUNT / (model.tokens + PSEUDO_COUNT * (model.distinct + 1))
    )
    return (
        partial_scores.drop("rare")
        .unionByName(rare_scores)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("gain") + F.sum("n_tokens") * float(oov_log_prob)).alias(
                "log10_probability"
            ),
        )
    )


def _frequent_tokens(counts: DataFrame, most: int) -> pa.Table:
    """Return the end token, then up to ``most`` words from the top frequency tiers that fit whole."""
    tier = floor(TIERS_PER_DOUBLING * log2("count"))
    short_tokens = counts.filter(octet_length("token") <= 32).withColumn("tier", tier)
    tiers = sorted(short_tokens.groupBy("tier").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in tiers)
    top_tiers = [row.tier for row, total in zip(tiers, running_totals) if total <= most]
    top_tokens = short_tokens.filter(
        col("tier").isin(top_tiers) | (col("token") == END)
    ).drop("tier")
    return top_tokens.toArrow().sort_by("token").combine_chunks()


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into ASCII-lowercased words. Leading or trailing whitespace yields empty strings."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def _score_frequent_tokens(
    docs: pa.RecordBatch, top_tokens: pa.Table
) -> pa.RecordBatch:
    """Score frequent tokens by log-probability ``gain`` over an unknown token, and list the rest."""
    word_lists = _split_words(docs["text"])
    tokens = word_lists.flatten()
    doc_idx = word_lists.value_parent_indices().to_numpy()
    vocab_idx = pc.index_in(tokens, top_tokens["token"]).fill_null(-1).to_numpy()
    gains = np.log10(top_tokens["count"].to_numpy() / PSEUDO_COUNT + 1)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    is_frequent = is_word & (vocab_idx >= 0)
    is_rare = is_word & (vocab_idx < 0)

    def sum_per_doc(mask: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_idx[mask], values, len(docs))

    # The end token sorts first. It is absent only if the model was fitted on no rows.
    end_gain = gains[:1]
    n_frequent = sum_per_doc(is_frequent)
    n_rare = sum_per_doc(is_rare)
    rare_words = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(n_rare)], tokens.filter(is_rare)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": n_frequent + n_rare + 1,
            "n_known": n_frequent + len(end_gain),
            "gain": sum_per_doc(is_frequent, gains[vocab_idx[is_frequent]])
            + end_gain.sum(),
            "rare": pc.binary_join(rare_words, " "),
        }
    )
