"""Mix corpus sources to target weights by upsampling and downsampling documents.

A source's sampling rate is its target divided by its size. Each document is emitted ``floor(rate)``
times, plus once more if a hash of its id is below the fractional part of the rate. Documents are
never grouped by source, and the source table stays distributed, so both can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gavelpoint.llm.frames import (
    temp_column_names,
    uniform,
    with_struct_fields,
    with_offsets,
)
from gavelpoint.llm.texts import WORD_PATTERN
from gavelpoint.operators.relational import broadcast_if_small
from gavelpoint.session import checkpoint


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` (default: word count), checkpointed."""
    size = word_count() if size is None else zeroifnull(size)
    return checkpoint(docs.select("doc_id", "source", size.alias("size")))


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    order = asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    partitioned = checkpoint(partitioned.withColumn("part", spark_partition_id()))
    offsets = with_offsets(partitioned.groupBy("part").count(), "part")
    rank = (
        col("offset") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = get(lit(list(map(float, weights))), (rank % len(weights)).cast("int"))
    return partitioned.join(offsets, "part").select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    trials: int = 32,
) -> DataFrame:
    """Compute the ``source_size``, ``target``, ``rate`` and sampling ``seed`` of each ``source``.

    A budget of ``share`` times the corpus size is allocated by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight. Null is
    treated as a regular source. Sources with zero size or no positive weight get target and rate 0.

    Sampling variance can leave a small source far from its target, so ``trials`` seeds are
    evaluated per source and the one with the smallest error is used, with ties going to the lowest
    seed. With a single trial, documents are sampled fully independently.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(col("source").alias("named")).agg(
        F.max("weight").alias("weight")
    )
    sources = checkpoint(
        source_sizes.join(
            source_weights, col("source").eqNullSafe(col("named")), "left"
        ).select("source", "source_size", greatest("weight", lit(0.0)).alias("weight"))
    )
    max_target = col("source_size") * float(max_repeats)
    target = least(
        max_target, col("weight") * _target_per_weight(sources, max_target, share)
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(float(max_repeats)))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    seeds = [lit(seed * trials + trial).cast("long") for trial in range(trials)]
    errors = [
        F.abs(F.sum(col("size") * _sample_copy_count(trial_seed)) - col("target"))
        for trial_seed in seeds
    ]
    scored_seeds = [
        struct(error, trial_seed.alias("seed"))
        for error, trial_seed in zip(errors, seeds)
    ]
    best_seed = array_min(array(*scored_seeds))["seed"].alias("seed")
    return checkpoint(
        _with_source_columns(sizes, rates).groupBy(*rates.columns).agg(best_seed)
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source in ``plan`` and add its sampled number of ``copies``.

    For a given seed, sampling depends only on ``doc_id``, so it is reproducible and rows with equal
    or null ids get the same draw. Sources missing from the plan get zero copies.
    """
    copies = zeroifnull(_sample_copy_count(col("seed")))
    return _with_source_columns(docs, plan).withColumn("copies", copies)


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row once per sampled copy, with a zero-based index in ``copy``."""
    (row_col,) = temp_column_names(docs, "row")
    docs_with_counts = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias(row_col)), plan
    )
    copy_index = explode(sequence(lit(0), col("copies").cast("int") - 1))
    (copy_col,) = temp_column_names(docs, "copy")
    exploded = docs_with_counts.filter("copies > 0").select(
        f"{row_col}.*", copy_index.alias(copy_col)
    )
    return exploded.withColumn("copy", col(copy_col)).drop(copy_col)


def _target_per_weight(sources: DataFrame, max_target: Column, share: float) -> float:
    """Compute the target per unit of weight, raising it iteratively as sources reach their cap."""
    unit_target, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * unit_target > max_target
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return unit_target
        unit_target = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sample_copy_count(seed: Column) -> Column:
    base_copies = floor("rate")
    return base_copies + (uniform(seed, "doc_id") < col("rate") - base_copies).cast(
        "long"
    )


def _with_source_columns(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Left-join ``sources`` on a digest of the name, so its row count bounds the broadcast size."""
    key_col, struct_col = temp_column_names(docs, "name", "columns")
    digest = coalesce(md5("source"), lit(""))
    lookup = sources.select(
        digest.alias(key_col), struct(*sources.columns[1:]).alias(struct_col)
    )
    joined = docs.join(
        broadcast_if_small(lookup, sources.count()), digest == col(key_col), "left"
    )
    return with_struct_fields(joined, col(struct_col)).drop(key_col, struct_col)
