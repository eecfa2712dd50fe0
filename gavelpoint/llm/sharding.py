"""Seeded random shuffle of a table of any size into equal shards, using only built-in functions.

The first pass hash-partitions the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation
of all records, which is split into shards. The full records cross the network only once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lead,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gavelpoint.llm.frames import temp_column_names, with_offsets
from gavelpoint.session import checkpoint

# Lower bound on the estimated record size, which limits the number of records per bucket.
MIN_RECORD_BYTES = 256


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for the record terminator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both 0-based.

    Shard row counts differ by at most one, so some are empty if there are fewer rows than shards.
    The order depends on the rows, ``seed`` and ``bucket_bytes``, not on partitioning. Duplicate
    texts do not cause skew. Rows with a duplicate or null ``key`` get distinct slots but share a
    bucket, so add more key columns if there are very many of them.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    record_bytes = greatest(text_size(), lit(MIN_RECORD_BYTES))
    total_rows, total_bytes = docs.agg(
        count("*"), zeroifnull(F.sum(record_bytes))
    ).first()
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))

    bucket_col, index_col, offset_col, permutation_col = temp_column_names(
        docs, "bucket", "index", "offset", "cells"
    )
    bucket_id = pmod(xxhash64(lit(seed), *key), lit(num_buckets))
    counts = checkpoint(docs.groupBy(bucket_id.alias("bucket")).count())
    layout = with_offsets(counts, "bucket").join(fisher_yates(counts, seed), "bucket")
    layout = layout.select("bucket", "offset", "cells").toDF(
        bucket_col, offset_col, permutation_col
    )

    position = col(offset_col) + element_at(permutation_col, col(index_col))
    shard = _integer_divide(position * num_shards, max(total_rows, 1))
    slot = position - _integer_divide(shard * total_rows + (num_shards - 1), num_shards)
    return (
        docs.withColumn(bucket_col, bucket_id)
        .withColumn(
            index_col, row_number().over(Window.partitionBy(bucket_col).orderBy(*key))
        )
        .join(layout.hint("merge"), bucket_col)
        .withColumns({"shard": shard.cast("int"), "slot": slot})
        .drop(bucket_col, index_col, offset_col, permutation_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet files partitioned by ``shard``, and return a DataFrame that reads them back.

    Each file is sorted by ``slot``. ``path`` must not exist yet.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def draw_swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the pseudorandom index in ``[0, step]`` to swap with index ``step`` of a bucket."""
    return pmod(xxhash64(lit(seed), bucket, step), step + 1).cast("int")


def fisher_yates(counts: DataFrame, seed: int) -> DataFrame:
    """Return the shuffled positions (``cells``) of the ``count`` records in each ``bucket``.

    Step ``i`` swaps position ``i``, which still holds record ``i``, with a random position ``j``.
    Spark arrays are immutable, so the swaps are traced instead (Shun et al., "Sequential random
    permutation, list contraction and tree contraction are highly parallel", 2015). Each step has
    two moves: move ``2i`` sends the record at ``j`` to ``i``, and move ``2i + 1`` sends record
    ``i`` to ``j``. A record stays in place until a later step selects its position, so each move
    has at most one successor. Pointer doubling follows these chains to their ends.
    """
    move = col("move")
    step = shiftright("move", 1)
    target = when(move % 2 == 1, draw_swap_index(seed, col("bucket"), step)).otherwise(
        step
    )
    next_step = lead(step).over(Window.partitionBy("bucket", "cell").orderBy("move"))
    moves_df = (
        counts.repartition("bucket")
        .withColumn(
            "move", explode(sequence(lit(0), (2 * col("count") - 1).cast("int")))
        )
        .withColumn("cell", target)
        .withColumn("next", coalesce(2 * next_step, move))
        .groupBy("bucket", "count")
        .agg(sort_array(collect_list(struct("move", "next", "cell"))).alias("moves"))
    )
    doubling_rounds = sequence(lit(0), ceil(log2("count")))
    last_moves = aggregate(
        doubling_rounds,
        col("moves.next"),
        lambda links, _: transform(links, lambda i: links[i]),
    )
    record_last_moves = F.filter(last_moves, lambda _, i: i % 2 == 1)
    permutation = transform(
        record_last_moves, lambda move_idx: col("moves")[move_idx]["cell"]
    )
    return moves_df.select("bucket", permutation.alias("cells"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
