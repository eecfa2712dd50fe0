"""Ordered per-key operations that scale to skewed keys.

A window processes all rows of a key in one task. Here a hot key is split into consecutive slices
that run in parallel; each slice's result is then merged with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from gavelpoint.functions.arrays import constant_array
from gavelpoint.session import get_parallelism

# Minimum slice size that justifies a separate task; can be overridden in the session config.
MIN_SLICE_ROWS_SETTING = "spark.gavelpoint.minSliceRows"
MIN_SLICE_ROWS = 10_000
# Tables and keys too small to fill this many slices are not split.
MIN_TABLE_SLICES = 20
MIN_KEY_SLICES = 5
MAX_SLICES = 100_000
SLICES_PER_TASK = 10
PROBES_PER_SLICE = 50


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for a table's hot keys, as sorted ``(key, *order)`` tuples of integers.

    The boundaries are literals in the query plan, so a row gets the same slice when recomputed.
    """

    cuts: Sequence[tuple[int, ...]]

    def is_hot(self, key: Column) -> Column:
        """Return whether ``key`` is split into slices."""
        return key.isin(sorted({bound[0] for bound in self.cuts}))

    def numbers(self) -> dict[int, range]:
        """Return the range of slice numbers for each hot key."""
        first = {
            bound[0]: index for index, bound in reversed(list(enumerate(self.cuts)))
        }
        return {
            bound[0]: range(first[bound[0]], index + 2)
            for index, bound in enumerate(self.cuts)
        }

    def number(self, key: Column, order: Sequence[Column]) -> Column:
        """Return a row's slice number: increasing with ``order`` within a hot key, otherwise 0."""
        if not self.cuts:
            return lit(0)
        return when(
            self.is_hot(key), count_at_or_before(self.cuts, [key, *order])
        ).otherwise(0)


def plan_slices(
    rows: DataFrame, keys: Sequence[Column | str | None], order: Sequence[Column]
) -> list[Slicing]:
    """Compute a slicing for each of ``keys``; ``None`` treats the whole table as one group.

    As in a range partitioner, the boundaries come from a sample. The sample affects only load
    balancing, never results, and yields at most about ``MAX_SLICES`` boundaries for any table size.
    """
    spark, row_count = rows.sparkSession, rows.count()
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    if row_count < MIN_TABLE_SLICES * min_rows:
        return [Slicing(()) for _ in keys]
    slice_rows = max(
        min_rows, row_count // min(SLICES_PER_TASK * get_parallelism(spark), MAX_SLICES)
    )
    samples_per_slice = min(PROBES_PER_SLICE, slice_rows)
    exploded_keys = posexplode(array(*map(_partition_key, keys))).alias(
        "slicing", "key"
    )
    key_window = Window.partitionBy("slicing", "key")
    is_hot = count("key").over(key_window) >= MIN_KEY_SLICES * samples_per_slice
    is_boundary = (
        row_number().over(key_window.orderBy("position")) % samples_per_slice == 0
    )
    bounds = (
        rows.sample(samples_per_slice / slice_rows, seed=0)
        .select(exploded_keys, array(*order).alias("position"))
        .withColumn("is_cut", is_hot & is_boundary)
        .filter("is_cut")
        .collect()
    )
    return [
        Slicing(
            sorted(
                {(row.key, *row.position) for row in bounds if row.slicing == key_index}
            )
        )
        for key_index in range(len(keys))
    ]


def count_at_or_before(
    bounds: Sequence[tuple[int, ...]], position: Sequence[Column]
) -> Column:
    """Count the sorted ``bounds`` at or before a row's ``position`` using binary search."""
    bound_arrays = [constant_array(values) for values in zip(*bounds)]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        is_at_or_before = lit(True)
        for bound_array, row_value in reversed(list(zip(bound_arrays, position))):
            bound = get(bound_array, next_index)
            is_at_or_before = (bound < row_value) | (
                (bound == row_value) & is_at_or_before
            )
        return when(is_at_or_before, next_index).otherwise(index)

    strides = constant_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    )
    return F.aggregate(strides.cast("array<int>"), lit(-1), advance) + 1


def with_preceding_max(
    rows: DataFrame,
    output_col: str,
    value: Column,
    key: str | None,
    order: Sequence[Column],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add ``output_col`` with the maximum ``value`` over the key's preceding rows, or null if none.

    ``key`` and ``order`` must be integer columns. Without a key, the whole table is one group.
    """
    slicing = slicing or plan_slices(rows, [key], order)[0]
    return _with_preceding_aggregate(
        rows, output_col, value, key, order, slicing, F.max, greatest
    )


def with_preceding_count(
    rows: DataFrame,
    output_col: str,
    condition: Column,
    key: str | None,
    order: Sequence[Column],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add ``output_col`` with the number of the key's preceding rows that satisfy ``condition``.

    Pass a ``slicing`` planned for any superset of these rows to avoid computing a new one.
    """

    def add(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    slicing = slicing or plan_slices(rows, [key], order)[0]
    counts = _with_preceding_aggregate(
        rows, output_col, condition.cast("long"), key, order, slicing, F.sum, add
    )
    return counts.withColumn(output_col, zeroifnull(output_col))


def with_sequential_ids(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column],
    after: int,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive ids from ``after + 1`` in ``order``, which must be unique."""
    counts = with_preceding_count(rows, output_col, lit(True), None, order, slicing)
    return counts.withColumn(output_col, col(output_col) + (after + 1))


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return rows.agg(F.max(column)).first()[0] or 0


def _with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    value: Column,
    key: str | None,
    order: Sequence[Column],
    slicing: Slicing,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a window aggregate within each slice and merge in the preceding slices' totals."""
    key_col = _partition_key(key)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    if not slicing.cuts:
        window = preceding.partitionBy(key_col).orderBy(*order)
        return rows.withColumn(output_col, aggregate(value).over(window))

    slice_key = ["_key", "_slice"]
    sliced = rows.withColumns(
        {"_key": key_col, "_slice": slicing.number(key_col, order)}
    )
    prefix_agg = aggregate(aggregate(value)).over(
        preceding.partitionBy("_key").orderBy("_slice")
    )
    # One row per slice, so MAX_SLICES bounds the broadcast size.
    prefix_totals = (
        sliced.filter(slicing.is_hot(key_col))
        .groupBy(*slice_key)
        .agg(prefix_agg.alias("_before"))
    )
    slice_agg = aggregate(value).over(preceding.partitionBy(*slice_key).orderBy(*order))
    return (
        sliced.repartition(*slice_key)
        .withColumn(output_col, slice_agg)
        .join(broadcast(prefix_totals), slice_key, "left")
        .withColumn(output_col, merge(col(output_col), col("_before")))
        .drop(*slice_key, "_before")
    )


def _partition_key(key: Column | str | None) -> Column:
    return col(key) if isinstance(key, str) else lit(0 if key is None else key)
