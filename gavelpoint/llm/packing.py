"""Bin-pack document pieces into fixed-length training sequences, keeping the sequence count low.

Spark computes a histogram of piece lengths, and a plan of length patterns is fitted to it. The
n-th piece of each length is then assigned to the plan's n-th slot of that length. A single plan
covers the whole corpus, so no capacity is wasted at partition boundaries.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gavelpoint.llm.arrays import lengths_to_bounds
from gavelpoint.llm.frames import (
    EARLIER_ROWS,
    broadcast_value,
    temp_column_names,
    with_struct_fields,
)
from gavelpoint.llm.length_patterns import Pattern, plan_patterns
from gavelpoint.session import checkpoint, get_parallelism


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's 0-based ``sequence_id`` and its ``offset`` in that sequence, with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Extra columns pass through one checkpoint and one shuffle. Every
    row gets its own slot, including duplicates and null ids. Empty input produces no sequences.
    """
    pieces = checkpoint(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    get_slot_index = broadcast_value(
        pieces.sparkSession, _SlotIndex(plan_patterns(histogram))
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots = get_slot_index().find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    (rank_col,) = temp_column_names(pieces, "rank")
    ranked = _with_rank_in_length(pieces, rank_col)
    return with_struct_fields(
        ranked, assign_slot.asNondeterministic()("length", rank_col)
    ).drop(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and concatenated ``ids``.

    Each group is a single sequence, so its size is bounded by the sequence capacity.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _with_rank_in_length(pieces: DataFrame, rank_col: str) -> DataFrame:
    """Add a 0-based row number per length. Salting spreads skewed lengths across all tasks."""
    salt_col, offset_col = temp_column_names(pieces, "salt", "before")
    piece_hash = xxhash64("doc_id", "piece")
    salted = pieces.withColumn(
        salt_col, pmod(piece_hash, lit(get_parallelism(pieces.sparkSession)))
    )
    preceding_salts = (
        Window.partitionBy("length").orderBy(salt_col).rowsBetween(*EARLIER_ROWS)
    )
    preceding_count = F.sum(F.count("*")).over(preceding_salts)
    offsets = salted.groupBy("length", salt_col).agg(preceding_count.alias(offset_col))
    rank_in_salt = row_number().over(
        Window.partitionBy("length", salt_col).orderBy(piece_hash)
    )
    return (
        salted.join(offsets.hint("merge"), ["length", salt_col])
        .withColumn(rank_col, zeroifnull(offset_col) + rank_in_salt - 1)
        .drop(salt_col, offset_col)
    )


class _SlotIndex:
    """Index of a packing plan's slots, sorted by length, with one group per (pattern, length)."""

    def __init__(self, plan: Counter[Pattern]):
        groups, first_sequence = [], 0
        for pattern, num_sequences in sorted(plan.items()):
            offset = 0
            for length, count in Counter(pattern).items():
                groups.append(
                    (length, first_sequence, offset, count, count * num_sequences)
                )
                offset += length * count
            first_sequence += num_sequences
        columns = np.array(sorted(groups), np.int64).reshape(-1, 5).T
        self._lengths, self._first_sequences, self._offsets, self._each, group_sizes = (
            columns
        )
        self._bounds = lengths_to_bounds(group_sizes)

    def find(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of the slot for each (length, rank) pair."""
        slots = self._bounds[np.searchsorted(self._lengths, lengths)] + ranks
        group = np.searchsorted(self._bounds, slots, "right") - 1
        seq_idx, slot_idx = np.divmod(slots - self._bounds[group], self._each[group])
        return (
            self._first_sequences[group] + seq_idx,
            self._offsets[group] + slot_idx * lengths,
        )
