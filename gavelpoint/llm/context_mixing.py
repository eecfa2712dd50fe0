"""A language model that predicts text bit by bit through online logistic context mixing.

The design follows Mahoney, "Adaptive weighing of context models for lossless data compression"
(2005), and the logistic mixers of its successors:

* Each predictor takes a context, such as the last three bytes, and looks up how often the next
  bit was 0 or 1. The counts are additive, so Spark aggregates them over all training texts.
* A mixer computes a weighted sum of the predictors' logits, with the weight set selected by the
  position in the word (the gate). An adaptive probability map (APM) then calibrates the result.
* The mixer and APM are trained online, using only bits that have already been predicted. They are
  reset for each text, so scores do not depend on partitioning.

A *cell* is a predictor's context and the next byte, packed into one integer. Cells are counted
exactly. Their number is unbounded, so they are stored in a table whose shard count grows with the
corpus. The most frequent cells are broadcast; the rest are looked up once per block of texts.
An *event* is a byte with its longest context, which determines its cell for every predictor.

Texts are lowercased, whitespace is collapsed to single spaces, and an end marker is appended.
Bytes are Huffman-coded, which takes under half as many predictions as raw bits.
Indices are always in range; inner loops pass ``mode="wrap"`` to ``take`` only because it is faster.
"""

import heapq
import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from gavelpoint.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    find_run_bounds,
    bounds_to_run_ids,
    batch_slices,
    concat_ranges,
    mix64,
)
from gavelpoint.llm.frames import broadcast_value, temp_column_names, with_struct_fields
from gavelpoint.llm.texts import CHUNK_BYTES, chunks, text_bytes
from gavelpoint.session import checkpoint, get_parallelism

END, SPACE = b"\n", b" "
AS_SPELLED = bytes.maketrans(b"\t\n\v\f\r", SPACE * 5).lower()
# Context length in bytes of each fixed-order predictor. An additional word predictor uses the
# context back to the preceding space.
ORDERS = (2, 3, 5)
MAX_ORDER = 7
ORDER_MASKS = np.uint64(
    [2**64 - 256 ** (MAX_ORDER - order) for order in range(MAX_ORDER + 1)]
)
# For each position in the word, a mask of the event bytes that any predictor uses.
EVENT_MASKS = ORDER_MASKS[np.arange(1, MAX_ORDER + 1).clip(max(ORDERS))] & ~np.uint64(7)
# Initial mixer weights: one row per predictor, one column per position in the word (0, 1, 2+).
# Early positions favour contexts that extend into the previous word.
FIRST_WEIGHTS = np.float32(
    [
        [0.00, 0.00, 0.10],
        [0.40, 0.30, 0.20],
        [0.60, 0.70, 0.45],
        [0.05, 0.05, 0.30],
    ]
)
GATES = FIRST_WEIGHTS.shape[1]
# Each weight set's learning rate decays as LEARNING_RATE / (WARM_UP_BITS + bits seen).
LEARNING_RATE, WARM_UP_BITS = 3.0, 1000
# The APM has one bin per logit unit. MAP_PRIOR is the initial evidence in each bin.
MAX_LOGIT, MAP_PRIOR = 12, 30
MAP_LEVELS = 2 * MAX_LOGIT + 1
# Logits are quantized to int8 in steps of 1/16.
LOGIT_SCALE = 16
PSEUDO_COUNT = 0.15
# Texts are split into segments of this size. Contexts and learned state reset for each segment.
SEGMENT_BYTES = 1 << 16
# Segment offsets at which the mixer and APM are trained on the bytes since the previous update.
UPDATES = (0, 128, 256, 512, 1024, 2048, *range(4096, SEGMENT_BYTES + 1, 4096))
# Counting benefits from large batches with many duplicates, scoring from arrays that fit in cache.
COUNTING_BYTES, SCORING_BYTES = 1 << 21, 1 << 14
# Duplicate cells are merged within each block of texts before the shuffle. Task memory scales with
# the number of events held, so a high-cardinality block is flushed early, at about BLOCK_EVENTS.
BLOCK_BYTES, BLOCK_EVENTS = 1 << 24, 1 << 21
# Bytes of training text per shard of the count table.
SHARD_BYTES = 1 << 20
# Shards are replicated so that each replica serves lookups for at most about this much text.
ANSWERED_BYTES = 1 << 21
# Expanding cells to bits multiplies their memory use, so only about this many are encoded at once.
SPELLED_CELLS = 1 << 17
TIERS_PER_DOUBLING = 4
# Capacity (in hash slots and encoded bits) and maximum load factor of a task's logit cache.
CACHE_SLOTS = 1 << 21
CACHE_BITS = 6 << 20
CACHE_LOAD = 0.7
SCORES = "struct<log10_probability: double, bits_per_byte: double>"
BLOCKS = "size long, rows binary, asked array<struct<shard: long, cells: binary>>"


@dataclass(frozen=True)
class ByteCodes:
    """Prefix codes for bytes, conditioned on the previous byte.

    A *pair* is ``256 * byte + previous byte``. Its code is a path of (tree node, bit) steps.
    """

    starts: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray

    @classmethod
    def huffman(cls, pair_counts: dict[int, int]) -> Self:
        """Build Huffman codes, with add-one smoothing so that unseen pairs also get a code."""
        trees = [
            _huffman_paths(
                [pair_counts.get(256 * byte + previous, 0) + 1 for byte in range(256)]
            )
            for previous in range(256)
        ]
        paths = list(chain.from_iterable(zip(*trees)))
        lengths = np.array(list(map(len, paths)))
        return cls(
            lengths_to_bounds(lengths)[:-1],
            lengths,
            np.fromiter(chain(*paths), np.uint16),
        )

    def spell(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode ``pairs``. Return code bounds, and each bit's pair index and ``2 * node + bit``."""
        bounds = lengths_to_bounds(self.lengths.take(pairs))
        pair_ids = bounds_to_run_ids(bounds)
        indices = (self.starts.take(pairs) - bounds[:-1]).take(pair_ids, mode="wrap")
        indices += np.arange(len(pair_ids))
        return bounds, pair_ids, self.steps.take(indices, mode="wrap")


@dataclass(frozen=True)
class ContextModel:
    """A fitted model. ``table`` has compressed ``cells`` and ``counts`` per non-empty ``shard``."""

    codes: ByteCodes
    shards: int
    table: DataFrame


def fit_context_model(docs: DataFrame) -> ContextModel:
    """Count exactly how often each byte follows each context in all texts of ``docs``.

    Duplicate rows are each counted, and a null or empty text counts as just an end marker. Unseen
    contexts give every bit a probability of 0.5, as does a model fitted on no documents.
    """
    texts = docs.select(text_bytes("text"))
    pairs = texts.mapInArrow(_pair_counts, "pair long, count long")
    pair_counts = dict(pairs.groupBy("pair").sum("count").collect())
    num_shards = max(1, math.ceil(sum(pair_counts.values()) / SHARD_BYTES))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for events, counts in _count_events(batch[0]):
                yield _partition_by_shard(num_shards, **_count_cells(events, counts))

    def merge_shard_counts(parts: pa.Table) -> pa.Table:
        cells, counts = _merge_counts(
            [(_decompress_cells(parts), _decompress_counts(parts))]
        )
        compressed = {"cells": [_compress(cells)], "counts": [_compress(counts)]}
        return pa.table({"shard": parts["shard"][:1]} | compressed)

    schema = "shard long, cells binary, counts binary"
    table = (
        texts.mapInArrow(count_partition, schema)
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, schema)
    )
    return ContextModel(ByteCodes.huffman(pair_counts), num_shards, checkpoint(table))


def with_text_probability(
    docs: DataFrame, model: ContextModel, max_broadcast_cells: int = 2_500_000
) -> DataFrame:
    """Add ``log10_probability`` and ``bits_per_byte`` for each text, including its end marker.

    Both are always finite; a null or empty text is scored as just an end marker. Scores depend only
    on the text, so duplicate rows score the same and other columns may be null. Rows are shuffled
    once, in compressed blocks, to join them with the logits of their rare cells.
    ``max_broadcast_cells`` limits the broadcast size and does not affect the results.
    """
    codes, num_shards, (scores_col,) = (
        model.codes,
        model.shards,
        temp_column_names(docs, "scores"),
    )
    get_frequent_cells = broadcast_value(
        docs.sparkSession, _frequent_cells(model, max_broadcast_cells)
    )
    text_index = [name.lower() for name in docs.columns].index("text")
    renamed_docs = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))

    def get_texts(rows: pa.RecordBatch) -> pa.Array:
        return rows[text_index].cast(pa.large_binary()).fill_null(b"")

    def build_requests(events: np.ndarray) -> pa.ListArray:
        frequent_index, _ = get_frequent_cells()
        distinct_cells = map(_deduplicate_sorted, _iter_predictor_cells(events))
        rare_cells = np.concatenate(
            [cells[frequent_index.find(cells) < 0] for cells in distinct_cells]
        )
        shard_requests = _partition_by_shard(num_shards, cells=rare_cells)
        return pa.ListArray.from_arrays(
            [0, len(shard_requests)], shard_requests.to_struct_array()
        )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, events in _iter_event_blocks(get_texts(batch)):
                size = get_texts(batch[rows]).nbytes
                block_requests = build_requests(events)
                yield pa.record_batch(
                    dict(
                        size=[size],
                        rows=[_serialize_batch(batch[rows])],
                        asked=block_requests,
                    )
                )
                pa.default_memory_pool().release_unused()

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _deserialize_batch(block["rows"][0])
        cache = _LogitCache(
            codes,
            _decompress_cells(responses),
            _decompress(responses["logits"], np.int8),
            get_frequent_cells(),
        )
        texts = get_texts(rows)
        chunk_scores = [
            _score_texts(texts[chunk].to_pylist(), cache) for chunk in chunks(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.table(rows.append_column(scores_col, pa.concat_arrays(chunk_scores)))

    blocks = renamed_docs.mapInArrow(build_blocks, BLOCKS)
    blocks = checkpoint(blocks.withColumn("block", monotonically_increasing_id()))
    requests = blocks.select(inline("asked"), "block")
    responses = _look_up(
        requests, model, blocks.agg(zeroifnull(F.sum("size"))).first()[0]
    )
    num_partitions = get_parallelism(docs.sparkSession)
    cogroup_inputs = blocks.select("block", "rows"), responses
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in cogroup_inputs
    )
    schema = renamed_docs.withColumn(scores_col, lit(None).cast(SCORES)).schema
    scored = (
        left.cogroup(right)
        .applyInArrow(score_block, schema)
        .toDF(*docs.columns, scores_col)
    )
    return with_struct_fields(scored, col(scores_col)).drop(scores_col)


def _frequent_cells(model: ContextModel, most: int) -> tuple["_CellIndex", np.ndarray]:
    """Return an index of the most frequent cells, up to a limit of ``most``, and their logits.

    Cells are bucketed into tiers by log count, and only whole tiers are selected, highest first.
    """
    codes = model.codes

    def iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch[row : row + 1] for batch in batches for row in range(len(batch)))

    def assign_tiers(counts: np.ndarray) -> np.ndarray:
        return (TIERS_PER_DOUBLING * np.log2(counts)).astype(np.int64)

    def count_by_tier(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            sizes = np.bincount(assign_tiers(_decompress_counts(shard)))
            yield pa.record_batch({"tier": np.arange(len(sizes)), "size": sizes})

    sizes = (
        model.table.mapInArrow(count_by_tier, "tier long, size long")
        .groupBy("tier")
        .sum("size")
    )
    tiers = sorted(sizes.collect(), reverse=True)
    totals = accumulate(size for _, size in tiers)
    cutoff_tier = next(
        (row.tier for row, total in zip(tiers, totals) if total > most), -1
    )

    def select_top_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            cells = _decompress_cells(shard)
            counts = _decompress_counts(shard)
            top_cells = cells[assign_tiers(counts) > cutoff_tier]
            logits = _logits(top_cells, cells, counts, codes)
            yield pa.record_batch(
                {"cells": [_compress(top_cells)], "logits": [_compress(logits)]}
            )

    selected = model.table.mapInArrow(
        select_top_cells, "cells binary, logits binary"
    ).toArrow()
    return _CellIndex(codes, _decompress_cells(selected)), _decompress(
        selected["logits"], np.int8
    )


def _look_up(requests: DataFrame, model: ContextModel, scored_bytes: int) -> DataFrame:
    """Return each request's ``block`` and ``cells`` with the cells' per-bit ``logits``."""
    codes = model.codes
    num_replicas = max(1, math.ceil(scored_bytes / model.shards / ANSWERED_BYTES))

    def look_up_in_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
        cells = _decompress_cells(asked)
        logits = _logits(
            cells, _decompress_cells(shard), _decompress_counts(shard), codes
        )
        cell_bounds = lengths_to_bounds(
            [_compressed_value_count(row) for row in asked["cells"].to_pylist()]
        )
        bit_bounds = lengths_to_bounds(codes.lengths.take(_extract_byte_pairs(cells)))[
            cell_bounds
        ]
        return asked.select(["block", "cells"]).append_column(
            "logits", _compress_runs(logits, bit_bounds)
        )

    replicated = model.table.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return (
        requests.withColumn(
            "copy", pmod(xxhash64("block"), lit(num_replicas)).cast("int")
        )
        .groupBy("shard", "copy")
        .cogroup(replicated.groupBy("shard", "copy"))
        .applyInArrow(look_up_in_shard, "block long, cells binary, logits binary")
    )


def _huffman_paths(counts: list[int]) -> list[list[int]]:
    """Return each byte's path from the root. Frequent nodes get low IDs for cache locality."""
    heap = [(count, [byte]) for byte, count in enumerate(counts)]
    paths: list[list[int]] = [[] for _ in counts]
    heapq.heapify(heap)
    for node in reversed(range(len(counts) - 1)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for bit, subtree in enumerate((left, right)):
            for byte in subtree:
                paths[byte].append(2 * node + bit)
        heapq.heappush(heap, (left_count + right_count, left + right))
    return [path[::-1] for path in paths]


def _normalize_texts(*texts: bytes) -> bytes:
    """Lowercase, trim and collapse whitespace, returning one END-terminated line per text."""
    lines = b"".join(text.translate(AS_SPELLED).strip() + END for text in texts)
    byte_values = np.frombuffer(lines, np.uint8)
    keep_mask = byte_values != ord(SPACE)
    keep_mask[1:] |= byte_values[:-1] != ord(SPACE)
    return byte_values[keep_mask].tobytes()


def _iter_segment_batches(
    texts: list[bytes], size: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (text indices, events, lengths) for batches of about ``size`` bytes of segments."""
    text_ids, segments = [], []
    for text_id, normalized in enumerate(io.BytesIO(_normalize_texts(*texts))):
        for start in range(0, len(normalized), SEGMENT_BYTES):
            text_ids.append(text_id)
            segments.append(normalized[start : start + SEGMENT_BYTES])
    lengths = np.array(list(map(len, segments)))
    for rows in batch_slices(lengths, size):
        yield text_ids[rows], _encode_events(segments[rows]), lengths[rows]


def _encode_events(segments: list[bytes]) -> np.ndarray:
    """Pack each byte and its context into a 64-bit event.

    From most to least significant, an event holds the byte and the seven before it, zeroed where
    no predictor uses them. The lowest three bits are replaced by the byte's position in its word.
    """
    windows = [
        np.ndarray(len(s), "<u8", END * MAX_ORDER + s, strides=(1,)) for s in segments
    ]
    events = np.concatenate(windows)
    previous = events.view(np.uint8)[6::8].copy()
    in_word = (previous != ord(SPACE)) & (previous != ord(END))
    word_positions = in_word.astype(np.uint8)
    for _ in range(MAX_ORDER - 2):
        word_positions[1:] = (word_positions[:-1] + 1) * in_word[1:]
    events &= EVENT_MASKS.take(word_positions, mode="wrap")
    events |= word_positions
    return events


def _iter_predictor_cells(events: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each predictor's cells by masking out the event bytes outside its context.

    The lowest three bits identify the predictor: 1 to 3 for the fixed orders, and 4 for the word
    predictor (6 from position 6 in the word).
    """
    for predictor, order in enumerate(ORDERS, 1):
        yield events & ORDER_MASKS[order] | predictor
    yield events & ORDER_MASKS[1:].take((events & 7).view(np.int64), mode="wrap") | 4


def _extract_byte_pairs(events: np.ndarray) -> np.ndarray:
    return (events >> 48).view(np.int64)


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for rows in chunks(batch[0]):
            texts = (text.translate(AS_SPELLED) for text in batch[0][rows].to_pylist())
            joined = END + END.join(texts) + END
            pairs = np.ndarray(len(joined) - 1, "<u2", joined, strides=(1,))
            counts += np.bincount(pairs, minlength=len(counts))
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})


def _hashes(values: np.ndarray) -> np.ndarray:
    """Compute a fast bijective hash with well-mixed high bits."""
    hashes = values >> 29
    hashes ^= values
    hashes *= GOLDEN_GAMMA
    return hashes


def _hash_slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map each hash to a slot in a table whose ``size`` is a power of two."""
    return (hashes >> 65 - size.bit_length()).view(np.int64)


def _deduplicate_sorted(ordered: np.ndarray) -> np.ndarray:
    return ordered[find_run_bounds(ordered)[:-1]]


def _iter_event_blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's row slice and sorted events, with best-effort deduplication."""
    start = 0
    buffered = []
    seen = np.zeros(CACHE_SLOTS, np.uint64)
    for rows in chunks(texts, min(CHUNK_BYTES, BLOCK_BYTES)):
        for _, events, _ in _iter_segment_batches(texts[rows].to_pylist(), CHUNK_BYTES):
            cached = seen.take(_hash_slots(_hashes(events), len(seen)), mode="wrap")
            new_events = _deduplicate_sorted(np.sort(events.compress(cached != events)))
            seen[_hash_slots(_hashes(new_events), len(seen))] = new_events
            buffered.append(new_events)
        block = slice(start, rows.stop)
        is_full = (
            texts[block].nbytes >= BLOCK_BYTES
            or sum(map(len, buffered)) >= BLOCK_EVENTS
        )
        if is_full or rows.stop == len(texts):
            events = np.sort(np.concatenate(buffered))
            start = rows.stop
            buffered = []
            seen.fill(0)
            yield block, events


def _count_events(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct events and their counts for each block of ``texts``."""

    def iter_partial_counts(block: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in chunks(block, COUNTING_BYTES):
            for _, events, _ in _iter_segment_batches(
                block[rows].to_pylist(), COUNTING_BYTES
            ):
                events.sort()
                runs = find_run_bounds(events)
                yield events[runs[:-1]], np.diff(runs)

    for rows in chunks(texts, BLOCK_BYTES):
        parts = iter_partial_counts(texts[rows])
        merged = next(parts)
        for part in parts:
            if len(merged[0]) + len(part[0]) > BLOCK_EVENTS:
                yield merged
                merged = part
            else:
                merged = _merge_counts([merged, part])
        yield merged


def _count_cells(events: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Aggregate event counts by cell. ``events`` must be sorted so equal cells are adjacent."""
    bounds, parts = lengths_to_bounds(counts), []
    for cells in _iter_predictor_cells(events):
        runs = find_run_bounds(cells)
        parts.append((cells[runs[:-1]], np.diff(bounds[runs])))
    return dict(zip(("cells", "counts"), map(np.concatenate, zip(*parts))))


def _merge_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts into sorted distinct keys (cells or events) and their totals."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = keys.argsort(kind="stable")
    keys = keys.take(order, mode="wrap")
    starts = find_run_bounds(keys)[:-1]
    return keys[starts], np.add.reduceat(counts.take(order, mode="wrap"), starts)


def _partition_by_shard(num_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Hash-partition ``columns`` by each cell's context, returning one row per non-empty shard."""
    shard_ids = (mix64(columns["cells"] << 8) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = shard_ids.argsort(kind="stable")
    bounds = find_run_bounds(shard_ids[order])
    compressed = {
        name: _compress_runs(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[bounds[:-1]]].astype(np.int64)} | compressed
    )


def _compress(values: np.ndarray) -> bytes:
    """Split ``values`` into byte planes, compress with zstd and prefix the value count."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _compressed_value_count(compressed: bytes) -> int:
    return int.from_bytes(compressed[:4])


def _compress_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [_compress(values[start:stop]) for start, stop in pairwise(bounds)], pa.binary()
    )


def _decompress(rows: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Decompress all rows and concatenate them into one array of dtype ``kind``."""
    itemsize = np.dtype(kind).itemsize
    planes = [np.empty((itemsize, 0), np.uint8)]
    for compressed in rows.to_pylist():
        raw = pa.decompress(
            compressed[4:],
            itemsize * _compressed_value_count(compressed),
            "zstd",
            asbytes=True,
        )
        planes.append(np.frombuffer(raw, np.uint8).reshape(itemsize, -1))
    return np.hstack(planes).T.ravel().view(kind)


def _decompress_cells(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _decompress(rows["cells"], np.uint64)


def _decompress_counts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _decompress(rows["counts"], np.int64)


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()


def _logits(
    asked: np.ndarray, cells: np.ndarray, counts: np.ndarray, codes: ByteCodes
) -> np.ndarray:
    """Compute the logit of a 1 at each bit of the ``asked`` cells from the observed counts."""
    num_buckets = 1 + (len(asked) + len(cells)) // SPELLED_CELLS
    query_buckets, cell_buckets = (
        ((_hashes(keys << 8) >> 32) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        for keys in (asked, cells)
    )
    bounds = lengths_to_bounds(codes.lengths.take(_extract_byte_pairs(asked)))
    logits = np.empty(bounds[-1], np.int8)
    for bucket in range(num_buckets):
        query_ids = np.flatnonzero(query_buckets == bucket)
        cell_ids = np.flatnonzero(cell_buckets == bucket)
        bit_indices = concat_ranges(
            bounds[query_ids], bounds[query_ids + 1] - bounds[query_ids]
        )
        logits[bit_indices] = _context_logits(
            asked[query_ids], cells[cell_ids], counts[cell_ids], codes
        )
    return logits


def _context_logits(
    asked: np.ndarray, cells: np.ndarray, counts: np.ndarray, codes: ByteCodes
) -> np.ndarray:
    """Compute ``_logits`` for a subset of contexts. ``cells`` must include all of their cells."""
    _, cell_ids, steps = codes.spell(_extract_byte_pairs(cells))
    nodes, node_ids = np.unique(
        (cells << 8)[cell_ids] | steps >> 1, return_inverse=True
    )
    # Append a sentinel for unseen nodes. It has no counts, so its logit is 0.
    nodes = np.append(nodes, ~np.uint64(0))
    bit_counts = (
        np.bincount(2 * node_ids + (steps & 1), counts[cell_ids], 2 * len(nodes))
        + PSEUDO_COUNT
    )
    logits = (
        np.rint(LOGIT_SCALE * np.log(bit_counts[1::2] / bit_counts[::2]))
        .clip(-127, 127)
        .astype(np.int8)
    )

    query_cells, inverse = np.unique(asked, return_inverse=True)
    bounds, cell_ids, steps = codes.spell(_extract_byte_pairs(query_cells))
    query_nodes = (query_cells << 8)[cell_ids] | steps >> 1
    matches = np.searchsorted(nodes, query_nodes)
    matches[nodes[matches] != query_nodes] = -1
    return logits[matches].take(
        concat_ranges(bounds[inverse], np.diff(bounds)[inverse]), mode="wrap"
    )


class _CellIndex:
    """A hash index from distinct ``cells`` to their offsets in the concatenated per-bit logits.

    Stores the sorted hashes and, for each slot, the position of its first hash.
    """

    def __init__(self, codes: ByteCodes, cells: np.ndarray):
        starts = lengths_to_bounds(codes.lengths.take(_extract_byte_pairs(cells)))
        starts = starts.astype(np.min_scalar_type(-1 - starts[-1]))
        # The maximum hash is a sentinel that terminates every probe and means "not found".
        self._hashes, starts[-1] = np.append(_hashes(cells), ~np.uint64(0)), -1
        self._starts = starts[self._hashes.argsort()]
        self._hashes.sort()
        num_slots = 2 << (len(cells) // 4).bit_length()
        slot_sizes = np.bincount(_hash_slots(self._hashes, num_slots)).astype(
            starts.dtype
        )
        self._firsts = slot_sizes.cumsum(dtype=slot_sizes.dtype) - slot_sizes

    def find(self, cells: np.ndarray) -> np.ndarray:
        """Return the offset of each cell's first bit, or -1 if the cell is not indexed."""
        hashes = _hashes(cells)
        positions = self._firsts.take(
            _hash_slots(hashes, len(self._firsts)), mode="wrap"
        ).astype(np.int64)
        stored = self._hashes.take(positions, mode="wrap")
        pending = np.flatnonzero(stored < hashes)
        while len(pending):
            positions[pending] += 1
            stored[pending] = probed = self._hashes.take(
                positions[pending], mode="wrap"
            )
            pending = pending[probed < hashes[pending]]
        return np.where(
            stored == hashes,
            self._starts.take(positions, mode="wrap").astype(np.int64),
            -1,
        )


class _LogitCache:
    """A per-event cache of logits, gathered from the rare ``cells`` and the ``frequent`` cells.

    An event's *entry* packs, from the lowest byte up, its gate, code length and first row index.
    Entries are keyed by event in a bounded open-addressing hash table that is cleared when full.
    Events and entries are never 0, so 0 marks an empty slot.
    """

    def __init__(
        self,
        codes: ByteCodes,
        cells: np.ndarray,
        logits: np.ndarray,
        frequent: tuple[_CellIndex, np.ndarray] | None = None,
    ):
        self._codes = codes
        self._rare = _CellIndex(codes, cells)
        self._frequent, frequent_logits = frequent or (
            _CellIndex(codes, cells[:0]),
            logits[:0],
        )
        self._logits = np.concatenate([frequent_logits, logits])
        self._rare_start = len(frequent_logits)
        self._start_afresh(cells[:0])

    def entries(self, events: np.ndarray) -> np.ndarray:
        """Return each event's entry, loading cache misses. Entries are valid until the next call."""
        entries = self._find(events)
        misses = np.flatnonzero(entries == 0)
        new_events = _deduplicate_sorted(np.sort(events[misses]))
        exceeds_max_load = self._events_held + len(new_events) > CACHE_LOAD * len(
            self._table
        )
        if exceeds_max_load or self._bits_held + self._bits_of(new_events) > len(
            self._rows
        ):
            self._start_afresh(events)
            return self.entries(events)
        self._enter(new_events, self._gather(new_events))
        entries[misses] = self._find(events[misses])
        return entries

    def spell(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand ``entries`` into code bounds, bit values and one row of logits per predictor."""
        lengths = entries >> 8 & 255
        bounds = lengths_to_bounds(lengths)
        indices = ((entries >> 16) - bounds[:-1]).repeat(lengths)
        indices += np.arange(len(indices))
        rows = self._rows.take(indices, 0, mode="wrap")
        columns = rows.T[: 1 + len(FIRST_WEIGHTS)].astype(np.float32, order="C")
        return bounds, columns[0], columns[1:]

    def _bits_of(self, events: np.ndarray) -> int:
        return self._codes.lengths.take(_extract_byte_pairs(events)).sum()

    def _start_afresh(self, events: np.ndarray) -> None:
        """Clear the cache and allocate at least enough capacity for ``events``."""
        self._table = np.zeros(
            (max(CACHE_SLOTS, 2 << len(events).bit_length()), 2), np.uint64
        )
        # Each row holds a bit and its logits, padded to 8 bytes so it is copied as a single word.
        self._rows = np.empty((max(CACHE_BITS, self._bits_of(events)), 8), np.int8)
        self._events_held = self._bits_held = 0

    def _gather(self, events: np.ndarray) -> np.ndarray:
        """Populate one row per encoded bit of ``events`` and return their entries."""
        bounds, event_ids, steps = self._codes.spell(_extract_byte_pairs(events))
        start, self._bits_held = self._bits_held, self._bits_held + len(steps)
        rows = self._rows[start : self._bits_held]
        bit_indices = np.arange(len(steps))
        rows[:, 0] = steps & 1
        for column, cells in enumerate(_iter_predictor_cells(events), 1):
            runs = find_run_bounds(cells)
            offsets = (
                self._starts_of(cells[runs[:-1]]).repeat(np.diff(runs)) - bounds[:-1]
            )
            logit_indices = offsets.take(event_ids, mode="wrap")
            logit_indices += bit_indices
            rows[:, column] = self._logits.take(logit_indices, mode="wrap")
        gates = np.minimum(events & 7, GATES - 1).view(np.int64)
        return (start + bounds[:-1]) << 16 | np.diff(bounds) << 8 | gates

    def _starts_of(self, cells: np.ndarray) -> np.ndarray:
        starts = self._frequent.find(cells)
        misses = np.flatnonzero(starts < 0)
        rare_starts = self._rare.find(cells[misses])
        if (rare_starts < 0).any():
            raise KeyError("a cell has no log odds")
        starts[misses] = self._rare_start + rare_starts
        return starts

    def _find(self, events: np.ndarray) -> np.ndarray:
        slots = _hash_slots(_hashes(events), len(self._table))
        step = 0
        keys, entries = self._table.take(slots, 0, mode="wrap").T
        pending = np.flatnonzero(keys != events)
        entries = entries.astype(np.int64)
        while len(pending := pending[entries[pending] != 0]):
            step += 1
            slots[pending] = probe_slots = slots[pending] + step
            keys, entries[pending] = self._table.take(probe_slots, 0, mode="wrap").T
            pending = pending[keys != events[pending]]
        return entries

    def _enter(self, events: np.ndarray, entries: np.ndarray) -> None:
        self._events_held += len(events)
        keys, values = self._table.T
        slots = _hash_slots(_hashes(events), len(keys))
        step = 0
        while len(events):
            is_free = keys[slots] == 0
            keys[slots[is_free]] = events[is_free]
            is_inserted = keys[slots] == events
            step = step + 1
            values[slots[is_inserted]] = entries[is_inserted]
            pending = np.flatnonzero(~is_inserted)
            events = events[pending]
            entries = entries[pending]
            slots = (slots[pending] + step) % len(keys)


@dataclass(frozen=True)
class _OnlineMixer:
    """Per-segment mixer and APM state, with segments on the first axis.

    The mixer has one set of ``weights`` per gate, trained by gradient descent. For each bin of the
    mixed logit, the APM estimates the shift that would have minimized the loss so far.
    """

    weights: np.ndarray
    bits_seen: np.ndarray
    shifts: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fresh(cls, num_segments: int) -> Self:
        """Create the initial state for ``num_segments`` segments."""
        weights = np.tile(FIRST_WEIGHTS.T, (num_segments, 1, 1))
        map_shape = (num_segments, MAP_LEVELS)
        bits_seen = np.full(weights.shape[:2], WARM_UP_BITS, np.float32)
        shifts = np.zeros(map_shape, np.float32)
        evidence = np.full(map_shape, MAP_PRIOR, np.float32)
        return cls(np.ascontiguousarray(weights), bits_seen, shifts, evidence)

    def __getitem__(self, segments: slice) -> Self:
        """Return a view of ``segments``, with weight sets and APM bins flattened across them."""
        weights, *others = (state[segments] for state in vars(self).values())
        return type(self)(
            weights.reshape(-1, len(FIRST_WEIGHTS)), *map(np.ravel, others)
        )

    def read(
        self,
        inputs: np.ndarray,
        bits: np.ndarray,
        set_ids: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Predict one run of bits per weight set, update the state and return each run's loss."""
        starts = bounds[:-1]
        sizes = bounds[1:] - bounds[:-1]
        weights = self.weights[set_ids].T / LOGIT_SCALE
        mixed = np.einsum("pb,pb->b", weights.repeat(sizes, axis=1), inputs)
        mixed.clip(-MAX_LOGIT, MAX_LOGIT, out=mixed)
        bins = (set_ids // GATES * MAP_LEVELS).repeat(sizes)
        bins += (mixed + (MAX_LOGIT + 0.5)).astype(np.int32)
        calibrated = mixed + self.shifts.take(bins, mode="wrap")
        inv_prob_zero = 1 + np.exp(calibrated)
        losses = np.add.reduceat(np.log(inv_prob_zero) - bits * calibrated, starts)

        inputs *= bits - 1 / (1 + np.exp(-mixed))
        self.bits_seen[set_ids] += sizes
        rates = LEARNING_RATE / LOGIT_SCALE / self.bits_seen[set_ids]
        self.weights[set_ids] += (rates * np.add.reduceat(inputs, starts, axis=1)).T

        # Take a damped Newton step, approximating the curvature with the squared errors.
        # Errors and their squares are packed into complex numbers to sum both in one pass.
        errors = np.empty(len(bits), complex)
        sums = np.zeros(len(self.shifts), complex)
        errors.real = bits - 1 + 1 / inv_prob_zero
        np.square(errors.real, out=errors.imag)
        np.add.at(sums, bins, errors)
        self.evidence[:] += sums.imag
        self.shifts[:] += (sums.real / self.evidence).clip(-1, 1)
        return losses


def _score_texts(texts: list[bytes], cache: _LogitCache) -> pa.StructArray:
    losses, sizes = np.zeros((2, len(texts)))
    for text_ids, events, lengths in _iter_segment_batches(texts, CHUNK_BYTES):
        np.add.at(losses, text_ids, _segment_log_loss(events, lengths, cache))
        np.add.at(sizes, text_ids, lengths)
    columns = [-losses / np.log(10), losses / np.log(2) / sizes]
    return pa.StructArray.from_arrays(columns, ["log10_probability", "bits_per_byte"])


def _segment_log_loss(
    events: np.ndarray, lengths: np.ndarray, cache: _LogitCache
) -> np.ndarray:
    """Return each segment's negative log-likelihood in nats, vectorized across segments."""
    starts = lengths_to_bounds(lengths)
    losses = np.zeros(len(lengths))
    mixer = _OnlineMixer.fresh(len(lengths))
    entries = cache.entries(events)
    for start, stop in pairwise(UPDATES[: 1 + np.searchsorted(UPDATES, lengths.max())]):
        sizes = lengths.clip(start, stop) - start
        num_groups = max(1, sizes.sum() // SCORING_BYTES)
        for group in batch_slices(sizes, sizes.sum() // num_groups + stop - start):
            if sizes[group].any():
                chunk = entries.take(
                    concat_ranges(starts[group] + start, sizes[group]), mode="wrap"
                )
                losses[group] += _score_chunk(chunk, sizes[group], mixer[group], cache)
    return losses


def _score_chunk(
    entries: np.ndarray, sizes: np.ndarray, mixer: _OnlineMixer, cache: _LogitCache
) -> np.ndarray:
    """Return each segment's loss on its next ``sizes`` entries, updating ``mixer`` in place."""
    gates = entries.astype(np.uint8)
    bounds = lengths_to_bounds(sizes)
    indices_by_gate = [np.flatnonzero(gates == gate) for gate in range(GATES)]
    set_sizes = np.diff([indices.searchsorted(bounds) for indices in indices_by_gate])
    gate, segment = set_sizes.nonzero()

    bit_bounds, bits, inputs = cache.spell(
        entries.take(np.concatenate(indices_by_gate), mode="wrap")
    )
    runs = bit_bounds[lengths_to_bounds(set_sizes[gate, segment])]
    losses = mixer.read(inputs, bits, GATES * segment + gate, runs)
    return np.bincount(segment, losses, len(sizes))
