"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

To find all pairs within Hamming distance ``d``, fingerprints are split into only ``d // 2 + 1``
segments, so a matching pair differs by at most one bit in some segment. Each segment is indexed
once per bit, with that bit masked out as a wildcard. A matching pair then shares a variant:
fingerprints are joined on their variants, and each candidate pair is verified. See Zhang et al.,
"HmSearch: an efficient Hamming distance query processing algorithm" (2013).

Fingerprints are deduplicated before indexing. Oversized buckets are split without losing any pairs,
and the join emits a spanning forest of each bucket's edges rather than every edge.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from gavelpoint.llm.arrays import lengths_to_bounds, bounds_to_run_ids
from gavelpoint.llm.frames import temp_column_names
from gavelpoint.llm.texts import map_texts, text_bytes, split_words
from gavelpoint.operators.components import connected_components
from gavelpoint.operators.relational import broadcast_if_small, join_aggregate
from gavelpoint.session import checkpoint, get_parallelism

BITS = 64
HASH_SEED = 42
# Number of shingle hashes processed at a time when counting per-bit votes.
VOTE_BLOCK_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash as a long: the bitwise strict majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle. Nulls and texts without words hash to 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(split_words(text), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(compute_fingerprints, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is labelled with its minimum id. Null and empty texts share fingerprint 0 and match
    like any other text. Duplicate rows are preserved. Rows with a null id are matched too, but are
    ignored when choosing the label. ``bucket_size`` is the approximate maximum number of
    fingerprints on each side of a block comparison; it does not affect the result.
    """
    fingerprints = checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    unique_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    # Without this checkpoint, each task would keep two Python workers alive.
    members = connected_components(
        checkpoint(
            find_near_duplicate_edges(unique_fingerprints, max_distance, bucket_size)
        )
    )
    members = members.toDF("fingerprint", "component").join(
        unique_fingerprints, "fingerprint"
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    member_labels = join_aggregate(members, min_ids, "component").select(
        "fingerprint", "lowest_id"
    )
    component_ids = unique_fingerprints.join(
        member_labels, "fingerprint", "left"
    ).select("fingerprint", coalesce("lowest_id", "first_id").alias("component_id"))
    return join_aggregate(fingerprints, component_ids, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the lowest id is kept, with nulls sorted last. Rows that share an id are matched
    independently by their text. Ties are broken by row content, regardless of input order.
    """
    key_col, other_key_col, is_kept_col = temp_column_names(
        docs, "key", "other_key", "is_kept"
    )
    digest = unhex(sha2(text_bytes("text"), 256)).alias("digest")
    keyed_docs = docs.withColumn(
        key_col, struct(isnull("doc_id").alias("no_id"), "doc_id", digest)
    )
    fingerprints = checkpoint(
        keyed_docs.select(key_col, simhash("text", shingle_words).alias("fingerprint"))
    )
    unique_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias(key_col))
    )
    members = connected_components(
        checkpoint(
            find_near_duplicate_edges(unique_fingerprints, max_distance, bucket_size)
        )
    )
    canonical_keys = (
        unique_fingerprints.join(
            members.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .groupBy(coalesce("component", "fingerprint"))
        .agg(F.min(key_col).alias(key_col))
        .select(key_col, lit(True).alias(is_kept_col))
    )
    # The (id, text digest) keys for which all rows, or all but one, must be dropped.
    duplicate_keys = checkpoint(
        fingerprints.groupBy(key_col)
        .count()
        .join(canonical_keys, key_col, "left")
        .filter(isnull(is_kept_col) | (col("count") > 1))
        .select(col(key_col).alias(other_key_col), is_kept_col)
    )
    num_duplicate_keys, num_tied_keys = duplicate_keys.agg(
        count("*"), count(is_kept_col)
    ).first()
    join_condition = col(key_col) == col(other_key_col)
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, num_duplicate_keys),
        join_condition,
        "left_anti",
    )
    if num_tied_keys:
        tied_rows = keyed_docs.join(
            broadcast_if_small(duplicate_keys.filter(is_kept_col), num_tied_keys),
            join_condition,
            "semi",
        )
        row_hash = sha2(to_json(struct("*")), 256)
        selected_rows = tied_rows.groupBy(key_col).agg(
            min_by(struct("*"), row_hash).alias("row")
        )
        deduplicated = deduplicated.union(selected_rows.select("row.*"))
    return deduplicated.drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return enough pairs within ``max_distance`` bits to preserve the connected components.

    ``fingerprints`` must have a ``fingerprint`` column with unique values.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    # Each row explodes into 64, so partitions that look small must not be coalesced.
    repartitioned = fingerprints.repartition(
        get_parallelism(fingerprints.sparkSession), "fingerprint"
    )
    entries = _explode_bucket_keys(repartitioned, lit(0), _variant_masks(max_distance))

    # Split oversized buckets on max_distance + 1 interleaved bands; a matching pair agrees on one.
    sized_entries = _with_block_count(entries, bucket_size)
    band_masks = [
        _bitmask(range(first_bit, BITS, max_distance + 1))
        for first_bit in range(max_distance + 1)
    ]
    rebucketed = _explode_bucket_keys(
        sized_entries.filter("blocks > 1"), col("bucket"), band_masks
    )

    # Hash-partition buckets that are still oversized into blocks, with one bucket per block pair.
    block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    block_pair_key = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    block_pair_entries = (
        _with_block_count(checkpoint(rebucketed), bucket_size)
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter((other_block != block) | (col("blocks") == 1))
        .select(block_pair_key.alias("bucket"), "fingerprint")
    )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(batch[0], max_distance) for batch in batches)

    return (
        sized_entries.filter("blocks = 1")
        .select("bucket", "fingerprint")
        .union(block_pair_entries)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
        .mapInArrow(verify_candidates, "one long, other long")
    )


def _compute_fingerprint(tokens: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join, zip(*(islice(tokens, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BLOCK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed long with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _variant_masks(max_distance: int) -> list[int]:
    """Return one mask per bit, selecting the other bits in its segment."""
    segments = [
        bits.tolist() for bits in np.array_split(np.arange(BITS), max_distance // 2 + 1)
    ]
    return [
        _bitmask(set(segment) - {wildcard})
        for segment in segments
        for wildcard in segment
    ]


def _explode_bucket_keys(
    df: DataFrame, parent_bucket: Column, masks: list[int]
) -> DataFrame:
    """Emit each fingerprint once per mask, keyed by its parent bucket, mask and masked bits."""
    masked = col("fingerprint").bitwiseAND(col("mask"))
    return df.withColumn("mask", explode(lit(masks).cast("array<long>"))).select(
        xxhash64(parent_bucket, "mask", masked).alias("bucket"), "fingerprint"
    )


def _with_block_count(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Add ``blocks``: the bucket's row count divided by ``bucket_size``, rounded up."""
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / bucket_size).alias("blocks")
    )
    oversized = checkpoint(block_counts.filter("blocks > 1"))
    sized_entries = entries.join(
        broadcast_if_small(oversized, oversized.count()), "bucket", "left"
    )
    return sized_entries.fillna({"blocks": 1})


def _spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket and build a spanning forest of matches with union-find."""
    members = buckets.flatten().to_numpy()
    bounds = lengths_to_bounds(buckets.value_lengths().to_numpy())
    unique_fingerprints, node_ids = np.unique(members, return_inverse=True)
    parent = np.arange(len(unique_fingerprints))
    max_offsets = bounds[1:][bounds_to_run_ids(bounds)] - np.arange(len(members)) - 1
    left = np.flatnonzero(max_offsets)
    offset = 1
    edges = []
    while len(left):
        distances = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        endpoints = node_ids[[matches, matches + offset]]
        while (parent[parent[endpoints]] != parent[endpoints]).any():
            parent[endpoints] = parent[parent[endpoints]]
        for src, dst in endpoints[:, parent[endpoints[0]] != parent[endpoints[1]]].T:
            min_root, max_root = sorted(
                (_find_root(parent, src), _find_root(parent, dst))
            )
            if min_root != max_root:
                parent[max_root] = min_root
                edges.append((src, dst))
        left = left[max_offsets[left] > offset]
        offset = offset + 1
    src, dst = unique_fingerprints[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.record_batch({"one": src, "other": dst})


def _find_root(parent: np.ndarray, node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node
