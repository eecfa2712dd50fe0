"""Order MinHash fingerprints, whose similarity decreases as the edit distance of two texts grows.

Implements Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
Each k-mer is tagged with its occurrence number so that repeats are distinct. For each of several
random permutations, the smallest tagged k-mers are sorted by position and hashed as one tuple. Two
texts match on that hash only if they share those k-mers in the same order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substring

from gavelpoint.llm.arrays import SubstringHashes, find_run_bounds, mix64
from gavelpoint.llm.texts import code_points, decoded, map_texts

HASH_BYTES = 4
# Number of k-mers ranked at a time within a text.
BLOCK_SIZE = 2048
LOW_32_MASK = 0xFFFFFFFF


def with_fingerprint(
    docs: DataFrame,
    text: Column | str = "text",
    output_col: str = "fingerprint",
    *,
    kmer_length: int = 8,
    tuple_length: int = 2,
    hashes: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Add a binary ``output_col`` of ``hashes`` four-byte tuple hashes, without a shuffle.

    K-mers are ``kmer_length`` code points long. A shorter text, including an empty or null one, is
    treated as a single k-mer, and a text with fewer than ``tuple_length`` k-mers uses them all.
    The fingerprint depends only on the text, so duplicate rows match and other columns may be null.
    """
    if min(kmer_length, tuple_length, hashes) < 1:
        raise ValueError("kmer_length, tuple_length and hashes must be positive")
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        mix64(np.arange(1, hashes + 1, dtype=np.uint64) + (seed << 32)).astype("u4") | 1
    )

    def fingerprint_text(text: bytes) -> bytes:
        kmers = _kmer_hashes(code_points(decoded(text)), kmer_length)
        selected = np.sort(
            _bottom_k_positions(
                _hash_kmer_occurrences(kmers), multipliers, tuple_length
            ),
            axis=1,
        )
        tuple_hashes = np.zeros(hashes, np.uint64)
        for positions in selected.T:
            tuple_hashes = mix64(tuple_hashes + kmers[positions])
        return tuple_hashes.astype(">u4").tobytes()

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(map(fingerprint_text, texts), pa.binary())

    return docs.withColumn(output_col, map_texts(fingerprint_batch, "binary", text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of hashes, from 0 to 1, that match between two fingerprints."""
    starts = sequence(lit(1), F.length(left), lit(HASH_BYTES))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, HASH_BYTES)
        == substring(right, pos, HASH_BYTES),
    )
    return size(matches) / size(starts)


def _kmer_hashes(chars: np.ndarray, length: int) -> np.ndarray:
    length = min(length, len(chars))
    return SubstringHashes(chars)(slice(len(chars) - length + 1), slice(length, None))


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each (k-mer, occurrence number) pair to an odd 32-bit integer."""
    index = np.arange(len(kmers), dtype=np.uint64)
    packed = np.sort(kmers << 32 | index)
    runs = find_run_bounds(packed >> 32)
    occurrence = index - np.repeat(index[runs[:-1]], np.diff(runs))
    keys = np.empty(len(kmers), np.uint32)
    keys[packed & LOW_32_MASK] = mix64(packed >> 32 << 32 | occurrence)
    return keys | 1


def _bottom_k_positions(
    keys: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of the ``k`` smallest keys per permutation, earliest first on ties."""
    block_candidates = [
        start + _first_ranks(multipliers[:, None] * keys[start : start + BLOCK_SIZE], k)
        for start in range(0, len(keys), BLOCK_SIZE)
    ]
    if len(block_candidates) == 1:
        return block_candidates[0]
    candidates = np.hstack(block_candidates)
    return np.take_along_axis(
        candidates, _first_ranks(multipliers[:, None] * keys[candidates], k), 1
    )


def _first_ranks(ranks: np.ndarray, k: int) -> np.ndarray:
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), min(k, ranks.shape[1])), np.int64)
    for column in columns.T:
        column[:] = ranks.argmin(axis=1)
        ranks[rows, column] = LOW_32_MASK
    return columns
