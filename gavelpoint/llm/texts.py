"""Utilities for passing texts to Python UDFs in bounded chunks and splitting them into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from gavelpoint.llm.arrays import SubstringHashes, lengths_to_bounds, batch_slices

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-text overhead in bytes, which limits the number of short texts in a chunk.
TEXT_OVERHEAD = 64


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    return text.decode(errors="replace")


def split_words(text: bytes) -> list[bytes]:
    """Split the text into words matching ``WORD_PATTERN``, lowercasing ASCII letters."""
    return text.lower().split()


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as unsigned integers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes; an oversized text gets its own slice."""
    return batch_slices(pc.binary_length(texts).to_numpy() + TEXT_OVERHEAD, chunk_bytes)


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one value per text."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = [func(texts[rows].to_pylist()) for rows in chunks(texts, chunk_bytes)]
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for every filter on it.
    return apply.asNondeterministic()(text_bytes(text))


def translate(points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map each character through ``func``, calling it once per distinct code point."""
    lookup = np.bincount(points).astype(bool).astype(np.uint32)
    unique_points = np.flatnonzero(lookup)
    lookup[unique_points] = [func(chr(point)) for point in unique_points]
    return lookup.take(points)


@dataclass(frozen=True)
class Tokens:
    """Unicode alphanumeric tokens for a chunk of texts, each with a newline appended."""

    points: np.ndarray
    point_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    caseless_hashes: SubstringHashes

    @classmethod
    def of(cls, texts: list[bytes]) -> Self:
        """Tokenize a chunk of texts.

        ``point_bounds`` holds each text's character offsets and ``bounds`` its token offsets.
        """
        decoded_texts = [decoded(text) + "\n" for text in texts]
        points = code_points("".join(decoded_texts))
        point_bounds = lengths_to_bounds(list(map(len, decoded_texts)))
        normalized = translate(
            points, lambda char: ord(char.lower()[0]) if char.isalnum() else 0
        )
        transitions = np.flatnonzero(np.diff(normalized > 0, prepend=False))
        starts, ends = transitions[::2], transitions[1::2]
        bounds = np.searchsorted(starts, point_bounds)
        return cls(
            points, point_bounds, starts, ends, bounds, SubstringHashes(normalized)
        )
