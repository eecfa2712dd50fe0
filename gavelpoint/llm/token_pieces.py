"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from gavelpoint.llm.arrays import lengths_to_bounds
from gavelpoint.llm.frames import broadcast_value, temp_column_names
from gavelpoint.llm.texts import decoded, map_texts

ID_BYTES = 4
# Each Python worker caches token ids for about a million words and clears the cache when full.
CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
MAX_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 256
# Per-word encoding is enabled only if it produces the same ids as full-text encoding for this text.
PROBE_TEXT = f" It's  THE end,\tisn't it?\n\nCafé No. 42 (x+y) {'a'.join(string.punctuation)} ".encode()
# Use large chunks, since only the distinct words in each chunk are looked up.
CHUNK_BYTES = 1 << 22
# Byte classes: ASCII letter, punctuation and whitespace.
LETTER, MARK, SPACE = 1, 2, 4
CHAR_CLASSES = {
    LETTER: string.ascii_letters,
    MARK: string.punctuation,
    SPACE: string.whitespace,
}
BYTE_TO_CLASS = bytes(
    sum(c for c in CHAR_CLASSES if chr(byte) in CHAR_CLASSES[c]) for byte in range(256)
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and emit one row per piece, without a shuffle.

    Replaces ``text`` with ``piece`` (zero-based index), ``start`` (token offset), ``length`` and
    ``ids`` (packed little-endian uint32). Every piece except a document's last has ``max_length``
    ids. A null or empty text yields one piece containing only ``eos_id``, and duplicate rows yield
    duplicate pieces. Executors do not need access to ``tokenizer_path``.
    """
    get_encoder = broadcast_value(
        docs.sparkSession, _CachingEncoder(Path(tokenizer_path).read_bytes())
    )
    packed_eos = eos_id.to_bytes(ID_BYTES, "little")
    piece_bytes = max_length * ID_BYTES

    def encode_and_split(texts: list[bytes]) -> pa.Array:
        encoded = (ids + packed_eos for ids in get_encoder().encode(texts))
        pieces = [
            [
                ids[offset : offset + piece_bytes]
                for offset in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces_col, index_col, ids_col = temp_column_names(docs, "pieces", "piece", "ids")
    columns = {
        "piece": col(index_col),
        "start": col(index_col).cast("long") * max_length,
        "length": (length(ids_col) / ID_BYTES).cast("long"),
        "ids": col(ids_col),
    }
    return (
        docs.withColumn(
            pieces_col,
            map_texts(encode_and_split, "array<binary>", "text", CHUNK_BYTES),
        )
        .select("*", posexplode(pieces_col).alias(index_col, ids_col))
        .withColumns(columns)
        .drop("text", pieces_col, index_col, ids_col)
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when this does not change the output."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        self._cache = CACHE_SCHEMA.empty_table()
        self._goes_by_word = self._by_word([PROBE_TEXT]) == [self._whole(PROBE_TEXT)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return packed token ids per text. Texts containing a special token are encoded whole."""
        if not self._goes_by_word:
            return list(map(self._whole, texts))
        return [
            (
                self._whole(text)
                if any(map(text.lower().__contains__, self._special))
                else ids
            )
            for text, ids in zip(texts, self._by_word(texts))
        ]

    def _whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(decoded(text), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        words, bounds = _pretokenize(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        ids_by_text = pa.LargeListArray.from_arrays(bounds, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, encoding and storing any cache misses."""
        if self._cache.nbytes > MAX_CACHE_BYTES:
            self._cache = CACHE_SCHEMA.empty_table()
        word_indices = pc.index_in(self._cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batch_starts = range(0, len(miss_indices), WORDS_PER_CALL)
        encoded_batches = [
            self._each(new_words.slice(start, WORDS_PER_CALL)) for start in batch_starts
        ]
        new_ids = pa.chunked_array(encoded_batches, words.type).combine_chunks()
        ids = pa.concat_arrays(
            [*self._cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if encoded_batches:
            new_entries = pa.table([new_words, new_ids], schema=CACHE_SCHEMA)
            self._cache = pa.concat_tables([self._cache, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _each(self, words: pa.Array) -> pa.Array:
        decoded_words = list(map(decoded, words.to_numpy(zero_copy_only=False)))
        encoding = self._tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = ID_BYTES * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        return _to_binary_array(np.array(encoding.ids, "<u4").tobytes(), bounds)


def _to_binary_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offsets into it.

    Words are lowercased and split from trailing punctuation to improve the cache hit rate.
    """
    joined = b" ".join([b"", *texts]).lower()
    classes = np.frombuffer(joined.translate(BYTE_TO_CLASS), np.uint8)
    prev_class, curr_class = classes[:-1], classes[1:]
    in_word = curr_class != SPACE
    is_word_start = in_word & (prev_class == SPACE) | (prev_class == LETTER) & (
        curr_class == MARK
    )
    word_bytes = joined.translate(None, string.whitespace.encode())
    words = _to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.flatnonzero(is_word_start).searchsorted(
        lengths_to_bounds([len(t) + 1 for t in texts])
    )
