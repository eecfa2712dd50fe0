"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over the text finds anchors: at-signs, URL schemes, leading digit
patterns, and keywords such as "iban". A small deterministic parser then expands each anchor to the
boundaries of an identifier and validates it. A parser never rescans text it has consumed, so the
runtime is linear in the text length. No shuffle is required.
"""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelpoint.llm.frames import with_struct_fields
from gavelpoint.llm.pii_parsers import PARSERS, Span, fold_to_ascii
from gavelpoint.llm.texts import decoded, map_texts

# Basic types are detected by format alone; the others need a keyword or additional checks.
BASIC_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (
    *BASIC_PII_TYPES,
    "mailbox",
    "url",
    "telephone",
    "iban",
    "account",
    "ssn",
    "street",
    "secret",
)
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each match, in code points.

    Spans are sorted by start, then by ``PII_TYPES`` order; different types may overlap. Null or
    empty text has no spans. Rows are independent, so duplicates and other null columns are safe.
    """
    automaton = _build_automaton()

    def detect_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_find_spans(decoded(text), automaton) for text in texts],
            pa.list_(SPAN_TYPE),
        )

    return docs.withColumn("spans", map_texts(detect_batch, SPANS_SCHEMA, "text"))


def with_masked_text(docs: DataFrame) -> DataFrame:
    """Add ``masked_text``, with PII replaced by tags like ``<EMAIL>``, and the count ``n_spans``.

    Overlapping spans are merged under the first span's tag. Null text becomes an empty string.
    """
    automaton = _build_automaton()

    def mask_batch(texts: list[bytes]) -> pa.Array:
        matches = [(text, _find_spans(text, automaton)) for text in map(decoded, texts)]
        rows = [
            ("".join(_mask_spans(text, spans)), len(spans)) for text, spans in matches
        ]
        return pa.array(
            rows, pa.struct({"masked_text": pa.string(), "n_spans": pa.int64()})
        )

    return with_struct_fields(
        docs, map_texts(mask_batch, "masked_text string, n_spans long", "text")
    )


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser_idx, (_, anchors) in enumerate(PARSERS):
        for anchor in anchors:
            automaton.add_word(anchor, (parser_idx, len(anchor)))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    folded, digits_zeroed = fold_to_ascii(text)
    cursors, spans = [0] * len(PARSERS), set()
    for last, (parser_idx, length) in automaton.iter(digits_zeroed):
        start = last + 1 - length
        floor = cursors[parser_idx]
        if start >= floor:
            cursors[parser_idx], matches = PARSERS[parser_idx][0](
                folded, floor, start, last + 1
            )
            spans.update(matches)
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def _mask_spans(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = 0
    for pii_type, start, end in spans:
        if start >= cursor:
            yield f"{text[cursor:start]}<{pii_type.upper()}>"
        cursor = max(cursor, end)
    yield text[cursor:]
