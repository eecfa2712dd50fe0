"""All names, numbers and credentials in these tests are synthetic."""

import random
import re
import time

import pytest

from gavelpoint.llm import pii
from gavelpoint.llm.pii import BASIC_PII_TYPES, with_masked_text, with_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
)

ANCHORS = pii._build_automaton()


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = [
        n * 2 - 9 * (n > 4) if i % 2 else n
        for i, n in enumerate(extract_digits(text)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_with_regex(text: str) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [
        (pii_type, text[start:end])
        for pii_type, start, end in pii._find_spans(text, ANCHORS)
    ]


def test_basic_pii_types_match_regex_reference_on_random_text():
    fragments = [
        *"0123456789...  --@@+()aZ_%é😀\n",
        "255",
        "256",
        "1.2.3",
        "x.org",
        "+1 ",
        "555-0100",
    ]
    fragments += ["4111111111111111", "4111 "]
    fragments += ["tel", "iban ", "[at]", "[dot]", "://", "token=", " road"]
    rng, seen_types = random.Random(0), set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        spans = [
            span
            for span in pii._find_spans(text, ANCHORS)
            if span[0] in BASIC_PII_TYPES
        ]
        assert spans == find_spans_with_regex(text), text
        seen_types.update(pii_type for pii_type, _, _ in spans)
    assert seen_types == set(BASIC_PII_TYPES)


@pytest.mark.parametrize(
    "before, kind, found, after",
    [
        ("ask ", "mailbox", "jo.doe [at] mail [dot] example (dot) org", " today"),
        ("see ", "url", "ftp://jo:hunter2@localhost/x", "."),
        ("", "url", "https://example.org/in?token=abc", ", then"),
        ("Tel.: ", "telephone", "(030) 555 0100", "."),
        ("", "telephone", "+1 (826) 555-0100", " 2024 2025 2026"),
        ("IBAN: ", "iban", "DE89 3704 0044 0532 0130 00", " is mine"),
        ("account no. ", "account", "12345678", ""),
        ("order 77 ", "account", "4111 1111 1111 1111", " 1234"),
        ("", "ssn", "219-09-9999", "."),
        ("at ", "street", "12 Old Mill Road", ", Leeds"),
        ('API_KEY = "', "secret", "a1b2c3d4e5", '"'),
    ],
)
def test_detects_contextual_pii_types(before, kind, found, after):
    assert find_pii_matches(before + found + after) == [(kind, found)]


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0 costs 1,234.50 as of 2024-01-31, see https://example.org/a?b=1.",
        "The hotel 1234567 took into account 3 of the token ring's 12 nodes @ noon.",
        "4111 1111 1111 1112, 300.1.1.1, +12 345, me@localhost, 000-12-3456",
        "IBAN DE89 3704 0044 0532 0130 01 down the long road; password: required",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_matches(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a@", "+1 ", "tel ", "token=", " road", "a[at]"]
)
def test_runs_in_linear_time_on_anchor_dense_text(unit):
    start_time = time.process_time()
    pii._find_spans(unit * 50_000, ANCHORS)
    assert time.process_time() - start_time < 5


def test_masking_merges_overlaps_and_uses_code_point_offsets(spark):
    docs = make_documents_df(spark, ["😀 root@10.0.0.1 or +1 (202) 555-0100!"])
    expected_spans = [("email", 2, 15), ("ip", 7, 15), ("phone", 19, 36)]
    assert collect_by_id(with_pii_spans(docs), "spans") == {0: expected_spans}
    assert collect_by_id(with_masked_text(docs), "masked_text") == {
        0: "😀 <EMAIL> or <PHONE>!"
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents_df(spark)
    spans_df = with_pii_spans(docs)
    masked_df = with_masked_text(docs)
    assert (
        spans_df.columns == masked_df.columns == docs.columns
        and "Exchange" not in get_executed_plan(spans_df)
    )
    assert [row.spans for row in spans_df.select("spans").collect()] == [
        []
    ] * docs.count()
    expected_texts = {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    } | {None: ""}
    assert collect_by_id(masked_df, "masked_text") == expected_texts
    assert (
        with_masked_text(with_pii_spans(make_documents_df(spark, []))).collect() == []
    )
