import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gavelpoint.llm.length_patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    plan_patterns,
)
from gavelpoint.llm.packing import assemble_sequences, pack_pieces
from gavelpoint.llm.token_pieces import tokenize_into_pieces, resolve_tokenizer_path
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, length long"


def assert_contiguous(rows, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=40))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    slot_counts = np.zeros(len(counts) + 1, int)
    for pattern, sequence_count in plan_patterns(histogram).items():
        assert 0 < sum(pattern) <= len(counts) and sequence_count > 0
        np.add.at(slot_counts, list(pattern), sequence_count)
    assert (slot_counts == histogram).all()


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=20,
        )
        remaining_capacities = list(
            (Counter(remaining_capacities) - Counter([capacity])).elements()
        ) + [capacity - length]
    plan = best_fit_decreasing(
        np.bincount(np.array(lengths, int), minlength=21).tolist()
    )
    assert sorted(20 - sum(pattern) for pattern in plan.elements()) == sorted(
        remaining_capacities
    )


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(101, int)
    histogram[[44, 32, 24]] = 600
    assert fit_repeat_counts(histogram) == {(44, 32, 24): pytest.approx(600)}
    assert (
        plan_patterns(histogram).total()
        == 600
        < best_fit_decreasing(histogram.tolist()).total()
    )


@pytest.mark.parametrize("pieces", [1e4, 1e11])
def test_sequence_count_is_near_lower_bound_at_any_scale(pieces):
    lengths = np.arange(1, 513)
    density = np.exp(-np.log(lengths / 110) ** 2) / lengths
    histogram = np.r_[
        0, np.random.default_rng(0).poisson(pieces * density / density.sum())
    ]
    assert plan_patterns(histogram).total() <= 1.005 * (histogram[1:] @ lengths) / 512


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_token_ids(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aZé.,'!<|>5 \n\x1ć ̸Σİ=",
        "'s",
        "'RE",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments[:-2] * 4 + fragments, k=30)) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *(generate_prose(rng, rng.randint(1, 400)) for _ in range(40)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, texts), resolve_tokenizer_path(name), 256, 1
        ),
        256,
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.piece)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert assert_contiguous(rows, 256) == len(sequences)
    unpacked_ids = [[] for _ in texts]
    for row in rows:
        assert row.start == 256 * row.piece == len(unpacked_ids[row.doc_id])
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        unpacked_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    assert unpacked_ids == [
        encode(text or "", add_special_tokens=False).ids + [1] for text in texts
    ]


def test_packs_skewed_length_distribution(spark):
    rows = [(n, 0, 7 if n % 3 else 1 + n % 64) for n in range(3000)]
    packed_rows = pack_pieces(create_small_df(spark, rows, PIECES), 64).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(3000))
    assert assert_contiguous(packed_rows, 64) <= math.ceil(
        1.01 * sum(row[2] for row in rows) / 64
    )


@pytest.mark.parametrize("length", [0, 65, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(create_small_df(spark, [(1, 0, length)], PIECES), 64)


def test_handles_edge_case_rows_and_empty_tables(spark):
    def tokenize_and_pack(docs):
        pieces = tokenize_into_pieces(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), 512, 1
        )
        return pack_pieces(pieces, 512).collect()

    rows = tokenize_and_pack(make_edge_case_documents_df(spark))
    assert_contiguous(rows, 512)
    assert Counter(row.doc_id for row in rows)[4] == 2
    assert {row.doc_id for row in rows if row.length == 1 and row.piece == 0} == {
        0,
        1,
        2,
        None,
    }
    assert {row["_rank"] for row in rows} == {"extra"}
    assert tokenize_and_pack(make_documents_df(spark, [])) == []
