import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gavelpoint.llm.arrays import GOLDEN_GAMMA, mix64
from gavelpoint.llm.fingerprints import fingerprint_similarity, with_fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    get_executed_plan,
    generate_prose,
)


def scramble_int(value: int) -> int:
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def reference_signature(
    text: str, kmer_length: int, tuple_length: int, num_hashes: int
) -> bytes:
    kmer_length = min(kmer_length, len(text))
    kmer_counts = Counter()
    kmer_hashes = []
    keys = []
    for start in range(len(text) - kmer_length + 1):
        kmer = text[start : start + kmer_length]
        kmer_hashes.append(
            scramble_int(
                sum((ord(char) + 1) * GOLDEN_GAMMA**n for n, char in enumerate(kmer))
            )
        )
        keys.append(scramble_int(kmer_hashes[-1] << 32 | kmer_counts[kmer]) % 2**32 | 1)
        kmer_counts[kmer] += 1
    signature = b""
    for multiplier in (
        scramble_int(hash_index + 1) % 2**32 | 1 for hash_index in range(num_hashes)
    ):
        ranked_positions = sorted(
            range(len(keys)), key=lambda i: keys[i] * multiplier % 2**32
        )
        tuple_hash = 0
        for position in sorted(ranked_positions[:tuple_length]):
            tuple_hash = scramble_int(tuple_hash + kmer_hashes[position])
        signature += (tuple_hash % 2**32).to_bytes(4)
    return signature


def similarity_to_first(spark, texts, **options) -> list[float]:
    fingerprinted_df = with_fingerprint(make_documents_df(spark, texts), **options)
    first_fingerprint = lit(collect_by_id(fingerprinted_df, "fingerprint")[0])
    similarity_df = fingerprinted_df.withColumn(
        "near", fingerprint_similarity("fingerprint", first_fingerprint)
    )
    return [value for _, value in sorted(collect_by_id(similarity_df, "near").items())]


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS[1:8], "ab" * 1500, generate_prose(random.Random(0), 1200)]
    fingerprinted_df = with_fingerprint(
        make_documents_df(spark, texts), kmer_length=5, tuple_length=3, hashes=6
    )
    expected = {
        doc_id: reference_signature(text, 5, 3, 6) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(fingerprinted_df, "fingerprint") == expected


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_prose(random.Random(1), 400)
    unrelated_text = generate_prose(random.Random(2), 400)
    edited_texts = [
        text[: len(text) - size] + unrelated_text[:size] for size in (0, 100, 500, 1200)
    ]
    similarities = similarity_to_first(
        spark, [*edited_texts, unrelated_text], hashes=512
    )
    assert similarities[0] == 1 and similarities[-1] < 0.02
    assert similarities == sorted(set(similarities), reverse=True)


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    head = generate_prose(random.Random(1), 400)
    tail = generate_prose(random.Random(2), 400)
    texts = [head + tail, tail + head, (head + tail) * 4]
    assert similarity_to_first(spark, texts, hashes=512, tuple_length=1)[1] > 0.95
    _, swapped_similarity, repeated_similarity = similarity_to_first(
        spark, texts, hashes=512
    )
    assert (
        swapped_similarity == pytest.approx(0.5, abs=0.1) and repeated_similarity < 0.15
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    fingerprinted_df = with_fingerprint(docs)
    fingerprints = collect_by_id(fingerprinted_df, "fingerprint")
    assert (
        fingerprinted_df.columns == docs.columns
        and "Exchange" not in get_executed_plan(fingerprinted_df)
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[None] != fingerprints[2]
        and fingerprints[6] == fingerprints[7]
    )
    assert set(map(len, fingerprints.values())) == {256}
    assert with_fingerprint(make_documents_df(spark, [])).collect() == []
