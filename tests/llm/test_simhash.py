import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from gavelpoint.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from gavelpoint.llm.texts import WORD_PATTERN
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)


def by_definition(text: str | None) -> int:
    words = [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints, max_distance: int) -> np.ndarray:
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def find_component_ids(adjacency: np.ndarray) -> list[int]:
    component_ids = np.arange(len(adjacency))
    while (
        (
            propagated_ids := np.where(
                adjacency, component_ids, component_ids[:, None]
            ).min(axis=1)
        )
        < component_ids
    ).any():
        component_ids = np.minimum(propagated_ids, component_ids)
    return component_ids.tolist()


@pytest.mark.parametrize(
    "distance, bucket_size", [(4, 512), (4, 8), (0, 8), (3, 30), (7, 30)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(150)):
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    # Add a dense cluster of fingerprints that differ in only a few bits.
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(40, 64), 5)) for _ in range(150)
    }
    signed_fingerprints = (
        np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    reference_adjacency = hamming_adjacency_matrix(sorted(fingerprints), distance)
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for edge in find_near_duplicate_edges(
        fingerprints_df, distance, bucket_size
    ).collect():
        src, dst = map(signed_fingerprints.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert reference_adjacency[adjacency].all()
    assert find_component_ids(adjacency) == find_component_ids(reference_adjacency)


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    assert (
        find_near_duplicate_edges(cluster_df, 4, 256).count()
        < hamming_adjacency_matrix(range(1024), 4).sum() / 20
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    originals = [generate_prose(rng, 600) for _ in range(8)]
    variants = [
        text + " " + generate_prose(rng, rng.randint(0, 30)) for text in originals * 6
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, *originals]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    fingerprints = list(map(by_definition, texts))
    expected = find_component_ids(hamming_adjacency_matrix(fingerprints, 4))
    assert len(set(expected)) < len(set(fingerprints))
    actual = sorted(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    )
    assert actual == list(zip(range(len(texts)), fingerprints, expected))
    assert set(
        collect_by_id(drop_near_duplicates(make_documents_df(spark, texts)), "text")
    ) == set(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents_df(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    doc_ids = [
        row.doc_id for row in deduped_df.orderBy("doc_id").select("doc_id").collect()
    ]
    assert doc_ids == [0, 3, 4, 5, 6, 8, 9]
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c, text_d = (
        generate_prose(random.Random(seed), 3000) for seed in range(4)
    )
    rows = [
        (1, text_a, "a"),
        (1, text_a, "a"),
        (1, text_a, "b"),
        (1, text_a + " ba", "c"),
        (None, text_a, "d"),
    ]
    rows += [(None, text_b, "e"), (None, text_b, "f"), (None, text_b + " ba", "g")]
    rows += [(2, text_a, "h"), (2, text_c, "i"), (2, text_d, "j"), (2, text_d, "k")]
    texts = [text for _, text, _ in rows]
    group_by_text = dict(
        zip(
            texts,
            find_component_ids(
                hamming_adjacency_matrix(list(map(by_definition, texts)), 4)
            ),
        )
    )
    schema = "doc_id long, text string, source string"
    deduped_rows, deduped_reversed_rows = (
        drop_near_duplicates(create_small_df(spark, input_rows, schema)).collect()
        for input_rows in (rows, rows[::-1])
    )
    expected = [
        (group_by_text[text_a], 1),
        (group_by_text[text_b], None),
        (group_by_text[text_c], 2),
        (group_by_text[text_d], 2),
    ]
    assert Counter(
        (group_by_text[row.text], row.doc_id) for row in deduped_rows
    ) == Counter(expected)
    assert set(deduped_rows) == set(deduped_reversed_rows) <= set(rows)
