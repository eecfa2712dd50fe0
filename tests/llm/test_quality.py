import numpy as np
import pytest

from gavelpoint.llm.additive_model import fit_additive_model
from gavelpoint.llm.frames import labelled_sample
from gavelpoint.llm.quality import fit_quality, with_quality
from gavelpoint.llm.text_signals import SIGNALS, compute_signals
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_labelled_texts,
    make_edge_case_documents_df,
)

ROWS, LEARNED = generate_labelled_texts(600), 400


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, [text for text, _, _ in ROWS])


@pytest.fixture(scope="module")
def labels(spark):
    return create_small_df(
        spark, [(n, *row[1:]) for n, row in enumerate(ROWS[:LEARNED])], LABEL_SCHEMA
    )


def held_out_accuracy(label_fn, **fit_kwargs):
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))
    model = fit_additive_model(
        x_train, label_fn(x_train).astype(int), np.ones(3000), **fit_kwargs
    )
    predicted = model.probabilities(model.contributions(x_test)) > 0.5
    return np.mean(predicted == label_fn(x_test)), model


def test_signals_match_hand_computed_values():
    signals = dict(
        zip(SIGNALS, compute_signals([b"Go go go. Stop 42!\n\nab #\nAB #"])[0])
    )
    expected = {
        "characters": 29,
        "words": 7,
        "upper_share": 4 / 29,
        "line_break_share": 3 / 29,
        "symbol_share": 2 / 29,
        "longest_word": 4,
        "longest_sentence": 3,
        "stutter_share": 3 / 7,
        "distinct_word_share": 4 / 7,
        "top_word_share": 3 / 7,
        "distinct_trigram_share": 1,
        "distinct_line_share": 2 / 3,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)


def test_signals_are_independent_of_batching():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [
        row[0].encode() for row in ROWS[:20]
    ]
    assert (
        compute_signals(texts) == np.vstack([compute_signals([text]) for text in texts])
    ).all()
    assert not compute_signals([b""]).any()


def test_main_effect_learns_non_monotonic_target():
    accuracy, _ = held_out_accuracy(lambda features: abs(features[:, 2]) < 0.4, pairs=0)
    assert accuracy > 0.98


def test_learning_xor_requires_pairwise_interaction():
    def compute_xor_labels(features):
        return (features[:, 1] > 0) ^ (features[:, 3] > 0)

    assert held_out_accuracy(compute_xor_labels, pairs=0)[0] < 0.6
    accuracy, model = held_out_accuracy(compute_xor_labels, pairs=1)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)


def test_classifies_held_out_documents(docs, labels):
    scores = collect_by_id(
        with_quality(docs, fit_quality(docs, labels)), "quality_score"
    )
    assert (
        np.mean([(scores[n] >= 0.3) == ROWS[n][1] for n in range(LEARNED, len(ROWS))])
        > 0.98
    )


def test_sample_is_capped_and_weights_preserve_class_totals(docs, labels):
    sample = labelled_sample(docs.union(docs), labels, "quality", 60).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 60
    positive_count = sum(quality for _, quality, _ in ROWS[:LEARNED])
    assert sum(row.weight for row in sample if row.label) == pytest.approx(
        positive_count
    )
    assert sum(row.weight for row in sample) == pytest.approx(LEARNED)


@pytest.mark.parametrize(
    "marks, low, high",
    [
        ([], 0.5, 0.5),
        ([(3, 1, 0), (4, None, None), (None, 0, 0)], 0.7, 1),
        ([(0, 0, 0), (9, 1, 0)], 0, 1),
    ],
)
def test_handles_edge_case_rows_and_sparse_labels(spark, marks, low, high):
    docs = make_edge_case_documents_df(spark)
    scored_df = with_quality(
        docs, fit_quality(docs, create_small_df(spark, marks, LABEL_SCHEMA))
    )
    scores = collect_by_id(scored_df, "quality_score")
    assert scored_df.columns == docs.columns and scored_df.count() == docs.count()
    assert (
        all(low <= score <= high for score in scores.values())
        and scores[0] == scores[1]
    )


def test_handles_empty_input(spark, labels):
    empty_df = make_documents_df(spark, [])
    assert with_quality(empty_df, fit_quality(empty_df, labels)).collect() == []
