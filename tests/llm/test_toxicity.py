import itertools
import random
import re

import numpy as np
import pytest

from gavelpoint.llm.arrays import lengths_to_bounds
from gavelpoint.llm.chain_crf import fit_chain_crf, forward_backward
from gavelpoint.llm.toxicity import fit_toxicity, with_toxicity
from gavelpoint.operators.relational import create_small_df
from tests.llm.corpus import (
    INSULTS,
    LABEL_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_labelled_texts,
    make_edge_case_documents_df,
    get_executed_plan,
    generate_prose,
)

ROWS, LEARNED = generate_labelled_texts(600), 400
SPAN_SCHEMA = "doc_id long, start int, end int"


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, [text for text, _, _ in ROWS])


@pytest.fixture(scope="module")
def labels(spark):
    return create_small_df(
        spark, [(n, *row[1:]) for n, row in enumerate(ROWS[:LEARNED])], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_toxicity(docs, labels)


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    bounds = lengths_to_bounds([1, 0, 7, 2, 10, 0])
    scores = np.random.default_rng(0).normal(0, 3, bounds[-1])
    marginals, pairwise_marginals, log_z = forward_backward(scores, coupling, bounds)
    for start, stop in itertools.pairwise(np.unique(bounds)):
        tags = np.array(list(itertools.product((0, 1), repeat=stop - start)))
        pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tags @ scores[start:stop] + coupling * pairs.sum(axis=1))
        assert marginals[start:stop] == pytest.approx(weights @ tags / weights.sum())
        assert pairwise_marginals[start:stop] == pytest.approx(
            weights @ pairs / weights.sum()
        )
        assert log_z[start:stop].sum() == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    scores = np.repeat([40.0, -40.0, 40.0], 100_000)
    marginals, _, _ = forward_backward(scores, 5.0, lengths_to_bounds([len(scores)]))
    assert np.allclose(marginals, scores > 0)


def test_crf_learns_context_dependent_toxicity():
    neutral, insult, ambiguous = range(3)
    sequences = [
        [neutral, insult, ambiguous, neutral],
        [neutral, ambiguous, neutral, neutral],
    ] * 100
    tags = np.ravel([[0, 1, 1, 0], [0, 0, 0, 0]] * 100)
    features = np.reshape(sequences, (1, -1))
    bounds = lengths_to_bounds([4] * 200)
    crf = fit_chain_crf(features, tags, bounds, np.ones(200), 3)
    assert crf.marginals(features, bounds) == pytest.approx(tags, abs=0.2)


def test_predicts_labels_and_spans_for_held_out_documents(docs, model):
    scored_df = with_toxicity(docs.filter(f"doc_id >= {LEARNED}"), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    for row in scored_df.collect():
        flagged_text = " ".join(
            row.text[span.start : span.end] for span in row.toxic_spans
        )
        assert re.findall(r"\w+", flagged_text) == [
            word for word in row.text.split() if word in INSULTS
        ]
        assert (row.toxicity >= 0.3) == ROWS[row.doc_id][2]


def test_span_annotations_disambiguate_co_occurring_words(spark):
    """The benign word occurs only before the insult, so training on document labels alone would flag both."""
    # The insult is synthetic test data.
    rng, phrase = random.Random(3), "honestly grumbo"
    texts = [
        f"😀 {generate_prose(rng, 30)} {phrase * (n % 4 == 0)} {generate_prose(rng, 30)}"
        for n in range(300)
    ]
    insult_offsets = {
        n: text.index("grumbo") for n, text in enumerate(texts[:200]) if phrase in text
    }
    span_rows = [(n, start + 1, start + 3) for n, start in insult_offsets.items()]
    edge_case_rows = [
        span_rows[0],
        (0, 5000, 9000),
        (4, -9, -1),
        (1, 7, 7),
        (2, None, 9),
        (None, 0, 9),
    ]
    docs = make_documents_df(spark, texts)
    spans_df = create_small_df(spark, span_rows + edge_case_rows, SPAN_SCHEMA)
    labels = create_small_df(
        spark, [(n, 1, int(n in insult_offsets)) for n in range(200)], LABEL_SCHEMA
    )
    for row in with_toxicity(
        docs, fit_toxicity(docs, labels, spans=spans_df)
    ).collect():
        flagged_words = [row.text[span.start : span.end] for span in row.toxic_spans]
        assert flagged_words == ["grumbo"] * (phrase in row.text)
        assert (row.toxicity >= 0.3) == (phrase in row.text)


@pytest.mark.parametrize(
    "others", [[row for row in ROWS[:80] if not row[2]], ROWS[:LEARNED]]
)
def test_learns_insult_from_few_examples(spark, others):
    # The insult is synthetic test data.
    rng, insult = random.Random(4), "zwirpel"
    toxic_texts = [
        f" {insult} ".join(generate_prose(rng, 20) for _ in range(4)) for _ in range(8)
    ]
    train_rows = [*others, *((text, 1, 1) for text in toxic_texts[:4])]
    labels = create_small_df(
        spark, [(n, *row[1:]) for n, row in enumerate(train_rows)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        make_documents_df(spark, [row[0] for row in train_rows]), labels
    )
    for row in with_toxicity(
        make_documents_df(spark, [*toxic_texts[4:], generate_prose(rng, 80)]), model
    ).collect():
        flagged_words = [row.text[span.start : span.end] for span in row.toxic_spans]
        assert flagged_words == [insult] * row.text.count(insult)
        assert (row.toxicity >= 0.3) == (insult in row.text)


def test_detects_toxic_span_at_end_of_long_text(spark, model):
    text = "😀 " + generate_prose(random.Random(0), 60_000) + " “GRUMBO snorfle”"
    (span,) = collect_by_id(
        with_toxicity(make_documents_df(spark, [text]), model), "toxic_spans"
    )[0]
    assert text[span.start : span.end] == "GRUMBO snorfle"


def test_fit_is_partition_independent_and_accurate_with_sample_limits(
    docs, labels, model
):
    refitted_model = fit_toxicity(docs.repartition(5), labels.union(labels))
    assert (refitted_model.tagger.weights == model.tagger.weights).all()
    subsampled_model = fit_toxicity(docs, labels, max_rows=120, max_windows=250)
    scores = collect_by_id(with_toxicity(docs, subsampled_model), "toxicity")
    assert all(
        (scores[n] >= 0.3) == is_toxic for n, (_, _, is_toxic) in enumerate(ROWS)
    )


@pytest.mark.parametrize(
    "marks", [[], [(3, 1, 0), (4, None, None), (None, 1, 1)], [(0, 0, 1), (8, 0, 0)]]
)
def test_handles_edge_case_rows_and_uninformative_labels(spark, marks):
    docs = make_edge_case_documents_df(spark)
    scored_df = with_toxicity(
        docs, fit_toxicity(docs, create_small_df(spark, marks, LABEL_SCHEMA))
    )
    scores = collect_by_id(scored_df, "toxicity")
    assert scored_df.columns == docs.columns and scored_df.count() == docs.count()
    assert all(0 <= score < 0.3 for score in scores.values()) and scores[0] == scores[1]


def test_handles_empty_input(spark, labels):
    empty_df = make_documents_df(spark, [])
    assert with_toxicity(empty_df, fit_toxicity(empty_df, labels)).collect() == []
