import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import PandasCogroupedOps

from gavelpoint.llm import context_mixing, unigrams
from gavelpoint.llm.context_mixing import fit_context_model, with_text_probability
from gavelpoint.llm.texts import WORD_PATTERN, split_words
from gavelpoint.llm.unigrams import fit_unigram_model, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_documents_df,
    generate_prose,
)

SENTENCE = "the quick brown fox jumps over the lazy dog"
TRAINING_TEXTS = [
    generate_prose(random.Random(seed), 200) + " " + SENTENCE for seed in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(make_documents_df(spark, TRAINING_TEXTS).repartition(3))


def bits_per_byte(spark, model, texts) -> dict:
    return collect_by_id(
        with_text_probability(make_documents_df(spark, texts), model), "bits_per_byte"
    )


def get_model_counts(model) -> dict:
    arrow_table = model.table.toArrow()
    cells = context_mixing._decompress_cells(arrow_table)
    counts = context_mixing._decompress_counts(arrow_table)
    return dict(zip(cells.tolist(), counts.tolist()))


def compute_surprisal(events, lengths, model) -> np.ndarray:
    query_cells = np.unique(
        np.concatenate(list(context_mixing._iter_predictor_cells(events)))
    )
    arrow_table = model.table.toArrow()
    cells = context_mixing._decompress_cells(arrow_table)
    counts = context_mixing._decompress_counts(arrow_table)
    logits = context_mixing._logits(query_cells, cells, counts, model.codes)
    logit_cache = context_mixing._LogitCache(model.codes, query_cells, logits)
    return context_mixing._segment_log_loss(events, lengths, logit_cache)


def generate_random_text(
    seed: int, size: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate synthetic text of random characters, in which most long contexts occur only once."""
    return "".join(random.Random(seed).choices(alphabet, k=size))


def tokens(text: str | None) -> list:
    return [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")] + [
        None
    ]


def test_unseen_prose_scores_better_than_shuffled_and_reversed_text(spark, model):
    text = generate_prose(random.Random(99), 300)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    reversed_sentence = " ".join(reversed(SENTENCE.split()))
    bits = bits_per_byte(
        spark, model, [text, shuffled_text, SENTENCE, reversed_sentence]
    )
    assert bits[0] < 2.1 < 4 < bits[1]
    assert bits[2] < bits[3]


def test_next_byte_probabilities_sum_to_one_after_online_learning(model):
    """The sum would exceed one if the model trained on a bit before predicting it."""
    prefix = generate_prose(random.Random(5), 200).encode()[:600]
    segments = [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    lengths = np.array(list(map(len, segments)))
    nats = compute_surprisal(context_mixing._encode_events(segments), lengths, model)
    assert np.exp(nats[0] - nats[1:]).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("setting, frozen", [("LEARNING_RATE", 0), ("MAP_PRIOR", 1e30)])
def test_online_learning_reduces_surprisal(model, monkeypatch, setting, frozen):
    text = b"mopa zzq chenba " * 500
    events = context_mixing._encode_events([text])
    lengths = np.array([len(text)])
    online_surprisal = compute_surprisal(events, lengths, model)
    monkeypatch.setattr(context_mixing, setting, frozen)
    assert online_surprisal < compute_surprisal(events, lengths, model)


def test_model_counts_match_per_byte_reference(model):
    events = context_mixing._encode_events(
        [context_mixing._normalize_texts(text.encode()) for text in TRAINING_TEXTS]
    )
    cells = np.concatenate(list(context_mixing._iter_predictor_cells(events)))
    assert get_model_counts(model) == Counter(cells.tolist())


def test_logits_are_computed_from_per_context_counts(model):
    def get_bit_keys(cell: int) -> list[tuple]:
        steps = model.codes.spell(np.array([cell >> 48]))[2].tolist()
        return [(cell % 2**56, *divmod(step, 2)) for step in steps]

    counts = get_model_counts(model)
    bit_counts = Counter()
    for cell, count in counts.items():
        bit_counts.update(dict.fromkeys(get_bit_keys(cell), count))
    events = context_mixing._encode_events(
        [
            (
                generate_prose(random.Random(99), 300) + generate_random_text(0, 300)
            ).encode()
        ]
    )
    query_cells = np.concatenate(list(context_mixing._iter_predictor_cells(events)))
    odds = [
        (bit_counts[context, node, 1] + 0.15) / (bit_counts[context, node, 0] + 0.15)
        for cell in query_cells.tolist()
        for context, node, _ in get_bit_keys(cell)
    ]
    table = np.array(list(counts), np.uint64), np.array(list(counts.values()))
    actual = context_mixing._logits(query_cells, *table, model.codes)
    assert (actual == np.rint(16 * np.log(odds)).clip(-127, 127)).all()


def test_model_and_scores_are_independent_of_partitioning(spark, model):
    single_partition_model = fit_context_model(
        make_documents_df(spark, TRAINING_TEXTS).coalesce(1)
    )
    assert get_model_counts(single_partition_model) == get_model_counts(model)
    single_score, batched_score = (
        bits_per_byte(spark, model, TRAINING_TEXTS[:size])[0] for size in (1, 40)
    )
    assert single_score == pytest.approx(batched_score, rel=1e-6)


def test_count_table_grows_with_corpus_without_context_collisions(spark):
    """Letters share no context with digits, so adding letters must not change the digit scores."""
    digit_texts = [
        "#0" + generate_random_text(seed, 500, "0123456789") for seed in range(4)
    ]
    small_model, large_model = (
        fit_context_model(
            make_documents_df(
                spark,
                digit_texts[:2]
                + ["#a" + generate_random_text(n, size) for n in range(40)],
            )
        )
        for size in (100, 60_000)
    )
    assert bits_per_byte(spark, large_model, digit_texts) == pytest.approx(
        bits_per_byte(spark, small_model, digit_texts)
    )
    small_cell_count, large_cell_count = (
        len(context_mixing._decompress_cells(fitted_model.table.toArrow()))
        for fitted_model in (small_model, large_model)
    )
    assert small_cell_count < 20_000 and large_cell_count > 4_000_000
    assert (small_model.table.count(), large_model.table.count()) == (1, 3)


@pytest.mark.parametrize("frequent", [0, 2000])
def test_scores_are_independent_of_block_shard_and_broadcast_sizes(
    spark, model, monkeypatch, frequent
):
    texts = [*TRAINING_TEXTS[:20], generate_random_text(0, 3000), None]
    counts = get_model_counts(model)
    expected = bits_per_byte(spark, model, texts)
    for setting, size in dict(
        BLOCK_BYTES=2000, SHARD_BYTES=9000, ANSWERED_BYTES=500
    ).items():
        monkeypatch.setattr(context_mixing, setting, size)
    sharded_model = fit_context_model(make_documents_df(spark, TRAINING_TEXTS))
    assert sharded_model.shards > 5 and get_model_counts(sharded_model) == counts
    scored_df = with_text_probability(
        make_documents_df(spark, texts), sharded_model, frequent
    )
    assert collect_by_id(scored_df, "bits_per_byte") == pytest.approx(
        expected, rel=1e-6
    )


def test_task_memory_is_bounded_on_high_entropy_text(spark, monkeypatch):
    docs = make_documents_df(
        spark, [generate_random_text(seed, 60_000) for seed in range(80)]
    ).coalesce(1)
    memory_peaks_mib = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    map_in_arrow = type(docs).mapInArrow
    apply_in_arrow = PandasCogroupedOps.applyInArrow

    def trace_memory(func, *args):
        tracemalloc.start()
        result = func(*args)
        memory_peaks_mib.add([tracemalloc.get_traced_memory()[1] >> 20])
        tracemalloc.stop()
        return result

    def traced_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: iter(trace_memory(list, func(batches))), schema
        )

    def traced_apply_in_arrow(groups, func, schema):
        return apply_in_arrow(
            groups, lambda left, right: trace_memory(func, left, right), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", traced_map_in_arrow)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", traced_apply_in_arrow)
    scores = collect_by_id(
        with_text_probability(docs, fit_context_model(docs)), "log10_probability"
    )
    assert len(scores) == 80 and all(-math.inf < score < 0 for score in scores.values())
    assert 0 < max(memory_peaks_mib.value) < 350


def test_full_blocks_and_caches_do_not_affect_counts_or_scores(
    spark, model, monkeypatch
):
    texts = [
        *TRAINING_TEXTS[:20],
        generate_random_text(0, 3000),
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[:3],
    ]
    counts = get_model_counts(model)
    expected = bits_per_byte(spark, model, texts)
    chunk_sizes = dict(CHUNK_BYTES=2000, COUNTING_BYTES=2000, SPELLED_CELLS=700)
    capacities = dict(BLOCK_EVENTS=3000, CACHE_SLOTS=64, CACHE_BITS=100)
    for setting, size in (chunk_sizes | capacities).items():
        monkeypatch.setattr(context_mixing, setting, size)
    low_memory_model = fit_context_model(
        make_documents_df(spark, TRAINING_TEXTS).coalesce(1)
    )
    assert get_model_counts(low_memory_model) == counts
    scored_df = with_text_probability(
        make_documents_df(spark, texts).coalesce(1), low_memory_model, 2000
    )
    assert collect_by_id(scored_df, "bits_per_byte") == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize(
    "slots, bits", [(2, 1 << 20), (1 << 16, 1), (1 << 16, 1 << 20)]
)
def test_cached_logits_match_uncached_logits(model, monkeypatch, slots, bits):
    monkeypatch.setattr(context_mixing, "CACHE_SLOTS", slots)
    monkeypatch.setattr(context_mixing, "CACHE_BITS", bits)
    counts = get_model_counts(model)
    table = (
        np.array(list(counts), np.uint64),
        np.array(list(counts.values())),
        model.codes,
    )
    events = context_mixing._encode_events(
        [(" ".join(TRAINING_TEXTS[:3]) + generate_random_text(0, 2000)).encode()] * 2
    )
    query_cells = np.unique(
        np.concatenate(list(context_mixing._iter_predictor_cells(events)))
    )
    logit_cache = context_mixing._LogitCache(
        model.codes, query_cells, context_mixing._logits(query_cells, *table)
    )
    for chunk in np.array_split(events, 25):
        _, actual_bits, cached_logits = logit_cache.spell(logit_cache.entries(chunk))
        expected = [
            context_mixing._logits(cells, *table)
            for cells in context_mixing._iter_predictor_cells(chunk)
        ]
        assert np.array_equal(cached_logits, expected)
        assert np.array_equal(
            actual_bits,
            model.codes.spell(context_mixing._extract_byte_pairs(chunk))[2] & 1,
        )


def test_normalization_joins_words_with_single_spaces():
    for text in (b"", b" \t ", bytes(range(256)), b"\r\n A\t\v b\x1c\xa0  C\f"):
        assert (
            context_mixing._normalize_texts(text)
            == b" ".join(split_words(text)) + b"\n"
        )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents_df(spark)
    empty_df = make_documents_df(spark, [])
    for training_df in (docs, empty_df):
        fitted_model = fit_context_model(training_df)
        scored_df = with_text_probability(docs, fitted_model)
        scores = collect_by_id(scored_df, "log10_probability")
        assert scored_df.count() == docs.count()
        assert all(-math.inf < score < 0 for score in scores.values())
        assert (
            scores[0] == scores[1] == scores[2] == scores[None]
            and scores[6] == scores[7]
        )
    assert with_text_probability(empty_df, fitted_model).collect() == []
    token_counts = collect_by_id(
        unigram_scores(docs, fit_unigram_model(docs)), "n_tokens"
    )
    assert (token_counts[4], token_counts[None]) == (6, 1)


@pytest.mark.parametrize("frequent, trained", [(0, 12), (5, 12), (100_000, 12), (5, 0)])
def test_unigram_scores_match_additive_smoothing_formula(spark, frequent, trained):
    texts = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:5]]
    counts = Counter(token for text in texts[:trained] for token in tokens(text))
    fitted_model = fit_unigram_model(make_documents_df(spark, texts[:trained]))
    assert (fitted_model.tokens, fitted_model.distinct) == (counts.total(), len(counts))
    rows = unigram_scores(
        make_documents_df(spark, texts), fitted_model, frequent
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, n_tokens, n_known, score in rows:
        frequencies = [counts[token] for token in tokens(texts[doc_id])]
        denominator = counts.total() + 0.5 * (len(counts) + 1)
        assert (n_tokens, n_known) == (len(frequencies), sum(map(bool, frequencies)))
        assert score == pytest.approx(
            sum(math.log10((n + 0.5) / denominator) for n in frequencies), rel=1e-9
        )


def test_unigram_scores_are_unchanged_when_vocabulary_exceeds_hash_limit(
    spark, monkeypatch
):
    docs = make_documents_df(spark, TRAINING_TEXTS[:5])
    fitted_model = fit_unigram_model(docs)
    expected = collect_by_id(unigram_scores(docs, fitted_model, 5), "log10_probability")
    monkeypatch.setattr(unigrams, "HASHED_BYTES", 0)
    assert collect_by_id(
        unigram_scores(docs, fitted_model, 5), "log10_probability"
    ) == pytest.approx(expected)
