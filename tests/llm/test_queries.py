"""Tests for the reports and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from gavelpoint import cli
from gavelpoint.llm import queries, queries_sql
from gavelpoint.llm.__main__ import main
from gavelpoint.operators.relational import create_small_df
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, read_column
from tests.llm.test_nearest_neighbours import recall
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_pii import find_spans_with_regex
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_simhash import (
    hamming_adjacency_matrix,
    by_definition,
    find_component_ids,
)

REPORTS = [*queries.REPORTS, corpus_pipeline.run]


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return read_column(folder, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory) -> str:
    rows = corpus.generate_labelled_texts(300)
    return corpus.write_corpus(
        tmp_path_factory.mktemp("labelled"),
        documents=corpus.make_documents_df(spark, [row[0] for row in rows]),
        labels=create_small_df(
            spark, [(n, *row[1:]) for n, row in enumerate(rows)], corpus.LABEL_SCHEMA
        ),
    )


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.source_mix, queries_sql.SOURCE_TARGETS),
    ],
    ids=["unigram_scores", "source_targets"],
)
def test_report_columns_match_sql_reference(spark, folder, report, statement):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = conn.sql(statement)
        actual = sorted(report(spark, folder).select(expected.columns).collect())
        assert actual == [
            pytest.approx(row, rel=1e-9) for row in sorted(expected.fetchall())
        ]


def test_context_mixing_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    rows = (
        queries.language_model_scores(spark, data_dir / "sf0.1")
        .filter("held_out")
        .collect()
    )
    assert sum(row.score > row.base_score for row in rows) >= 0.8 * len(rows) > 0
    assert sum(row.score for row in rows) > 0.98 * sum(row.base_score for row in rows)


def test_near_duplicates_match_brute_force(spark, folder, texts):
    doc_ids = sorted(texts)
    fingerprints = [by_definition(texts[doc_id]) for doc_id in doc_ids]
    group_ids = [
        doc_ids[root]
        for root in find_component_ids(hamming_adjacency_matrix(fingerprints, 4))
    ]
    expected = list(zip(doc_ids, map("{:016x}".format, fingerprints), group_ids))
    assert sorted(queries.near_duplicates(spark, folder).collect()) == expected


def test_pii_report_matches_regex_reference(spark, folder, texts):
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        spans = find_spans_with_regex(texts[row.doc_id] or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        counts = Counter(pii_type for pii_type, _, _ in spans)
        assert row[1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )


def test_packed_sequences_have_low_padding_overhead(spark, folder, texts):
    rows = queries.packed_sequences(spark, folder).collect()
    assert {row.doc_id for row in rows} == set(texts)
    assert (
        assert_contiguous(rows, 4096)
        <= 1 + 1.005 * sum(row.length for row in rows) / 4096
    )


def test_shuffled_shards_are_balanced_and_preserve_documents(spark, folder, texts):
    rows = queries.shuffled_shards(spark, folder).collect()
    assert_balanced_and_contiguous(rows, 16)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)


@pytest.mark.parametrize(
    "report, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, folder, tmp_path, report, label
):
    scored_rows = report(spark, folder).collect()
    true_labels = read_column(folder, "labels", "doc_id", label)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in held_out_rows)
        / len(held_out_rows)
        >= 0.95
    )

    is_held_out = col("doc_id").isin(
        [row.doc_id for row in scored_rows if row.held_out]
    )
    flipped_label = when(is_held_out, 1 - col(label)).otherwise(col(label))
    flipped_folder = corpus.write_corpus(
        tmp_path,
        documents=queries.read_corpus_table(spark, folder).select("doc_id", "text"),
        labels=queries.read_corpus_table(spark, folder, "labels").withColumn(
            label, flipped_label
        ),
    )
    assert collect_by_id(report(spark, flipped_folder), "score") == {
        row.doc_id: row.score for row in scored_rows
    }


def test_nearest_embeddings_meet_recall_target(spark, data_dir):
    vectors = read_column(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
    rows = queries.nearest_embeddings(spark, data_dir / "sf0.1").collect()
    assert (
        recall(rows, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.95
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_handle_empty_input(spark, tmp_path, report):
    schemas = dict(
        documents=corpus.DOCUMENT_SCHEMA,
        labels=corpus.LABEL_SCHEMA,
        embeddings=corpus.EMBEDDING_SCHEMA,
    )
    tables = {
        name: create_small_df(spark, [], schema) for name, schema in schemas.items()
    }
    assert report(spark, corpus.write_corpus(tmp_path, **tables)).collect() == []


def test_report_runs_from_cli(spark, labelled_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    assert (
        main(["shuffled_shards", labelled_folder, "--output", str(tmp_path / "out")])
        == 0
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 16


def test_each_stage_processes_previous_stage_output(spark, labelled_folder):
    rng = random.Random(7)
    clean_texts = [corpus.generate_prose(rng, 900) for _ in range(20)]
    # The insults and the email address are synthetic test data.
    toxic_text = corpus.add_insults(rng, corpus.generate_prose(rng, 80))
    docs = corpus.make_documents_df(
        spark,
        [
            *clean_texts,
            toxic_text,
            clean_texts[0],
            clean_texts[1] + " ba",
            "to jo@example.org",
        ],
    )
    stages = dict(corpus_pipeline.STAGES)

    docs = stages["toxicity"](spark, docs, labelled_folder)
    assert set(collect_by_id(docs, "text")) == {*range(20), 21, 22, 23}
    docs = stages["simhash_near_dedup"](spark, docs, labelled_folder)
    docs = stages["pii"](spark, docs, labelled_folder).checkpoint()
    assert collect_by_id(docs, "text") == dict(enumerate(clean_texts)) | {
        23: "to <EMAIL>"
    }
    assert collect_by_id(docs, "n_chars")[23] == 10
    docs = stages["source_mixing"](spark, docs, labelled_folder)
    copy_counts = Counter(row.doc_id for row in docs.collect())
    assert max(copy_counts.values()) > 1 and len(copy_counts) < 21
    packed_rows = stages["packing"](spark, docs, labelled_folder).collect()
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == copy_counts
    assert_contiguous(packed_rows, 4096)
    assert all(
        (len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row[4])
        for row in packed_rows
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=lambda value: str(value)[:9]
)
def test_stages_handle_edge_case_rows(spark, labelled_folder, name, stage):
    docs = corpus.make_edge_case_documents_df(spark)
    result_df = stage(spark, docs, labelled_folder)
    if name == "packing":
        assert result_df.filter("piece = 0").count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes
        assert set() < set(result_df.collect()) <= set(docs.collect())


def test_pipeline_output_excludes_toxic_documents(spark, labelled_folder):
    toxic_labels = read_column(labelled_folder, "labels", "doc_id", "toxic")
    packed_rows = corpus_pipeline.run(spark, labelled_folder).collect()
    assert assert_contiguous(packed_rows, 4096) and not any(
        toxic_labels[row.doc_id] for row in packed_rows
    )
