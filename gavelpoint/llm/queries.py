"""Report queries that run each operator on a corpus folder with its production settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gavelpoint.llm.context_mixing import fit_context_model, with_text_probability
from gavelpoint.llm.nearest_neighbours import build_index, search_index
from gavelpoint.llm.packing import pack_pieces
from gavelpoint.llm.pii import BASIC_PII_TYPES, with_pii_spans
from gavelpoint.llm.quality import fit_quality, with_quality
from gavelpoint.llm.sharding import shuffle_into_shards, text_size, write_shards
from gavelpoint.llm.simhash import find_near_duplicate_groups
from gavelpoint.llm.source_mixing import (
    cyclic_weights,
    document_sizes,
    plan_mix,
    with_copy_counts,
)
from gavelpoint.llm.texts import text_bytes
from gavelpoint.llm.token_pieces import tokenize_into_pieces, resolve_tokenizer_path
from gavelpoint.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from gavelpoint.llm.unigrams import fit_unigram_model, unigram_scores
from gavelpoint.session import new_shared_path

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3
# Held-out folds: (m, r) selects documents where crc32(doc_id cast to string) % m == r.
LANGUAGE_FOLD = (5, 1)
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1
LAYOUT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)
NUM_SHARDS = 16
SOURCE_WEIGHTS, MAX_REPEATS = (1, 2, 3), 3
NEIGHBOURS, QUERY_STRIDE = 10, 100


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def held_out(fold: tuple[int, int]) -> Column:
    """Return a boolean column that is true when ``doc_id`` is in the held-out fold."""
    return (crc32(col("doc_id").cast("string")) % fold[0] == fold[1]).alias("held_out")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity tagger on the folder's labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out(TOXICITY_FOLD))
    return fit_toxicity(read_corpus_table(spark, folder), labels)


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Compute per-source sampling rates for a corpus-sized mix, assigning weights round-robin."""
    return plan_mix(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), max_repeats=MAX_REPEATS
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize each document into pieces that fit a sequence, adding a checksum of ``ids``."""
    texts = docs.select("doc_id", "text")
    pieces = tokenize_into_pieces(
        texts, resolve_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log-likelihood under the context-mixing model and a unigram baseline."""
    docs = read_corpus_table(spark, folder).select(
        "doc_id", "text", held_out(LANGUAGE_FOLD)
    )
    train_docs = docs.filter("not held_out")
    unigrams = fit_unigram_model(train_docs)
    baseline = unigram_scores(docs, unigrams).toDF(
        "base_id", "n_tokens", "n_known", "base_score"
    )
    scored = with_text_probability(docs, fit_context_model(train_docs))
    return scored.join(baseline, col("doc_id").eqNullSafe(col("base_id"))).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a SHA-256 digest for the basic types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    fields = "kind", "start", "end"
    return with_pii_spans(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PII_TYPES
        ),
        sha2(_format_spans(filter_spans(*BASIC_PII_TYPES), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), *fields).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_documents(read_corpus_table(spark, folder)).drop("ids")
    return pack_pieces(pieces, SEQUENCE_LENGTH).select(*LAYOUT_COLUMNS)


def shuffled_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts, and return a manifest."""
    sharded = shuffle_into_shards(read_corpus_table(spark, folder), NUM_SHARDS)
    return write_shards(sharded, output or new_shared_path(spark, "shards")).select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    scored = with_toxicity(
        read_corpus_table(spark, folder), train_toxicity_model(spark, folder)
    )
    formatted = scored.withColumn(
        "toxic_spans", _format_spans(col("toxic_spans"), "start", "end")
    )
    return _select_predictions(formatted, "toxicity", TOXICITY_FOLD, "toxic_spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and the signal that lowers it most."""
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out(QUALITY_FOLD))
    scored = with_quality(docs, fit_quality(docs, labels))
    return _select_predictions(scored, "quality_score", QUALITY_FOLD, "weakest_signal")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sizes = document_sizes(read_corpus_table(spark, folder))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return with_copy_counts(sizes, build_mix_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    neighbours = search_index(build_index(vectors), queries, NEIGHBOURS)
    return neighbours.withColumnRenamed("distance", "score")


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *map(span.getField, fields))
    )
    return array_join(formatted, ",")


def _select_predictions(
    scored: DataFrame, score_col: str, fold: tuple[int, int], reason_col: str
) -> DataFrame:
    predicted = (col(score_col) >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(fold), col(score_col).alias("score"), predicted, reason_col
    )


REPORTS = (
    language_model_scores,
    near_duplicates,
    personal_data,
    packed_sequences,
    shuffled_shards,
    toxicity_scores,
    quality_scores,
    source_mix,
    nearest_embeddings,
)
