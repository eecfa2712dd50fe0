"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last return documents with the input columns unchanged. Null and empty texts get
no special handling until source mixing, which drops sources that contain no words at all.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gavelpoint.llm import queries
from gavelpoint.llm.packing import pack_pieces
from gavelpoint.llm.pii import with_masked_text
from gavelpoint.llm.simhash import drop_near_duplicates
from gavelpoint.llm.source_mixing import document_sizes, mix_documents
from gavelpoint.llm.toxicity import with_toxicity
from gavelpoint.session import new_shared_path

# Limit Arrow batch size: executors are shared across stages and retain their peak batch memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    As the first stage, this also sets a small Arrow batch size on the session if none is set.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, None) or BATCH_BYTES)
    scored_df = with_toxicity(
        _nest_document(docs, "text"), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("toxicity") < queries.THRESHOLD).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. Documents without PII are left unchanged."""
    document = col("document")
    masked_text = col("masked_text")
    masked_doc = document.withField("text", masked_text).withField(
        "n_chars", length(masked_text).cast("long")
    )
    output_doc = (
        when(col("n_spans") > 0, masked_doc).otherwise(document).alias("document")
    )
    return (
        with_masked_text(_nest_document(docs, "text"))
        .select(output_doc)
        .select("document.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    plan = queries.build_mix_plan(document_sizes(docs))
    return mix_documents(_nest_document(docs, "doc_id", "source"), plan).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document copy into sequences; return each piece's position and token ``ids``."""
    packed_df = pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_LENGTH)
    return packed_df.select(*queries.LAYOUT_COLUMNS, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` corpus, materializing each as Parquet in shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    staging_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, safe from overwrites."""
    return docs.select(*columns, struct("*").alias("document"))
