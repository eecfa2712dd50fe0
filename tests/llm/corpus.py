"""Small synthetic test corpora. All insults and personal data are fictitious."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelpoint.operators.relational import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
SYLLABLES = "ba ke li mo nu pa ré si to vu chen mar".split()
INSULTS = ("grumbo", "snorfle", "dweeble")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " Two  WORDS ",
    "ÉTÉ été İ ß 𝔘𝔫𝔦 你好，世界 nbsp é \x00 \x1c",
    "same same same same same same",
    "same same same same same same",
    "x" * 70_000,
    " ".join(f"w{i % 977}" for i in range(80_000)),
)
# Names that operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint spans score toxicity toxic_spans quality_score weakest_signal bits_per_byte piece "
    "start length ids offset sequence_id shard slot size rate seed target copies copy label weight "
    "count bucket document masked_text n_spans component_id _fields _bucket _rank __row a.b"
).split()


def generate_prose(rng: random.Random, word_count: int) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def add_insults(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def degrade_text(rng: random.Random, text: str) -> str:
    words = text.split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)]
    )


def generate_labelled_texts(count: int, seed: int = 0) -> list[tuple[str, int, int]]:
    """Generate texts with their quality and toxicity labels."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        text = generate_prose(rng, rng.randint(30, 150))
        is_high_quality = rng.random() > 0.2
        is_toxic = rng.random() < 0.2
        text = text if is_high_quality else degrade_text(rng, text)
        rows.append(
            (
                add_insults(rng, text) if is_toxic else text,
                int(is_high_quality),
                int(is_toxic),
            )
        )
    return rows


def make_document_rows(texts) -> list[tuple]:
    sources = ("web", "books", None, "code", "web")
    return [
        (doc_id, text, None, sources[doc_id % 5], None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    return create_small_df(spark, make_document_rows(texts), DOCUMENT_SCHEMA)


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build edge-case documents with a duplicate row, an all-null row and many extra columns."""
    rows = make_document_rows(EDGE_CASE_TEXTS)
    docs = create_small_df(spark, [*rows, rows[4], (None,) * 5], DOCUMENT_SCHEMA)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_column(folder: Path | str, table: str, key: str, column: str) -> dict:
    arrow_table: pa.Table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[key].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
