"""DataFrame utilities shared by several operators."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from gavelpoint.operators.relational import union_all
from gavelpoint.session import checkpoint

EARLIER_ROWS = (Window.unboundedPreceding, -1)
# Running totals are computed within buckets of this many consecutive IDs, then across buckets.
STRETCH = 4096

Value = TypeVar("Value")


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast ``value`` along with its class definitions, and return a getter for it.

    Each Python worker deserializes the value once and caches it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        if "packed" in broadcast.value:
            broadcast.value["unpacked"] = pickle.loads(broadcast.value.pop("packed"))
        return broadcast.value["unpacked"]

    return get_value


def temp_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``rows``."""
    max_underscores = max(
        (len(name) - len(name.lstrip("_")) for name in rows.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in names]


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    (struct_col,) = temp_column_names(rows, "fields")
    rows = rows.withColumn(struct_col, struct)
    fields = rows.schema[struct_col].dataType.fieldNames()
    return rows.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def with_offsets(counts: DataFrame, order_col: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``count`` ordered by numeric ``order_col``."""
    counts = counts.withColumn("stretch", floor(col(order_col) / STRETCH))
    global_window = Window.orderBy("stretch").rowsBetween(*EARLIER_ROWS)
    bucket_window = (
        Window.partitionBy("stretch").orderBy(order_col).rowsBetween(*EARLIER_ROWS)
    )
    bucket_offsets = counts.groupBy("stretch").agg(
        F.sum(F.sum("count")).over(global_window).alias("carried")
    )
    offset = zeroifnull("carried") + zeroifnull(F.sum("count").over(bucket_window))
    return (
        counts.join(bucket_offsets, "stretch")
        .withColumn("offset", offset)
        .drop("stretch", "carried")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a stratified sample of labelled documents, at most ``max_rows // 2`` per class.

    The columns are ``doc_id``, ``text``, ``label`` and ``weight``, the number of labelled documents
    each row represents. Labels other than 0 and 1, or with no matching document, are ignored.
    Rows are deduplicated by ``doc_id``, keeping the maximum label and text.
    """
    valid_labels = checkpoint(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    max_per_class = max_rows // 2

    def sample_class(value: int) -> DataFrame:
        weight = max(1.0, class_counts.get(value, 0) / max_per_class)
        sample_key = uniform("doc_id")
        candidates = valid_labels.filter(
            (col("label") == value) & (sample_key < 2 / weight)
        )
        return (
            candidates.orderBy(sample_key, "doc_id")
            .limit(max_per_class)
            .withColumn("weight", lit(weight))
        )

    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(union_all(map(sample_class, (0, 1)))), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
    )
