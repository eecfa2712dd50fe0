"""Relational helpers that stay parallel when keys are skewed."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of fixed-width rows to broadcast.
MAX_BROADCAST_ROWS = 200_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending ``label_col`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def last_per_key(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Return each key's last row by ``order``, using partial aggregation before the shuffle."""
    return (
        rows.groupBy(key)
        .agg(F.max(_sortable_struct(rows, order)).alias("last"))
        .select("last.row.*")
    )


def first_per_key(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Return each key's first row by ``order``, using partial aggregation before the shuffle."""
    return (
        rows.groupBy(key)
        .agg(F.min(_sortable_struct(rows, order)).alias("first"))
        .select("first.row.*")
    )


def join_aggregate(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to an aggregate grouped by that key.

    Adaptive query execution splits a skewed partition only when both sides of the join come
    directly from a shuffle. Recomputing the join key forces a new shuffle of the aggregate.
    """
    return rows.join(summary.withColumn(key, greatest(key, key)), key, how)


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the row count ``size`` is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch without a shuffle. Supports streaming DataFrames."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def explode_matching_labels(
    rows: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per matching condition, with its name in ``label_col``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    matching = rows.where(reduce(lambda left, right: left | right, conditions.values()))
    return matching.withColumn(label_col, explode(labels)).where(
        col(label_col).isNotNull()
    )


def _sortable_struct(rows: DataFrame, order: Sequence[Column | str]) -> Column:
    return struct(*order, struct(*rows.columns).alias("row"))
