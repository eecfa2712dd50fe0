"""Split a stored table into consecutive batches by a timestamp column."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from gavelpoint.sources import files

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, ts_col: str, num_batches: int, offset: int | None = None
) -> Iterator[tuple[DataFrame, int | None]]:
    """Split the rows later than ``offset`` into at most ``num_batches`` similarly sized batches.

    Each batch is yielded with its maximum timestamp in microseconds, which is the offset to resume
    from. Rows with equal timestamps stay in the same batch. An empty table yields one empty batch
    if no offset is given.
    """
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")

    def filter_after(bound: int | None) -> DataFrame:
        return (
            df
            if bound is None
            else df.filter(col(ts_col) > timestamp_micros(lit(bound)))
        )

    ts_micros = unix_micros(ts_col)
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = percentile_approx(ts_micros, fractions, accuracy=100 * num_batches)
    boundaries, max_ts = filter_after(offset).agg(quantiles, F.max(ts_micros)).first()
    if max_ts is None:
        if offset is None:
            yield df, None
        return
    for end_ts in sorted({ts for ts in boundaries[:-1] if ts < max_ts} | {max_ts}):
        yield filter_after(offset).filter(
            col(ts_col) <= timestamp_micros(lit(end_ts))
        ), end_ts
        offset = end_ts


def stage_batches(
    df: DataFrame, ts_col: str, num_batches: int, landing_dir: str
) -> Iterator[str]:
    """Write ``df`` to subdirectories of ``landing_dir`` in ``ts_col`` order, yielding each path.

    Used to backfill a streaming job. A subdirectory appears only once it is fully written, and its
    name records its end offset, so an interrupted backfill resumes where it left off.
    """
    spark = df.sparkSession
    staged = files.list_names(spark, landing_dir)
    offsets = [
        int(name.removeprefix("until_")) for name in staged if name.startswith("until_")
    ]
    for batch, end_ts in split_into_batches(
        df, ts_col, num_batches, max(offsets, default=None)
    ):
        name = "empty" if end_ts is None else f"until_{end_ts}"
        if name not in staged:
            temp_path = f"{landing_dir}-drafts/{uuid.uuid4().hex}"
            batch.write.parquet(temp_path)
            files.rename(spark, temp_path, f"{landing_dir}/{name}")
            yield f"{landing_dir}/{name}"
