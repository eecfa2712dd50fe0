"""Range join between events and the time windows that contain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    unix_seconds,
)

from gavelpoint.operators.relational import join_aggregate

# Growth factor between successive time bucket widths, starting from one second.
BUCKET_GROWTH = 8


def join_within_window(
    windows: DataFrame, events: DataFrame, key: str, start: str, end: str, time: str
) -> DataFrame:
    """Join each window to the events with the same ``key`` where ``start <= time <= end``.

    Joining on the key alone would compare every window of a hot key with all of its events.
    Instead, each window is assigned a bucket width that covers it in a few buckets, and the bucket
    is added to the join key. Each event is replicated once per width used by its key's windows, so
    the cost scales with the output size regardless of window length.
    """

    def get_bucket_index(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / col("_width"))

    duration_seconds = greatest(unix_seconds(end) - unix_seconds(start), lit(1))
    width = F.pow(
        lit(BUCKET_GROWTH), floor(log(float(BUCKET_GROWTH), duration_seconds))
    )
    windows_with_width = windows.filter(col(start) <= col(end)).withColumn(
        "_width", width.cast("long")
    )
    widths_by_key = windows_with_width.groupBy(key).agg(
        collect_set("_width").alias("_width")
    )
    bucketed_events = (
        join_aggregate(events, widths_by_key, key)
        .withColumn("_width", explode("_width"))
        .withColumn("_bucket", get_bucket_index(time))
    )
    return (
        windows_with_width.withColumn(
            "_bucket", explode(sequence(get_bucket_index(start), get_bucket_index(end)))
        )
        .join(bucketed_events, [key, "_width", "_bucket"])
        .filter(col(time).between(col(start), col(end)))
        .drop("_width", "_bucket")
    )
