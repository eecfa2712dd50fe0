"""Helpers for the auction service's request log. Rows sharing a ``request_id`` are duplicates."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, unix_micros, when

from gavelpoint.functions.times import add_duration, utc_date

# Every supported request kind, mapped to its required arguments.
REQUIRED_ARGUMENTS = {
    "list": ("product_id",),
    "bid": ("product_id", "customer_id"),
    "cancel": ("product_id",),
    "reschedule": ("product_id",),
    "settle": (),
    "purge": ("product_id",),
    "history": ("customer_id", "start_time", "end_time", "active_only"),
    "status": ("product_id",),
}

# How long streaming jobs wait for late-arriving requests.
MAX_DELAY = timedelta(minutes=10)


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests that exactly match one of ``kinds``, including duplicates."""
    return requests.filter(col("kind").isin(*kinds))


def calls(requests: DataFrame, kind: str, *arguments: str) -> DataFrame:
    """Return deduplicated requests of one kind with their id, timestamp and ``arguments``."""
    return (
        filter_by_kind(requests, kind)
        .select("request_id", "request_ts", *arguments)
        .distinct()
    )


def request_order() -> list[Column]:
    """Return the sort keys for applying requests: timestamp, then request id."""
    return [unix_micros("request_ts"), col("request_id")]


def is_late(max_delay: timedelta) -> Column:
    """Check whether a request was first received more than ``max_delay`` after its event time."""
    return col("received_ts") > add_duration("request_ts", max_delay)


def missing_argument_conditions() -> dict[str, Column]:
    """Map each argument to a condition that is true when it is required but null."""
    kinds_by_argument: dict[str, list[str]] = {}
    for kind, arguments in REQUIRED_ARGUMENTS.items():
        for argument in arguments:
            kinds_by_argument.setdefault(argument, []).append(kind)
    return {
        argument: col("kind").isin(kinds) & col(argument).isNull()
        for argument, kinds in kinds_by_argument.items()
    }


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``deliveries`` count, ``request_day`` and ``verdict``."""
    has_missing_argument = reduce(
        lambda left, right: left | right, missing_argument_conditions().values()
    )
    validation_status = (
        when(~col("kind").isin(*REQUIRED_ARGUMENTS), "UNKNOWN_KIND")
        .when(has_missing_argument, "MISSING_ARGUMENT")
        .otherwise("VALID")
    )
    return (
        requests.groupBy(requests.columns)
        .agg(count("*").alias("deliveries"))
        .withColumns(
            {"request_day": utc_date("request_ts"), "verdict": validation_status}
        )
    )
