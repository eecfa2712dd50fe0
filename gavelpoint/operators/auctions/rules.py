"""Auction statuses, request outcomes and bid threshold rules."""

from dataclasses import dataclass
from decimal import Decimal
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, create_map, lit, when

from gavelpoint.functions.money import MAX_MONEY, MULTIPLIER, TICK, to_money
from gavelpoint.sources.tables import Tables

ACTIVE = "Active"
SOLD = "Sold"
EXPIRED = "Expired"
CANCELLED = "Cancelled"
STATUSES = (ACTIVE, SOLD, EXPIRED, CANCELLED)

# Client-facing error codes for rejected bids.
ERROR_CODES = {
    "NO_ACTIVE_AUCTION": 50003,
    "EXPIRED": 50004,
    "TOO_LOW": 50005,
    "THRESHOLD_MISSING": 50010,
    "INVALID_PRODUCT": 50011,
}


@dataclass(frozen=True)
class Threshold:
    """Bid limits: a minimum ``increment`` and a cap of ``multiplier`` times the list price."""

    increment: Decimal
    multiplier: Decimal

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value < 0 or value % TICK:
                raise ValueError(
                    f"{name} must be at least 0, with at most four decimals: {value}"
                )

    def cap(self, list_price: Column) -> Column:
        """Return the maximum stored bid amount, clamped to the money type's upper limit."""
        cap = lit(self.multiplier).cast(MULTIPLIER) * list_price
        return to_money(when(cap > MAX_MONEY, MAX_MONEY).otherwise(cap))

    def next_bid(self, price: Column) -> Column:
        """Return the minimum next bid, one digit wider than the money type to avoid overflow."""
        return price + to_money(self.increment)

    def columns(self) -> list[Column]:
        """Return this threshold as literal columns matching the threshold table's schema."""
        multiplier = lit(self.multiplier).cast(MULTIPLIER)
        return [
            to_money(self.increment).alias("increment"),
            multiplier.alias("maximum_bid_limit"),
        ]


DEFAULT_THRESHOLD = Threshold(increment=Decimal("0.05"), multiplier=Decimal("1.0"))


class Stored(Enum):
    """Sentinel selecting the dataset's threshold, or the default if it has no threshold table."""

    THRESHOLD = "stored"


STORED_THRESHOLD = Stored.THRESHOLD


def get_effective_thresholds(
    tables: Tables, threshold: Threshold | Stored | None
) -> list[Threshold]:
    """Return the applicable thresholds: zero, one, or two if the stored table has several."""
    if threshold is not STORED_THRESHOLD:
        return [threshold] if threshold else []
    if "threshold" not in tables:
        return [DEFAULT_THRESHOLD]
    return [Threshold(*row) for row in tables["threshold"].dropna().take(2)]


def resolve_threshold(
    tables: Tables, threshold: Threshold | Stored | None
) -> Threshold | None:
    """Return the applicable threshold or ``None``. Raise ``ValueError`` if there are several."""
    thresholds = get_effective_thresholds(tables, threshold)
    if len(thresholds) > 1:
        raise ValueError("the threshold table has several rows")
    return thresholds[0] if thresholds else None


def require_threshold(
    tables: Tables, threshold: Threshold | Stored | None
) -> Threshold:
    """Return the applicable threshold. Raise ``ValueError`` unless there is exactly one."""
    resolved = resolve_threshold(tables, threshold)
    if resolved is None:
        raise ValueError("this needs a threshold, and there is none")
    return resolved


@dataclass(frozen=True)
class BidRules:
    """Rules for evaluating bids. Without a threshold, every bid is rejected.

    If ``close_at_cap`` is set, a bid at the cap wins the auction immediately. Otherwise the auction
    stays open and top bids can tie.
    """

    threshold: Threshold | None = DEFAULT_THRESHOLD
    close_at_cap: bool = True


def seed_threshold(thresholds: DataFrame) -> DataFrame:
    """Return the threshold table, adding the default row only if the table is empty."""
    default_if_empty = (
        thresholds.agg(count("*").alias("rows"))
        .filter(col("rows") == 0)
        .select(DEFAULT_THRESHOLD.columns())
    )
    return thresholds.unionByName(default_if_empty)


def has_status(status: str) -> Column:
    """Check whether an auction has ``status``. The match is case- and whitespace-sensitive."""
    return col("auction_status") == status


def is_accepted() -> Column:
    """Check whether a request was accepted."""
    return col("outcome") == "ACCEPTED"


def error_code() -> Column:
    """Return the error code for a request's outcome, or null if it has none."""
    codes = create_map(*(lit(item) for pair in ERROR_CODES.items() for item in pair))
    return codes[col("outcome")]
