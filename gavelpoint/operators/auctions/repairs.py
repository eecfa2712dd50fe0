"""Repair auctions and bids that violate constraints which file-based storage cannot enforce."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gavelpoint.functions.times import timestamp_literal
from gavelpoint.operators.auctions.audits import (
    find_foreign_key_violations,
    find_products_with_multiple_active_auctions,
)
from gavelpoint.operators.auctions.lookups import (
    bids_on,
    get_active_auction_ids,
    get_top_bids,
)
from gavelpoint.operators.auctions.rules import (
    ACTIVE,
    CANCELLED,
    EXPIRED,
    SOLD,
    has_status,
)
from gavelpoint.operators.constraints import ConstraintError, with_foreign_key_violation
from gavelpoint.operators.relational import join_aggregate
from gavelpoint.session import checkpoint, run_concurrently


@dataclass(frozen=True)
class RepairResult:
    """The repaired tables, and the rows removed from them with their ``broken_constraint``."""

    auctions: DataFrame
    bids: DataFrame
    removed_auctions: DataFrame
    removed_bids: DataFrame


def repair_tables(
    auctions: DataFrame,
    bids: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    now: datetime,
) -> RepairResult:
    """Remove orphans, cancel all but each product's latest active auction, and recompute results.

    Raises ``ConstraintError`` if the repaired tables still violate a constraint.
    """
    auctions, removed_auctions = _split_valid_invalid(
        with_foreign_key_violation(auctions, product_id=products)
    )
    bids, removed_bids = _split_valid_invalid(
        with_foreign_key_violation(bids, auction_id=auctions, customer_id=customers)
    )
    auctions = checkpoint(_correct_auctions(auctions, bids, now))
    checks = find_foreign_key_violations(
        auctions, bids, products, customers
    ), find_products_with_multiple_active_auctions(auctions)
    for violation in filter(
        None,
        run_concurrently(auctions.sparkSession, *(check.first for check in checks)),
    ):
        raise ConstraintError(
            f"the repaired tables still break a constraint: {violation.asDict()}"
        )
    return RepairResult(auctions, bids, removed_auctions, removed_bids)


def _split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = checkpoint(df)
    is_valid = col("broken_constraint").isNull()
    return df.filter(is_valid).drop("broken_constraint"), df.filter(~is_valid)


def _correct_auctions(auctions: DataFrame, bids: DataFrame, now: datetime) -> DataFrame:
    is_settled = has_status(SOLD) | has_status(EXPIRED)
    latest_active_ids = get_active_auction_ids(auctions).withColumnRenamed(
        "auction_id", "newest_id"
    )
    winning_bids = get_top_bids(
        bids_on(bids.drop("bid_date"), auctions.filter(is_settled))
    )
    status = (
        when(has_status(ACTIVE) & (col("auction_id") < col("newest_id")), CANCELLED)
        .when(col("bid_id").isNotNull(), SOLD)
        .when(is_settled, EXPIRED)
        .otherwise(col("auction_status"))
    )
    winner = col("customer_id")
    is_unchanged = (status == col("auction_status")) & winner.eqNullSafe(
        col("winning_customer_id")
    )
    corrections = {
        "auction_status": status,
        "winning_customer_id": winner,
        "updated_date": when(is_unchanged, col("updated_date")).otherwise(
            timestamp_literal(now)
        ),
    }
    return (
        join_aggregate(auctions, latest_active_ids, "product_id", "left")
        .join(winning_bids, "auction_id", "left")
        .withColumns(corrections)
        .select(auctions.columns)
    )
