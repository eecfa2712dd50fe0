"""Data quality checks for table schemas, constraints and auction business rules."""

from pyspark.sql import DataFrame, SparkSession

from gavelpoint.operators import constraints
from gavelpoint.operators.auctions import audits
from gavelpoint.operators.auctions.catalogue import get_auction_products
from gavelpoint.operators.auctions.requests import missing_argument_conditions
from gavelpoint.operators.auctions.rules import (
    STORED_THRESHOLD,
    Stored,
    Threshold,
    require_threshold,
    get_effective_thresholds,
)
from gavelpoint.operators.relational import labelled_union
from gavelpoint.sources.output import OutputFolder, open_tables
from gavelpoint.sources.schemas import RETAIL_TABLES

PRIMARY_KEYS = {
    "product": "product_id",
    "auction": "auction_id",
    "bid": "bid_id",
    "auction_request": "request_id",
}
REQUIRED_COLUMNS = {
    "auction": ("product_id", "initial_bid_price", "auction_status", "listed_date"),
    "bid": ("auction_id", "customer_id", "bid_amount", "bid_date"),
}


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-column row and null counts for the catalogue, customer, address and order tables.

    Raises ``SchemaError`` with the table and column name if one is missing or has the wrong type.
    """
    tables = OutputFolder(spark, folder).inputs
    tables.verify(*RETAIL_TABLES)
    profiles = {
        name: constraints.profile_columns(tables[name]) for name in RETAIL_TABLES
    }
    return labelled_union("table_name", profiles)


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in required auction and bid columns, and missing request arguments."""
    tables = open_tables(spark, folder)
    violations = {
        name: constraints.find_nulls(tables[name], PRIMARY_KEYS[name], required_cols)
        for name, required_cols in REQUIRED_COLUMNS.items()
    }
    violations["auction_request"] = constraints.find_missing_values(
        tables["auction_request"], "request_id", missing_argument_conditions()
    ).distinct()
    return labelled_union("table_name", violations)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary key values."""
    tables = open_tables(spark, folder)
    violations = {
        name: constraints.find_duplicate_keys(tables[name], key)
        for name, key in PRIMARY_KEYS.items()
    }
    return labelled_union("table_name", violations)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find auctions and bids whose foreign keys match no eligible product, customer or auction."""
    tables = open_tables(spark, folder)
    parent_tables = get_auction_products(tables), tables["sales_customer"]
    return audits.find_foreign_key_violations(
        tables["auction"], tables["bid"], *parent_tables
    )


def duplicate_active_auctions(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with more than one active auction."""
    return audits.find_products_with_multiple_active_auctions(
        open_tables(spark, folder)["auction"]
    )


def audit_auctions(
    spark: SparkSession, folder: str, threshold: Threshold | Stored = STORED_THRESHOLD
) -> DataFrame:
    """Find auctions that violate the business rules.

    Flags auctions that have a zero opening price, no valid next bid or an unknown status, or are
    still active at the price cap. Reports ``threshold_not_unique`` if multiple thresholds are
    stored and ``threshold_missing`` if there are none.
    """
    tables = open_tables(spark, folder)
    thresholds = get_effective_thresholds(tables, threshold)
    products = get_auction_products(tables)
    return audits.find_auction_violations(
        tables["auction"], tables["bid"], products, thresholds
    )


def audit_bids(
    spark: SparkSession, folder: str, threshold: Threshold | Stored = STORED_THRESHOLD
) -> DataFrame:
    """Find stored bids that should have been rejected as below the minimum or past expiry."""
    tables = open_tables(spark, folder)
    effective_threshold = require_threshold(tables, threshold)
    return audits.find_bid_violations(
        tables["bid"], tables["auction"], effective_threshold
    )


def audit_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Find settlements that are inconsistent with the stored bids, such as an incorrect winner."""
    tables = open_tables(spark, folder)
    return audits.find_settlement_violations(tables["auction"], tables["bid"])
