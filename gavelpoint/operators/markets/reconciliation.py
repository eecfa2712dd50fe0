"""Reconciliation checks for sales that the reports omit, double-count or split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from gavelpoint.functions.money import TOTAL, coalesce_zero, total
from gavelpoint.functions.text import normalize_text
from gavelpoint.operators.markets.sales import (
    INDIVIDUAL,
    CITY_KEY,
    RESELLER,
    get_channel_accounts,
    merge_totals,
    aggregate_orders,
)
from gavelpoint.operators.relational import join_aggregate, union_all
from gavelpoint.sources.tables import Tables

UNKNOWN_COUNTRY = "(unknown)"


def coverage_by_country(tables: Tables) -> DataFrame:
    """Aggregate all orders by ship-to country and channel coverage: both, one or neither."""
    account_flags = (
        union_all(
            get_channel_accounts(tables, channel) for channel in (INDIVIDUAL, RESELLER)
        )
        .groupBy("customer_id")
        .agg(
            bool_or(col("channel") == INDIVIDUAL).alias("is_individual"),
            bool_or(col("channel") == RESELLER).alias("is_reseller"),
        )
    )
    is_online = col("is_individual") & col("online_order_flag")
    coverage = (
        when(is_online & col("is_reseller"), "both")
        .when(is_online, "online_only")
        .when(col("is_reseller"), "reseller_only")
        .otherwise("neither")
    )
    addresses = tables["address"].join(tables["state_province"], "state_province_id")
    country = coalesce("country_name", lit(UNKNOWN_COUNTRY))
    return (
        join_aggregate(
            aggregate_orders(tables["sales_order_header"]),
            account_flags,
            "customer_id",
            "left",
        )
        .join(addresses, col("ship_to_address_id") == col("address_id"), "left")
        .groupBy(country.alias("country"), coverage.alias("coverage"))
        .agg(
            F.sum("order_count").alias("order_count"),
            total("sub_total").alias("total_sales"),
        )
    )


def compare_definitions(draft_totals: DataFrame, final_totals: DataFrame) -> DataFrame:
    """Return each city's draft and final channel totals, and the change in its market gap."""
    draft, final = (
        totals.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("online_sales", "reseller_sales")}
        )
        for prefix, totals in (("draft", draft_totals), ("final", final_totals))
    )
    joined = draft.join(final, CITY_KEY, "full")
    amounts = {
        name: coalesce_zero(name) for name in joined.columns if name not in CITY_KEY
    }
    draft_gap = col("draft_online_sales") - col("draft_reseller_sales")
    final_gap = col("final_online_sales") - col("final_reseller_sales")
    return joined.withColumns(amounts).withColumn(
        "gap_change", (final_gap - draft_gap).cast(TOTAL)
    )


def find_spelling_variants(addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """Find city spellings that differ only in case, whitespace or the encoding of accents.

    Addresses are aggregated to one row per spelling before text normalisation.
    """
    sales_by_address = orders.groupBy(
        col("ship_to_address_id").alias("address_id")
    ).agg(F.sum("sub_total").alias("sub_total"))
    spellings = (
        addresses.join(sales_by_address, "address_id", "left")
        .groupBy("state_province_id", "city")
        .agg(
            count("*").alias("address_count"), total("sub_total").alias("shipped_sales")
        )
    )
    return (
        _with_canonical_spelling(spellings, "state_province_id")
        .filter(col("variants") > 1)
        .select(
            "state_province_id",
            "city",
            "main_spelling",
            "address_count",
            "shipped_sales",
        )
    )


def merge_spelling_variants(city_totals: DataFrame, addresses: DataFrame) -> DataFrame:
    """Merge each city's channel totals under its most frequent spelling within the state."""
    spellings = addresses.groupBy(*CITY_KEY).agg(count("*").alias("address_count"))
    joined = city_totals.join(_with_canonical_spelling(spellings, "state"), CITY_KEY)
    return merge_totals(joined.withColumn("city", col("main_spelling")), *CITY_KEY)


def _with_canonical_spelling(spellings: DataFrame, state_col: str) -> DataFrame:
    window = Window.partitionBy(state_col, "spelling_key")
    most_frequent = min_by("city", struct(-col("address_count"), "city"))
    return spellings.withColumn("spelling_key", normalize_text("city")).withColumns(
        {
            "main_spelling": most_frequent.over(window),
            "variants": count("*").over(window),
        }
    )
