"""Rankings of resellers, cities and states.

Ties are broken by ascending id, state and city, so top-N results are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, min_by, rank, struct, when

from gavelpoint.functions.money import TOTAL, coalesce_zero, total
from gavelpoint.operators.markets.sales import (
    CITY_KEY,
    RESELLER,
    compute_market_gaps,
    merge_totals,
    get_address_registrations,
)
from gavelpoint.operators.relational import join_aggregate
from gavelpoint.sources.tables import Tables

# Top-N limits for reseller locations and candidate cities.
TOP_RESELLERS = 30
TOP_CANDIDATES = 10


def top_reseller_locations(registered_sales: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` store and city pairs by sales at registered addresses."""
    return (
        registered_sales.filter(col("channel") == RESELLER)
        .groupBy(col("entity_id").alias("store_id"), *CITY_KEY)
        .agg(total("sub_total").alias("total_sales"))
        .orderBy(desc("total_sales"), "store_id", "state", "city")
        .limit(limit)
    )


def with_store_names(locations: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store names to reseller locations and sort by sales descending."""
    return (
        locations.join(stores, col("store_id") == col("business_entity_id"))
        .select("store_id", "store_name", *CITY_KEY, "total_sales")
        .orderBy(desc("total_sales"), "store_id", "state", "city")
    )


def sum_locations_by_city(locations: DataFrame) -> DataFrame:
    """Sum reseller location sales by city and sort by the total descending."""
    return (
        locations.groupBy(*CITY_KEY)
        .agg(total("total_sales").alias("total_city_sales"))
        .orderBy(desc("total_city_sales"), "state", "city")
    )


def cities_by_sales(city_totals: DataFrame, sales_col: str) -> DataFrame:
    """Return cities with orders in a channel, sorted by its ``sales_col`` descending."""
    with_orders = city_totals.filter(col(sales_col).isNotNull())
    return with_orders.select(*CITY_KEY, sales_col).orderBy(
        desc(sales_col), "state", "city"
    )


def cities_by_gap(city_totals: DataFrame) -> DataFrame:
    """Return cities with online orders, sorted by market gap descending."""
    return compute_market_gaps(city_totals).orderBy(desc("market_gap"), "state", "city")


def top_cities_by_gap(
    city_totals: DataFrame, excluded: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` cities not in ``excluded`` by market gap, which may be negative."""
    return cities_by_gap(city_totals.join(excluded, CITY_KEY, "left_anti")).limit(limit)


def rank_states(totals: DataFrame, missing_as_zero: bool) -> DataFrame:
    """Rank states with online orders in each channel and sort by online sales descending.

    Unless ``missing_as_zero`` is set, states without reseller orders keep null reseller sales and
    tie for the last rank.
    """
    states = merge_totals(totals, "state").filter(col("online_sales").isNotNull())
    if missing_as_zero:
        states = states.withColumn("reseller_sales", coalesce_zero("reseller_sales"))
    ranks = {
        "online_rank": _state_rank(col("online_sales")),
        "reseller_rank": _state_rank(col("reseller_sales")),
    }
    return states.withColumns(ranks).orderBy(desc("online_sales"), "state")


def build_shortlist(city_totals: DataFrame) -> DataFrame:
    """Return each state's top city by online sales, with the state's ranks and reseller flag."""
    online = col("online_sales")
    return (
        city_totals.groupBy("state")
        .agg(
            min_by("city", when(online.isNotNull(), struct(-online, "city"))).alias(
                "city"
            ),
            F.max(online).alias("city_online_sales"),
            F.sum(online).alias("statewide_online"),
            F.sum("reseller_sales").alias("statewide_reseller"),
        )
        .filter(col("statewide_online").isNotNull())
        .select(
            "state",
            "city",
            "city_online_sales",
            _state_rank(col("statewide_online")).alias("online_rank"),
            _state_rank(coalesce_zero("statewide_reseller")).alias("reseller_rank"),
            col("statewide_reseller").isNotNull().alias("has_resellers"),
        )
        .orderBy("online_rank", "state")
    )


def gap_trend(yearly_totals: DataFrame) -> DataFrame:
    """Return yearly market gaps with their rank within the state and year-over-year change."""
    state_window = Window.partitionBy("state", "order_year").orderBy(desc("market_gap"))
    prior_year_window = (
        Window.partitionBy(*CITY_KEY).orderBy("order_year").rangeBetween(-1, -1)
    )
    yoy_change = col("market_gap") - first("market_gap").over(prior_year_window)
    return compute_market_gaps(yearly_totals).withColumns(
        {"state_rank": rank().over(state_window), "gap_change": yoy_change.cast(TOTAL)}
    )


def salesperson_credit_by_city(
    tables: Tables, country_code: str, limit: int
) -> DataFrame:
    """Return the top cities by sales, crediting each salesperson's orders to all their stores.

    Orders are pre-aggregated by salesperson to avoid a many-to-many join with stores.
    """
    territories = tables["sales_territory"].filter(
        col("country_region_code") == country_code
    )
    salesperson_totals = (
        tables["sales_order_header"]
        .join(territories, "territory_id", "left_semi")
        .groupBy("sales_person_id")
        .agg(F.sum("total_due").alias("credit"))
    )
    store_addresses = get_address_registrations(tables, tables["address"]).join(
        tables["sales_store"], col("entity_id") == col("business_entity_id")
    )
    return (
        join_aggregate(store_addresses, salesperson_totals, "sales_person_id")
        .groupBy("city", "state_province_id")
        .agg(total("credit").alias("total_by_city"))
        .orderBy(desc("total_by_city"), "state_province_id", "city")
        .limit(limit)
        .drop("state_province_id")
    )


def _state_rank(sales: Column) -> Column:
    """Rank by sales descending. The unpartitioned window only holds one country's states."""
    return rank().over(Window.orderBy(sales.desc_nulls_last()))
