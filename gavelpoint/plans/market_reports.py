"""Sales reports by city and state for store site selection.

The ``*_registered`` and reseller reports use the draft study's definitions: demand includes all
orders by individuals, and each order is attributed to every registered address. The others use the
final report's definitions: demand includes only online orders, and each order is attributed once,
to its shipping address.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from gavelpoint.functions.times import utc_date
from gavelpoint.operators.markets import rankings, reconciliation
from gavelpoint.operators.markets.auction_demand import online_and_auction_sales
from gavelpoint.operators.markets.rankings import TOP_CANDIDATES, TOP_RESELLERS
from gavelpoint.operators.markets.sales import (
    HOME_COUNTRY,
    HOME_COUNTRY_CODE,
    INDIVIDUAL,
    ONLINE,
    CITY_KEY,
    RESELLER,
    attribute_orders,
    sum_by_channel,
    aggregate_orders,
    get_addresses,
    registered_sales,
    shipped_sales,
)
from gavelpoint.sources.output import open_tables

# Defaults for the single-state reports: a strong market and a market without resellers.
GAP_STATE = "Oregon"
DEMAND_STATE = "Maryland"
TOP_CITIES = 30


def attribute_sales(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Attribute orders to a channel, store or person, city and state under both definitions."""
    tables = open_tables(spark, folder)
    return attribute_orders(tables, get_addresses(tables, country))


def top_resellers(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    limit: int = TOP_RESELLERS,
) -> DataFrame:
    """Return the top reseller locations by sales. A store can appear once per location."""
    tables = open_tables(spark, folder)
    sales = registered_sales(tables, get_addresses(tables, country), [RESELLER])
    top_locations = rankings.top_reseller_locations(sales, limit)
    return rankings.with_store_names(top_locations, tables["sales_store"])


def top_reseller_cities(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    limit: int = TOP_RESELLERS,
) -> DataFrame:
    """Sum the top reseller locations' sales by city to identify cities to exclude."""
    tables = open_tables(spark, folder)
    sales = registered_sales(tables, get_addresses(tables, country), [RESELLER])
    return rankings.sum_locations_by_city(rankings.top_reseller_locations(sales, limit))


def online_sales_by_city(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return sales to individuals by registered city, in descending order."""
    tables = open_tables(spark, folder)
    sales = registered_sales(tables, get_addresses(tables, country), [INDIVIDUAL])
    return rankings.cities_by_sales(sum_by_channel(sales, *CITY_KEY), "online_sales")


def reseller_sales_by_city(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return reseller sales by registered store city, in descending order."""
    tables = open_tables(spark, folder)
    sales = registered_sales(tables, get_addresses(tables, country), [RESELLER])
    return rankings.cities_by_sales(sum_by_channel(sales, *CITY_KEY), "reseller_sales")


def store_candidates(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    reseller_limit: int = TOP_RESELLERS,
    limit: int = TOP_CANDIDATES,
) -> DataFrame:
    """Return the top candidate cities by draft market gap, excluding top resellers' cities."""
    tables = open_tables(spark, folder)
    sales = registered_sales(tables, get_addresses(tables, country))
    excluded_locations = rankings.top_reseller_locations(sales, reseller_limit)
    return rankings.top_cities_by_gap(
        sum_by_channel(sales, *CITY_KEY), excluded_locations, limit
    )


def store_candidates_final(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    reseller_limit: int = TOP_RESELLERS,
    limit: int = TOP_CANDIDATES,
) -> DataFrame:
    """Return the top candidate cities by final market gap, excluding top resellers' cities."""
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    reseller_sales = registered_sales(tables, addresses, [RESELLER])
    excluded_locations = rankings.top_reseller_locations(reseller_sales, reseller_limit)
    totals = sum_by_channel(shipped_sales(tables, addresses), *CITY_KEY)
    return rankings.top_cities_by_gap(totals, excluded_locations, limit)


def state_ranking(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Rank states by online sales and by reseller sales, treating missing reseller sales as 0."""
    tables = open_tables(spark, folder)
    totals = sum_by_channel(
        shipped_sales(tables, get_addresses(tables, country)), "state"
    )
    return rankings.rank_states(totals, missing_as_zero=True)


def state_ranking_registered(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Rank states using the draft definitions. Missing reseller sales stay null and rank last."""
    tables = open_tables(spark, folder)
    totals = sum_by_channel(
        registered_sales(tables, get_addresses(tables, country)), "state"
    )
    return rankings.rank_states(totals, missing_as_zero=False)


def market_gap(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    state: str = GAP_STATE,
) -> DataFrame:
    """Return online minus reseller sales for each city in ``state``, in descending order."""
    tables = open_tables(spark, folder)
    sales = shipped_sales(tables, get_addresses(tables, country, state))
    return rankings.cities_by_gap(sum_by_channel(sales, *CITY_KEY)).drop("state")


def market_gap_registered(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    state: str = GAP_STATE,
) -> DataFrame:
    """Return the draft market gap for each city in ``state``, in descending order."""
    tables = open_tables(spark, folder)
    sales = registered_sales(tables, get_addresses(tables, country, state))
    return rankings.cities_by_gap(sum_by_channel(sales, *CITY_KEY)).drop("state")


def city_demand(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    state: str = DEMAND_STATE,
) -> DataFrame:
    """Return online sales for each city in ``state``, in descending order."""
    tables = open_tables(spark, folder)
    sales = shipped_sales(tables, get_addresses(tables, country, state), [ONLINE])
    return rankings.cities_by_sales(
        sum_by_channel(sales, *CITY_KEY), "online_sales"
    ).drop("state")


def city_demand_registered(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    state: str = DEMAND_STATE,
) -> DataFrame:
    """Return sales to individuals by registered city in ``state``, in descending order."""
    tables = open_tables(spark, folder)
    sales = registered_sales(
        tables, get_addresses(tables, country, state), [INDIVIDUAL]
    )
    return rankings.cities_by_sales(
        sum_by_channel(sales, *CITY_KEY), "online_sales"
    ).drop("state")


def territory_city_sales(
    spark: SparkSession,
    folder: str,
    country_code: str = HOME_COUNTRY_CODE,
    limit: int = TOP_CITIES,
) -> DataFrame:
    """Return the top cities by total due in a country's territories, attributed by salesperson.

    The join fans each order out to every address of every store with the same salesperson, so the
    totals far exceed revenue. Use ``reseller_sales_by_city`` for actual store purchases by city.
    """
    return rankings.salesperson_credit_by_city(
        open_tables(spark, folder), country_code, limit
    )


def site_shortlist(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return each state's top city by online sales, with the state's ranks and reseller flag."""
    tables = open_tables(spark, folder)
    sales = shipped_sales(tables, get_addresses(tables, country))
    return rankings.build_shortlist(sum_by_channel(sales, *CITY_KEY))


def market_gap_trend(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return each city's yearly market gap and in-state rank, to show whether a lead persists."""
    tables = open_tables(spark, folder)
    order_year = year(utc_date("order_date")).alias("order_year")
    orders = aggregate_orders(tables["sales_order_header"], order_year)
    sales = shipped_sales(tables, get_addresses(tables, country), orders=orders)
    return rankings.gap_trend(sum_by_channel(sales, *CITY_KEY, "order_year"))


def auction_demand_by_city(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return online sales per city, with auction revenue as a second demand signal."""
    tables = open_tables(spark, folder)
    return online_and_auction_sales(tables, get_addresses(tables, country))


def channel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Break down total revenue by channel: online only, reseller only, both or neither."""
    return reconciliation.coverage_by_country(open_tables(spark, folder))


def compare_sales_definitions(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Compare each city's sales and market gap under the draft and final definitions."""
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    return reconciliation.compare_definitions(
        sum_by_channel(registered_sales(tables, addresses), *CITY_KEY),
        sum_by_channel(shipped_sales(tables, addresses), *CITY_KEY),
    )


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that split a city's sales across multiple rows in other reports."""
    tables = open_tables(spark, folder)
    return reconciliation.find_spelling_variants(
        tables["address"], tables["sales_order_header"]
    )


def market_gap_merged_spellings(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return each city's market gap in descending order, after merging spelling variants.

    Other reports understate a city's competition when a reseller's address uses a variant spelling.
    """
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    totals = sum_by_channel(shipped_sales(tables, addresses), *CITY_KEY)
    return rankings.cities_by_gap(
        reconciliation.merge_spelling_variants(totals, addresses)
    )
