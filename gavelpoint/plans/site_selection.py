"""Geospatial reports that compare demand with reseller coverage across city and state borders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gavelpoint.functions import geo
from gavelpoint.operators.clustering import weighted_kmeans
from gavelpoint.operators.markets import rankings, reach
from gavelpoint.operators.markets.rankings import TOP_CANDIDATES, TOP_RESELLERS
from gavelpoint.operators.markets.reach import SitingPolicy
from gavelpoint.operators.markets.sales import (
    HOME_COUNTRY,
    ONLINE,
    CITY_KEY,
    RESELLER,
    sum_by_channel,
    get_addresses,
    registered_sales,
    shipped_sales,
)
from gavelpoint.operators.markets.trade_areas import compute_trade_areas
from gavelpoint.sources.output import open_tables

# Default distances in km: a new store's catchment radius, a reseller's service radius, and the
# maximum distance between neighbouring stores in a hub.
STORE_REACH_KM = 50.0
SERVICE_KM = 25.0
HUB_HOP_KM = 10.0
# Exclusive upper bound on a customer's drive time within a reseller's trade area.
TRADE_AREA_SECONDS = 3600


def nearest_reseller(
    spark: SparkSession, folder: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the distance from each city with online demand to the nearest store in any country."""
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    totals = sum_by_channel(shipped_sales(tables, addresses, [ONLINE]), *CITY_KEY)
    return reach.with_nearest_store(
        totals.drop("reseller_sales"),
        reach.compute_city_centres(addresses),
        reach.get_store_points(tables),
    )


def conflict_free_candidates(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    distance_km: float = STORE_REACH_KM,
    reseller_limit: int = TOP_RESELLERS,
    limit: int = TOP_CANDIDATES,
) -> DataFrame:
    """Return the top cities by market gap that are more than ``distance_km`` from top resellers."""
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    reseller_sales = registered_sales(tables, addresses, [RESELLER])
    hubs = rankings.top_reseller_locations(reseller_sales, reseller_limit)
    candidates = reach.exclude_near_hubs(
        reach.compute_city_centres(addresses), hubs, distance_km
    )
    totals = sum_by_channel(shipped_sales(tables, addresses), *CITY_KEY).join(
        candidates, CITY_KEY
    )
    return rankings.cities_by_gap(totals).limit(limit).select(*CITY_KEY, "market_gap")


def catchment_demand(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    radius_km: float = STORE_REACH_KM,
) -> DataFrame:
    """Return the online demand within ``radius_km`` of each city centre. Catchments can overlap."""
    tables = open_tables(spark, folder)
    centres = reach.compute_city_centres(get_addresses(tables, country))
    return reach.compute_catchments(centres, reach.get_demand_points(tables), radius_km)


def unserved_demand(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    radius_km: float = SERVICE_KM,
) -> DataFrame:
    """Split each city's online sales by whether the shipping address has a reseller nearby."""
    tables = open_tables(spark, folder)
    online_sales = shipped_sales(tables, get_addresses(tables, country), [ONLINE])
    return reach.split_sales_by_store_proximity(
        online_sales, reach.get_store_points(tables), radius_km
    )


def reseller_hubs(
    spark: SparkSession, folder: str, radius_km: float = HUB_HOP_KM
) -> DataFrame:
    """Cluster neighbouring store addresses into hubs where a new store would face competition."""
    return reach.cluster_store_hubs(
        reach.get_store_points(open_tables(spark, folder)), radius_km
    )


def reseller_trade_areas(
    spark: SparkSession, folder: str, limit_seconds: int = TRADE_AREA_SECONDS
) -> DataFrame:
    """Return each reseller's own sales and the online demand in its drive-time trade area.

    Shows which resellers a new store would compete with, and for how much demand. Each order is
    assigned to the store with the shortest drive time under ``limit_seconds``, with ties broken by
    the lowest store ID.
    """
    return compute_trade_areas(open_tables(spark, folder), limit_seconds)


def choose_store_sites(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    radius_km: float = STORE_REACH_KM,
    limit: int = TOP_CANDIDATES,
) -> DataFrame:
    """Greedily select cities without a store, adding the most uncovered demand at each step."""
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    centres = reach.compute_city_centres(addresses)
    candidates = reach.exclude_cities_with_stores(
        centres, addresses, reach.get_store_registrations(tables)
    )
    return reach.select_best_sites(
        candidates, reach.get_demand_points(tables), radius_km, limit
    )


def demand_centres(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    centres: int = 10,
    passes: int = 10,
) -> DataFrame:
    """Compute geographic centroids of online demand using sales-weighted k-means on addresses."""
    tables = open_tables(spark, folder)
    points = (
        shipped_sales(
            tables,
            get_addresses(tables, country).filter(geo.has_coordinates()),
            [ONLINE],
        )
        .groupBy(col("address_id").alias("id"), "latitude", "longitude")
        .agg(F.sum("sub_total").alias("weight"))
        .filter(col("weight") > 0)
    )
    column_mapping = {"points": "address_count", "weight": "online_sales"}
    return weighted_kmeans(points, centres, passes).withColumnsRenamed(column_mapping)


def site_recommendation(
    spark: SparkSession,
    folder: str,
    country: str = HOME_COUNTRY,
    min_drive_minutes: float = SitingPolicy.min_drive_minutes,
    strong_states: int = SitingPolicy.strong_states,
) -> DataFrame:
    """Recommend two cities away from resellers: one in a strong market, one in an unserved market.

    Drive time is estimated from the great-circle distance.
    """
    tables = open_tables(spark, folder)
    addresses = get_addresses(tables, country)
    return reach.recommend_sites(
        sum_by_channel(shipped_sales(tables, addresses), *CITY_KEY),
        reach.compute_city_centres(addresses),
        reach.get_store_points(tables),
        addresses.join(reach.get_store_registrations(tables), "address_id"),
        SitingPolicy(min_drive_minutes=min_drive_minutes, strong_states=strong_states),
    )
