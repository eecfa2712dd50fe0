"""Geospatial analysis of demand and resellers. City centres are mean address coordinates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    when,
    zeroifnull,
)

from gavelpoint.functions import geo
from gavelpoint.functions.money import coalesce_zero, total
from gavelpoint.operators import coverage, proximity
from gavelpoint.operators.markets.rankings import rank_states
from gavelpoint.operators.markets.sales import (
    ONLINE,
    CITY_KEY,
    compute_market_gaps,
    shipped_sales,
)
from gavelpoint.operators.relational import (
    first_per_key,
    join_aggregate,
    create_small_df,
    union_all,
)
from gavelpoint.session import checkpoint, checkpoint_all
from gavelpoint.sources.tables import Tables


@dataclass(frozen=True)
class SitingPolicy:
    """Thresholds for the minimum drive time from resellers and for strong state markets.

    City centres are not on the road network, so driving distance is estimated as ``detour`` times
    the great-circle distance.
    """

    min_drive_minutes: float = 60.0
    detour: float = 1.3
    speed_kmh: float = 65.0
    strong_states: int = 10


def compute_city_centres(addresses: DataFrame) -> DataFrame:
    """Compute the ``centre`` and a unique ``site_id`` for each city with geocoded addresses."""
    return (
        addresses.filter(geo.has_coordinates())
        .groupBy(*CITY_KEY)
        .agg(
            F.min("address_id").alias("site_id"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
        )
        .select(*CITY_KEY, "site_id", geo.point().alias("centre"))
    )


def get_store_registrations(tables: Tables) -> DataFrame:
    """Return the address registrations that belong to a known store."""
    return tables["business_entity_address"].join(
        tables["sales_store"], "business_entity_id", "left_semi"
    )


def get_store_points(tables: Tables) -> DataFrame:
    """Return geocoded store addresses worldwide as ``store_id``, address ``id`` and ``point``."""
    return (
        get_store_registrations(tables)
        .join(tables["address"].filter(geo.has_coordinates()), "address_id")
        .select(
            col("business_entity_id").alias("store_id"),
            col("address_id").alias("id"),
            geo.point().alias("point"),
        )
    )


def get_demand_points(tables: Tables) -> DataFrame:
    """Aggregate online ``orders`` and ``sales`` by ship-to ``point`` across all countries."""
    return (
        shipped_sales(tables, tables["address"].filter(geo.has_coordinates()), [ONLINE])
        .groupBy("latitude", "longitude")
        .agg(F.sum("order_count").alias("orders"), F.sum("sub_total").alias("sales"))
        .select(geo.point().alias("point"), "orders", "sales")
    )


def with_nearest_store(
    cities: DataFrame, centres: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add ``nearest_address_id`` and ``distance_km`` for the store nearest each city centre."""
    query_points = centres.withColumnRenamed("centre", "point")
    nearest_stores = proximity.find_nearest(query_points, CITY_KEY, stores).select(
        *CITY_KEY, col("id").alias("nearest_address_id"), "distance_km"
    )
    return cities.join(nearest_stores, CITY_KEY, "left")


def exclude_near_hubs(
    centres: DataFrame, hubs: DataFrame, distance_km: float
) -> DataFrame:
    """Exclude city centres within ``distance_km`` of a hub's centre. Assumes ``hubs`` is small."""
    cell_size = geo.cell_size_for_radius(distance_km)
    hub_centres = centres.join(hubs, CITY_KEY, "left_semi").select(
        col("centre").alias("hub")
    )
    hub_cells = proximity.explode_neighbour_cells(
        hub_centres, geo.grid_cell("hub", cell_size), geo.cell_offsets(1)
    )
    is_near_hub = (geo.grid_cell("centre", cell_size) == col("cell")) & (
        geo.distance_km("centre", "hub") <= distance_km
    )
    return centres.join(hub_cells, is_near_hub, "left_anti")


def compute_catchments(
    centres: DataFrame, demand: DataFrame, radius_km: float
) -> DataFrame:
    """Sum online orders and sales within ``radius_km`` of each city centre."""
    centres, demand = checkpoint_all(centres, demand)
    catchment_totals = coverage.sum_within_radius(
        centres, demand, ["orders", "sales"], radius_km
    )
    return centres.join(catchment_totals, "site_id", "left").select(
        *CITY_KEY,
        zeroifnull("orders").alias("catchment_orders"),
        coalesce_zero("sales").alias("catchment_sales"),
    )


def split_sales_by_store_proximity(
    online_sales: DataFrame, stores: DataFrame, radius_km: float
) -> DataFrame:
    """Split each city's online sales by whether a store is within ``radius_km`` of the address."""
    demand = checkpoint(
        online_sales.groupBy(*CITY_KEY, "latitude", "longitude").agg(
            F.sum("sub_total").alias("sales")
        )
    )
    geocoded = demand.filter(geo.has_coordinates()).withColumn("point", geo.point())
    flagged = proximity.with_proximity_flag(geocoded, "is_served", stores, radius_km)
    is_served = col("is_served")
    return (
        union_all([flagged, demand.filter(~geo.has_coordinates())])
        .groupBy(*CITY_KEY)
        .agg(
            total("sales", is_served).alias("served_sales"),
            total("sales", ~is_served).alias("unserved_sales"),
            total("sales", is_served.isNull()).alias("unlocated_sales"),
        )
    )


def cluster_store_hubs(stores: DataFrame, radius_km: float) -> DataFrame:
    """Cluster store addresses into hubs: connected components with edges up to ``radius_km``."""
    members = proximity.cluster_by_distance(checkpoint(stores), radius_km).select(
        "store_id", col("id").alias("address_id"), col("group_id").alias("hub_id")
    )
    hub_sizes = members.groupBy("hub_id").agg(
        count_distinct("address_id").alias("hub_addresses"),
        count_distinct("store_id").alias("hub_stores"),
    )
    addresses = members.select("address_id", "hub_id").distinct()
    return join_aggregate(addresses, hub_sizes, "hub_id").select(
        "address_id", "hub_id", "hub_addresses", "hub_stores"
    )


def exclude_cities_with_stores(
    centres: DataFrame, addresses: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Exclude cities that have a registered store address, whether or not it is geocoded."""
    store_cities = (
        addresses.join(registrations, "address_id", "left_semi")
        .select(CITY_KEY)
        .distinct()
    )
    return centres.join(store_cities, CITY_KEY, "left_anti")


def select_best_sites(
    candidates: DataFrame, demand: DataFrame, radius_km: float, max_sites: int
) -> DataFrame:
    """Select sites greedily, each time picking the one that adds the most uncovered sales."""
    candidates, demand = checkpoint_all(candidates, demand)
    selected = coverage.greedy_max_coverage(
        candidates, demand, "sales", radius_km, max_sites, ["state", "city"]
    )
    rows = [
        (rank, site.city, site.state, site.sales)
        for rank, site in enumerate(selected, 1)
    ]
    schema = "pick_number int, city string, state string, added_sales decimal(38,4)"
    return create_small_df(candidates.sparkSession, rows, schema)


def recommend_sites(
    city_totals: DataFrame,
    centres: DataFrame,
    stores: DataFrame,
    store_states: DataFrame,
    policy: SitingPolicy,
) -> DataFrame:
    """Recommend one city per market type (``strong`` and ``unserved``), where candidates exist.

    A state is unserved if it has no registered stores, and strong if it has stores and is a top
    state by online sales. The recommended city has the largest market gap among those that meet
    the minimum drive time from every store. If none qualifies, the farthest city is returned with
    ``far_enough`` set to false.
    """
    city_totals = checkpoint(city_totals)
    served_states = store_states.select(
        "state", lit(True).alias("has_stores")
    ).distinct()
    market_type = when(col("has_stores").isNull(), "unserved").when(
        col("online_rank") <= policy.strong_states, "strong"
    )
    markets = (
        rank_states(city_totals, missing_as_zero=True)
        .join(served_states, "state", "left")
        .select("state", market_type.alias("market"), "online_rank", "reseller_rank")
        .dropna(subset="market")
    )
    cities = (
        compute_market_gaps(city_totals)
        .filter(col("market_gap") > 0)
        .join(markets, "state")
        .join(centres, CITY_KEY, "left_semi")
    )
    drive_minutes = col("distance_km") * (policy.detour / policy.speed_kmh * 60)
    is_far_enough = coalesce(drive_minutes >= policy.min_drive_minutes, lit(True))
    candidates = with_nearest_store(cities, centres, stores).select(
        "market",
        *CITY_KEY,
        "online_sales",
        "reseller_sales",
        "market_gap",
        "online_rank",
        "reseller_rank",
        col("distance_km").alias("nearest_reseller_km"),
        drive_minutes.alias("drive_minutes"),
        is_far_enough.alias("far_enough"),
    )
    shortfall = greatest(policy.min_drive_minutes - col("drive_minutes"), lit(0.0))
    sort_keys = [shortfall, -col("market_gap"), "state", "city"]
    return first_per_key(candidates, "market", *sort_keys).orderBy("market")
