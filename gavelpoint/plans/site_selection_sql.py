"""DuckDB SQL equivalents of the geospatial reports with default arguments.

Distances are computed by brute force over all pairs.
"""

from gavelpoint.plans.market_reports_sql import SALES, sales_gaps_sql

# Shared CTEs for city centres, store addresses and geocoded online orders.
MAP = f"""{SALES},
centre AS (
    SELECT city, state, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM place WHERE latitude + longitude IS NOT NULL GROUP BY ALL
),
store_link AS (
    SELECT business_entity_id AS store_id, address_id
    FROM business_entity_address SEMI JOIN sales_store USING (business_entity_id)
),
store_address AS (
    SELECT * FROM address SEMI JOIN store_link USING (address_id)
    WHERE latitude + longitude IS NOT NULL
),
demand AS (
    SELECT address_id, latitude, longitude, count(*) AS orders, sum(sub_total) AS sales
    FROM online_order JOIN address ON address_id = ship_to_address_id
    WHERE latitude + longitude IS NOT NULL GROUP BY ALL
)"""

# Haversine distance in km between the rows aliased as a and b.
DISTANCE = """(2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))"""

NEAREST_RESELLER = f"""WITH {MAP},
nearest AS (
    SELECT a.city, a.state, b.address_id AS nearest_address_id, {DISTANCE} AS distance_km
    FROM centre a, store_address b
    QUALIFY row_number() OVER (PARTITION BY a.city, a.state ORDER BY distance_km, b.address_id) = 1
)
SELECT city, state, online_sales, nearest_address_id, distance_km
FROM ({sales_gaps_sql("shipped")}) LEFT JOIN nearest USING (city, state)"""

CONFLICT_FREE_CANDIDATES = f"""WITH {MAP},
hub AS (SELECT * FROM centre SEMI JOIN top_location USING (city, state))
SELECT city, state, market_gap FROM ({sales_gaps_sql("shipped")}) JOIN centre a USING (city, state)
WHERE NOT EXISTS (FROM hub b WHERE {DISTANCE} <= 50)
ORDER BY market_gap DESC, state, city LIMIT 10"""

CATCHMENT_DEMAND = f"""WITH {MAP}
SELECT city, state, coalesce(sum(orders), 0)::BIGINT AS catchment_orders,
    coalesce(sum(sales), 0) AS catchment_sales
FROM centre a LEFT JOIN demand b ON {DISTANCE} <= 50 GROUP BY ALL"""

UNSERVED_DEMAND = f"""WITH {MAP},
service AS (
    SELECT address_id, EXISTS (FROM store_address b WHERE {DISTANCE} <= 25) AS served FROM demand a
)
SELECT city, state,
    coalesce(sum(sub_total) FILTER (served), 0) AS served_sales,
    coalesce(sum(sub_total) FILTER (NOT served), 0) AS unserved_sales,
    coalesce(sum(sub_total) FILTER (served IS NULL), 0) AS unlocated_sales
FROM shipped LEFT JOIN service USING (address_id) WHERE channel = 'online' GROUP BY ALL"""

RESELLER_HUBS = f"""WITH RECURSIVE {MAP},
hop AS (
    SELECT a.address_id, b.address_id AS neighbour_id
    FROM store_address a JOIN store_address b ON {DISTANCE} <= 10
),
reachable AS (
    SELECT address_id, address_id AS origin_id FROM store_address
    UNION SELECT neighbour_id, origin_id FROM reachable JOIN hop USING (address_id)
    WHERE origin_id < neighbour_id
),
member AS (SELECT address_id, min(origin_id) AS hub_id FROM reachable GROUP BY ALL),
hub AS (
    SELECT hub_id, count(DISTINCT address_id) AS hub_addresses,
        count(DISTINCT store_id) AS hub_stores
    FROM member JOIN store_link USING (address_id) GROUP BY ALL
)
SELECT * FROM member JOIN hub USING (hub_id)"""

RESELLER_TRADE_AREAS = f"""WITH RECURSIVE {MAP},
road AS (
    SELECT from_junction_id AS here, to_junction_id AS there, drive_seconds FROM road_segment
    UNION ALL
    SELECT to_junction_id, from_junction_id, drive_seconds FROM road_segment WHERE NOT one_way
),
drive(junction_id, best) USING KEY (junction_id) AS (
    SELECT junction_id, [0, min(store_id)]
    FROM store_link JOIN address_junction USING (address_id) GROUP BY junction_id
    UNION ALL
    SELECT here, min([d.best[1] + drive_seconds, d.best[2]])
    FROM drive d JOIN road ON there = d.junction_id AND drive_seconds > 0
    LEFT JOIN recurring.drive known ON known.junction_id = here
    WHERE [d.best[1] + drive_seconds, d.best[2]] < coalesce(known.best, [3600])
    GROUP BY here
),
assigned AS (
    SELECT best[2] AS store_id, count(*) AS orders, sum(sub_total) AS sales, max(best[1]) AS longest
    FROM online_order JOIN address_junction ON address_id = ship_to_address_id
    JOIN drive USING (junction_id) GROUP BY ALL
),
own AS (SELECT entity_id AS store_id, sum(sub_total) AS sales FROM reseller_order GROUP BY ALL)
SELECT store_id, coalesce(orders, 0) AS online_orders, coalesce(assigned.sales, 0) AS online_sales,
    longest AS longest_drive_seconds, coalesce(own.sales, 0) AS reseller_sales
FROM (SELECT business_entity_id AS store_id FROM sales_store)
LEFT JOIN assigned USING (store_id) LEFT JOIN own USING (store_id)"""
