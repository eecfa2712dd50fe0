"""DuckDB SQL equivalents of the market reports with default arguments, without pre-aggregation."""

# Shared CTEs that attribute each order to its channels and its shipping or registered addresses.
SALES = """
place AS (
    SELECT address_id, city, state_name AS state, latitude, longitude
    FROM address JOIN state_province USING (state_province_id)
    WHERE country_name = 'United States'
),
individual_order AS (
    SELECT o.*, person_id AS entity_id
    FROM sales_order_header o JOIN sales_customer USING (customer_id)
    JOIN person ON business_entity_id = person_id AND person_type = 'IN'
),
online_order AS (SELECT * FROM individual_order WHERE online_order_flag),
reseller_order AS (
    SELECT o.*, store_id AS entity_id
    FROM sales_order_header o JOIN sales_customer USING (customer_id)
    JOIN sales_store ON business_entity_id = store_id
),
shipped AS (
    SELECT * FROM (
        SELECT *, 'online' AS channel FROM online_order
        UNION ALL SELECT *, 'reseller' FROM reseller_order
    ) JOIN place ON address_id = ship_to_address_id
),
registered AS (
    SELECT * FROM (
        SELECT *, 'individual' AS channel FROM individual_order
        UNION ALL SELECT *, 'reseller' FROM reseller_order
    ) JOIN business_entity_address ON business_entity_id = entity_id JOIN place USING (address_id)
),
top_location AS (
    SELECT entity_id AS store_id, city, state, sum(sub_total) AS total_sales
    FROM registered WHERE channel = 'reseller'
    GROUP BY ALL ORDER BY total_sales DESC, store_id, state, city LIMIT 30
)"""


def sales_gaps_sql(
    sales_cte: str, group_by: str = "city, state", where: str = "true"
) -> str:
    """Build a query for online sales, reseller sales and market gap in each group with demand."""
    return f"""
    SELECT {group_by},
        sum(sub_total) FILTER (channel <> 'reseller') AS online_sales,
        coalesce(sum(sub_total) FILTER (channel = 'reseller'), 0) AS reseller_sales,
        online_sales - reseller_sales AS market_gap
    FROM {sales_cte} WHERE {where} GROUP BY ALL HAVING online_sales IS NOT NULL"""


def _candidates_sql(sales_cte: str) -> str:
    return f"""WITH {SALES}
    SELECT * FROM ({sales_gaps_sql(sales_cte)}) ANTI JOIN top_location USING (city, state)
    ORDER BY market_gap DESC, state, city LIMIT 10"""


def _market_gap_sql(sales_cte: str) -> str:
    gaps_sql = sales_gaps_sql(sales_cte, "city", "state = 'Oregon'")
    return f"WITH {SALES} {gaps_sql} ORDER BY market_gap DESC, city"


def _city_demand_sql(sales_cte: str) -> str:
    gaps_sql = sales_gaps_sql(sales_cte, "city", "state = 'Maryland'")
    return (
        f"WITH {SALES} SELECT city, online_sales FROM ({gaps_sql}) ORDER BY 2 DESC, 1"
    )


ATTRIBUTE_SALES = f"""WITH {SALES}
SELECT sales_order_id, channel, 'registered' AS located_by, entity_id, city, state, sub_total
FROM registered
UNION ALL
SELECT sales_order_id, channel, 'ship_to', entity_id, city, state, sub_total FROM shipped"""

TOP_RESELLERS = f"""WITH {SALES}
SELECT store_id, store_name, city, state, total_sales
FROM top_location JOIN sales_store ON business_entity_id = store_id
ORDER BY total_sales DESC, store_id, state, city"""

TOP_RESELLER_CITIES = f"""WITH {SALES}
SELECT city, state, sum(total_sales) AS total_city_sales FROM top_location
GROUP BY ALL ORDER BY total_city_sales DESC, state, city"""

ONLINE_SALES_BY_CITY = f"""WITH {SALES}
SELECT city, state, sum(sub_total) AS online_sales FROM registered WHERE channel = 'individual'
GROUP BY ALL ORDER BY online_sales DESC, state, city"""

RESELLER_SALES_BY_CITY = f"""WITH {SALES}
SELECT city, state, sum(sub_total) AS reseller_sales FROM registered WHERE channel = 'reseller'
GROUP BY ALL ORDER BY reseller_sales DESC, state, city"""

STORE_CANDIDATES = _candidates_sql("registered")
STORE_CANDIDATES_FINAL = _candidates_sql("shipped")
MARKET_GAP = _market_gap_sql("shipped")
MARKET_GAP_REGISTERED = _market_gap_sql("registered")
CITY_DEMAND = _city_demand_sql("shipped")
CITY_DEMAND_REGISTERED = _city_demand_sql("registered")

STATE_RANKING = f"""WITH {SALES}
SELECT state, online_sales, reseller_sales,
    rank() OVER (ORDER BY online_sales DESC)::INT AS online_rank,
    rank() OVER (ORDER BY reseller_sales DESC)::INT AS reseller_rank
FROM ({sales_gaps_sql("shipped", "state")}) ORDER BY online_sales DESC, state"""

STATE_RANKING_REGISTERED = f"""WITH {SALES},
totals AS (
    SELECT state,
        sum(sub_total) FILTER (channel = 'individual') AS online_sales,
        sum(sub_total) FILTER (channel = 'reseller') AS reseller_sales
    FROM registered GROUP BY state
)
SELECT *,
    rank() OVER (ORDER BY online_sales DESC)::INT AS online_rank,
    rank() OVER (ORDER BY reseller_sales DESC NULLS LAST)::INT AS reseller_rank
FROM totals WHERE online_sales IS NOT NULL ORDER BY online_sales DESC, state"""

SITE_SHORTLIST = f"""WITH {SALES}
SELECT state, city, cities.online_sales AS city_online_sales, online_rank, reseller_rank,
    state IN (SELECT state FROM shipped WHERE channel = 'reseller') AS has_resellers
FROM ({sales_gaps_sql("shipped")}) cities JOIN ({STATE_RANKING}) USING (state)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY city_online_sales DESC, city) = 1"""

MARKET_GAP_TREND = f"""WITH {SALES},
yearly AS (
    {sales_gaps_sql("shipped", "city, state, year(order_date AT TIME ZONE 'UTC')::INT AS order_year")}
)
SELECT this.*,
    rank() OVER (PARTITION BY this.state, this.order_year ORDER BY this.market_gap DESC)::INT
        AS state_rank,
    this.market_gap - earlier.market_gap AS gap_change
FROM yearly this LEFT JOIN yearly earlier
    ON (earlier.city, earlier.state, earlier.order_year + 1)
        = (this.city, this.state, this.order_year)"""

TERRITORY_CITY_SALES = """
SELECT city, sum(total_due) AS total_by_city
FROM address JOIN business_entity_address USING (address_id)
JOIN sales_store USING (business_entity_id) JOIN sales_order_header USING (sales_person_id)
WHERE territory_id IN (SELECT territory_id FROM sales_territory WHERE country_region_code = 'US')
GROUP BY state_province_id, city ORDER BY total_by_city DESC, state_province_id, city LIMIT 30"""

AUCTION_DEMAND_BY_CITY = f"""WITH {SALES},
win AS (
    SELECT (SELECT max(bid_amount) FROM bid WHERE auction_id = a.auction_id) AS amount,
        (SELECT min(address_id) FROM business_entity_address e
         WHERE e.business_entity_id = person_id) AS address_id
    FROM auction a JOIN sales_customer ON customer_id = winning_customer_id
    JOIN person ON business_entity_id = person_id
    WHERE auction_status = 'Sold' AND person_type = 'IN'
),
won AS (
    SELECT city, state, count(*) AS auctions, sum(amount) AS revenue
    FROM win JOIN place USING (address_id) WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT city, state, coalesce(online_sales, 0) AS online_sales,
    coalesce(auctions, 0) AS auctions_won, coalesce(revenue, 0) AS auction_sales
FROM ({sales_gaps_sql("shipped")}) FULL JOIN won USING (city, state)"""

CHANNEL_COVERAGE = f"""WITH {SALES},
flagged AS (
    SELECT coalesce(country_name, '(unknown)') AS country, sub_total,
        sales_order_id IN (SELECT sales_order_id FROM online_order) AS online,
        sales_order_id IN (SELECT sales_order_id FROM reseller_order) AS reseller
    FROM sales_order_header LEFT JOIN address ON address_id = ship_to_address_id
    LEFT JOIN state_province USING (state_province_id)
)
SELECT country,
    CASE WHEN online AND reseller THEN 'both' WHEN online THEN 'online_only'
        WHEN reseller THEN 'reseller_only' ELSE 'neither' END AS coverage,
    count(*) AS order_count, sum(sub_total) AS total_sales
FROM flagged GROUP BY ALL"""

COMPARE_SALES_DEFINITIONS = f"""
SELECT city, state,
    coalesce(sum(sub_total) FILTER (channel = 'individual'), 0) AS draft_online_sales,
    coalesce(sum(sub_total) FILTER (channel = 'reseller' AND located_by = 'registered'), 0)
        AS draft_reseller_sales,
    coalesce(sum(sub_total) FILTER (channel = 'online'), 0) AS final_online_sales,
    coalesce(sum(sub_total) FILTER (channel = 'reseller' AND located_by = 'ship_to'), 0)
        AS final_reseller_sales,
    final_online_sales - final_reseller_sales - draft_online_sales + draft_reseller_sales
        AS gap_change
FROM ({ATTRIBUTE_SALES}) GROUP BY city, state"""

_NORMAL_SPELLING = (
    "regexp_replace(trim(lower(nfc_normalize(city)), ' '), ' +', ' ', 'g')"
)

CITY_SPELLING_VARIANTS = f"""
WITH spelling AS (
    SELECT state_province_id, city, {_NORMAL_SPELLING} AS normal,
        count(DISTINCT address_id) AS address_count, coalesce(sum(sub_total), 0) AS shipped_sales
    FROM address LEFT JOIN sales_order_header ON ship_to_address_id = address_id GROUP BY ALL
)
SELECT state_province_id, city,
    first(city) OVER (variants ORDER BY address_count DESC, city) AS main_spelling,
    address_count, shipped_sales
FROM spelling WINDOW variants AS (PARTITION BY state_province_id, normal)
QUALIFY count(*) OVER variants > 1"""

MARKET_GAP_MERGED_SPELLINGS = f"""WITH {SALES},
spelling AS (
    SELECT city, state,
        first(city) OVER (PARTITION BY state, {_NORMAL_SPELLING} ORDER BY count(*) DESC, city)
            AS main_spelling
    FROM place GROUP BY city, state
),
respelled AS (
    SELECT * REPLACE (main_spelling AS city) FROM shipped JOIN spelling USING (city, state)
)
{sales_gaps_sql("respelled")} ORDER BY market_gap DESC, state, city"""
