"""DuckDB SQL queries for the results of the market jobs with their default arguments."""

from gavelpoint.plans import market_reports_sql as reports

SITE_REPORT_FINAL = f"""
SELECT 'state_ranking' AS report, state, NULL AS city, online_sales, reseller_sales
FROM ({reports.STATE_RANKING})
UNION ALL SELECT 'top_reseller_cities', state, city, NULL, total_city_sales
FROM ({reports.TOP_RESELLER_CITIES})
UNION ALL SELECT 'market_gap', 'Oregon', city, online_sales, reseller_sales
FROM ({reports.MARKET_GAP})
UNION ALL SELECT 'city_demand', 'Maryland', city, online_sales, NULL FROM ({reports.CITY_DEMAND})"""

SITE_STUDY_DRAFT = f"""
SELECT report, state, city, store_id, store_name, online_sales,
    coalesce(reseller_sales, total_sales, total_city_sales) AS reseller_sales,
    market_gap, online_rank, reseller_rank
FROM (
    SELECT 'top_resellers' AS report, * FROM ({reports.TOP_RESELLERS})
    UNION ALL BY NAME
    SELECT 'top_reseller_cities' AS report, * FROM ({reports.TOP_RESELLER_CITIES})
    UNION ALL BY NAME
    SELECT 'online_sales_by_city' AS report, * FROM ({reports.ONLINE_SALES_BY_CITY})
    UNION ALL BY NAME
    SELECT 'reseller_sales_by_city' AS report, * FROM ({reports.RESELLER_SALES_BY_CITY})
    UNION ALL BY NAME
    SELECT 'store_candidates' AS report, * FROM ({reports.STORE_CANDIDATES})
    UNION ALL BY NAME
    SELECT 'state_ranking_registered' AS report, * FROM ({reports.STATE_RANKING_REGISTERED})
    UNION ALL BY NAME
    SELECT 'market_gap_registered' AS report, 'Oregon' AS state, *
    FROM ({reports.MARKET_GAP_REGISTERED})
    UNION ALL BY NAME
    SELECT 'city_demand_registered' AS report, 'Maryland' AS state, *
    FROM ({reports.CITY_DEMAND_REGISTERED})
)"""

REFRESH_CITY_SALES = f"""WITH {reports.SALES}
SELECT city, state, date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS order_month,
    coalesce(sum(sub_total) FILTER (channel = 'online'), 0) AS online_sales,
    coalesce(sum(sub_total) FILTER (channel = 'reseller'), 0) AS reseller_sales
FROM shipped GROUP BY ALL"""
