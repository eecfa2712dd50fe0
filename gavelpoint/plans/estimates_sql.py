"""DuckDB SQL queries for the exact values that the estimates approximate."""

from gavelpoint.plans.auction_reports_sql import utc_date
from gavelpoint.plans.market_reports_sql import SALES

EXACT_BUYERS = f"""WITH {SALES}
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'country' END,
    coalesce(state, ''), coalesce(city, ''), count(*), count(DISTINCT customer_id)
FROM shipped WHERE channel = 'online' GROUP BY ROLLUP (state, city) HAVING count(*) > 0"""

SORTED_ORDER_VALUES = f"""WITH {SALES}
SELECT state, channel, list(sub_total ORDER BY sub_total) FROM shipped GROUP BY ALL"""

HEAVY_TRAFFIC = """
WITH delivery AS (SELECT * FROM auction_request WHERE kind = 'bid')
SELECT role, subject_id, count(*) AS request_count FROM (
    SELECT 'product' AS role, product_id AS subject_id FROM delivery
    UNION ALL SELECT 'customer', customer_id FROM delivery
)
WHERE subject_id IS NOT NULL GROUP BY ALL
HAVING 1000 * request_count >= (SELECT count(*) FROM delivery)"""

EXACT_WEEKLY_BIDDERS = f"""
WITH placed AS (
    SELECT coalesce(product_line, '(none)') AS line, {utc_date("bid_date")} AS bid_day, customer_id
    FROM bid JOIN auction USING (auction_id) JOIN product USING (product_id)
)
SELECT line, days.bid_day, count(*), count(DISTINCT customer_id)
FROM (SELECT DISTINCT line, bid_day FROM placed) days JOIN placed USING (line)
WHERE days.bid_day - placed.bid_day BETWEEN 0 AND 6 GROUP BY ALL"""
