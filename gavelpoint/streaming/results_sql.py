"""DuckDB reference queries for the streaming jobs' expected output at end of input."""

from gavelpoint.plans.auction_reports_sql import STATE, bid_decisions_sql
from gavelpoint.plans.market_reports_sql import SALES, sales_gaps_sql

_IS_ON_TIME = "received_ts <= request_ts + INTERVAL 10 MINUTES"

BID_OUTCOMES = f"""
SELECT request_id, outcome, auction_id, stored_amount
FROM ({bid_decisions_sql("VALUES (0.05, 1.0, true)", _IS_ON_TIME)})
UNION ALL
SELECT DISTINCT request_id, 'LATE', NULL::BIGINT, NULL::DECIMAL(19, 4) FROM auction_request
WHERE kind = 'bid' AND NOT {_IS_ON_TIME}"""

QUOTE_BOARD = f"""WITH {STATE}
SELECT auction_id, product_id, bid_count,
    (SELECT max(bid_date) FROM bid WHERE auction_id = priced.auction_id) AS last_bid_date,
    price AS current_price, leader_id, (price + 0.05)::DECIMAL(19, 4) AS min_next_bid
FROM priced WHERE bid_count > 0"""

OUTBID_NOTICES = """
WITH takeover AS (
    SELECT * FROM bid
    QUALIFY coalesce(bid_amount > max(bid_amount) OVER (
        PARTITION BY auction_id ORDER BY bid_date, bid_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT bid_id, auction_id, bid_amount, lag(customer_id) OVER in_order AS outbid_customer_id,
    lag(bid_amount) OVER in_order AS outbid_amount
FROM takeover WINDOW in_order AS (PARTITION BY auction_id ORDER BY bid_date, bid_id)
QUALIFY outbid_customer_id <> customer_id"""

BID_ACTIVITY = f"""WITH {STATE}
SELECT product_id, to_timestamp((floor(epoch(request_ts) / 1800) - back) * 1800) AS window_start,
    count(*) AS request_count, count(*) - count(bid_amount) AS automatic_count,
    max(bid_amount) AS highest_offer
FROM call, range(2) steps(back)
WHERE kind = 'bid' AND product_id IS NOT NULL AND {_IS_ON_TIME} GROUP BY ALL"""

BIDDER_SESSIONS = f"""WITH {STATE},
spaced AS (
    SELECT *, request_ts > lag(request_ts) OVER (PARTITION BY customer_id ORDER BY request_ts)
        + INTERVAL 30 MINUTES AS after_pause
    FROM call WHERE kind = 'bid' AND customer_id IS NOT NULL AND {_IS_ON_TIME}
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY request_ts)
        AS pauses
    FROM spaced
)
SELECT customer_id, min(request_ts) AS session_start, max(request_ts) AS session_end,
    count(*) AS request_count, count(*) - count(bid_amount) AS automatic_count
FROM numbered GROUP BY customer_id, pauses"""

MARKET_GAPS = f"WITH {SALES} {sales_gaps_sql('shipped')}"
