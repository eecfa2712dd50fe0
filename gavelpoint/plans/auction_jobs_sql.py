"""DuckDB SQL queries that reproduce the auction jobs' results with default arguments."""

from gavelpoint.plans.auction_reports_sql import (
    ERROR_CODE,
    LISTING_DEFAULTS,
    STATE,
    bid_decisions_sql,
    utc_date,
    round_to_second,
)

SETUP_AUCTION_TABLES = f"""WITH {STATE}
SELECT * FROM (VALUES
    ('auction_product', (SELECT count(*) FROM eligible), NULL, NULL),
    ('auction', 0, NULL, NULL),
    ('bid', 0, NULL, NULL),
    ('threshold', 1, 0.05::DECIMAL(19, 4), 1::DECIMAL(10, 4))
) written(table_name, row_count, increment, maximum_bid_limit)"""

ELIGIBLE_PRODUCTS = f"WITH {STATE} SELECT * FROM eligible"

REFRESH_PRODUCT_SNAPSHOT = f"""WITH {STATE},
standing AS (
    SELECT product_id, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS taken,
        list_price > 0 AND sell_start_date <= taken AND coalesce(sell_end_date > taken, true)
            AND coalesce(discontinued_date > taken, true) AS was,
        product_id IN (SELECT product_id FROM eligible) AS is_now
    FROM product
)
SELECT product_id,
    CASE WHEN NOT was THEN 'insert' WHEN is_now THEN 'keep'
        WHEN count(auction_id) > 0 THEN 'retain' ELSE 'delete' END AS action,
    count(*) FILTER (auction_status = 'Active') AS active_auctions
FROM standing LEFT JOIN auction USING (product_id) WHERE was OR is_now
GROUP BY product_id, was, is_now"""

INGEST_REQUESTS = f"""
SELECT request_id, kind, {utc_date("request_ts")} AS request_day, count(*) AS deliveries,
    CASE WHEN kind NOT IN
            ('list', 'bid', 'cancel', 'reschedule', 'settle', 'purge', 'history', 'status')
            THEN 'UNKNOWN_KIND'
        WHEN kind NOT IN ('settle', 'history') AND product_id IS NULL
            OR kind IN ('bid', 'history') AND customer_id IS NULL
            OR kind = 'history' AND (start_time IS NULL OR end_time IS NULL OR active_only IS NULL)
            THEN 'MISSING_ARGUMENT'
        ELSE 'VALID' END AS verdict
FROM auction_request GROUP BY ALL"""

_LAST_AUCTION_ID = "(SELECT coalesce(max(auction_id), 0) FROM auction)"

ADD_LISTINGS = f"""WITH {STATE},
listing AS (SELECT d.*, request_ts FROM ({LISTING_DEFAULTS}) d JOIN call USING (request_id)),
admitted AS (
    SELECT * FROM listing SEMI JOIN eligible USING (product_id) ANTI JOIN running USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY request_ts, request_id) = 1
),
opened AS (
    SELECT request_id,
        greatest({_LAST_AUCTION_ID}, (SELECT max(auction_id) FROM bid))
            + row_number() OVER (ORDER BY request_ts, request_id) AS auction_id,
        initial_bid_price, expire_date, request_ts AS listed_date
    FROM admitted
)
SELECT request_id,
    CASE WHEN auction_id IS NOT NULL THEN 'ACCEPTED'
        WHEN product_id IN (SELECT product_id FROM eligible) THEN 'ALREADY_ACTIVE'
        ELSE 'INVALID_PRODUCT' END AS outcome,
    opened.* EXCLUDE (request_id)
FROM listing LEFT JOIN opened USING (request_id)"""

APPEND_ROWS = f"""WITH {STATE},
admitted AS (
    SELECT * FROM call SEMI JOIN eligible USING (product_id) ANTI JOIN running USING (product_id)
    WHERE kind = 'list' AND initial_bid_price IS NOT NULL
    QUALIFY request_id = min(request_id) OVER (PARTITION BY product_id)
)
SELECT * FROM auction
UNION ALL
SELECT {_LAST_AUCTION_ID} + row_number() OVER (ORDER BY request_id), product_id, initial_bid_price,
    {round_to_second("expire_date")}, 'Active', TIMESTAMPTZ '2025-01-22 00:00:00+00', NULL, NULL
FROM admitted"""

APPEND_BIDS = f"""WITH {STATE},
newest AS (SELECT product_id, max(auction_id) AS auction_id FROM auction GROUP BY ALL)
SELECT * FROM bid
UNION ALL
SELECT (SELECT coalesce(max(bid_id), 0) FROM bid) + row_number() OVER (ORDER BY request_id),
    auction_id, customer_id, coalesce(bid_amount, 0), TIMESTAMPTZ '2025-01-22 00:00:00+00'
FROM call JOIN newest USING (product_id) SEMI JOIN sales_customer USING (customer_id)
WHERE kind = 'bid'"""

CHANGE_THRESHOLD = f"""WITH {STATE}
SELECT auction_id, coalesce(max(bid_amount), initial_bid_price) AS current_price,
    (current_price + 0.05)::DECIMAL(19, 4) AS old_min_next_bid,
    (current_price + 1)::DECIMAL(19, 4) AS new_min_next_bid,
    list_price AS old_max_bid, round(0.85 * list_price, 4)::DECIMAL(19, 4) AS new_max_bid,
    CASE WHEN list_price IS NULL THEN 'invalid_product'
        WHEN old_min_next_bid > old_max_bid THEN 'already_over_cap'
        WHEN new_min_next_bid > new_max_bid THEN 'newly_over_cap' ELSE 'within_cap' END AS effect
FROM auction LEFT JOIN bid USING (auction_id) LEFT JOIN eligible USING (product_id)
WHERE auction_status = 'Active' GROUP BY auction_id, initial_bid_price, list_price"""

REPAIR_AUCTION_TABLES = f"""WITH {STATE},
kept_bids AS (
    SELECT auction_id, count(*) AS bids, first(customer_id ORDER BY bid_amount DESC, bid_id) AS top
    FROM bid SEMI JOIN sales_customer USING (customer_id) GROUP BY ALL
),
repaired AS (
    SELECT *,
        CASE WHEN auction_status IN ('Sold', 'Expired') THEN if(bids > 0, 'Sold', 'Expired')
            WHEN auction_status = 'Active' AND auction_id < max(auction_id) OVER alike
                THEN 'Cancelled'
            ELSE auction_status END AS status
    FROM auction SEMI JOIN eligible USING (product_id) LEFT JOIN kept_bids USING (auction_id)
    WINDOW alike AS (PARTITION BY product_id, auction_status)
)
SELECT auction_id, product_id, initial_bid_price, expire_date, status AS auction_status,
    listed_date,
    if(status = r.auction_status AND winner IS NOT DISTINCT FROM r.winning_customer_id,
        r.updated_date, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS updated_date,
    winner AS winning_customer_id, coalesce(bids, 0) AS bid_count
FROM (SELECT *, if(status = 'Sold', top, NULL) AS winner FROM repaired) r"""

PLACE_BIDS = f"""
SELECT request_id, outcome, {ERROR_CODE} AS error_code, auction_id, stored_amount
FROM ({bid_decisions_sql("VALUES (0.05, 1.0, true)")})"""

PLACE_BIDS_KEEP_OPEN = f"""
SELECT request_id, outcome, {ERROR_CODE} AS error_code, auction_id, stored_amount
FROM ({bid_decisions_sql("VALUES (0.05, 1.0, false)")})"""

SETTLE_AUCTIONS = f"""WITH {STATE},
due AS (
    SELECT auction_id, leader_id, TIMESTAMPTZ '2025-01-08 00:00:00+00' AS as_of FROM priced
    WHERE auction_status = 'Active' AND expire_date <= as_of
)
SELECT auction.* REPLACE (
    CASE WHEN leader_id IS NOT NULL THEN 'Sold' WHEN as_of IS NOT NULL THEN 'Expired'
        ELSE auction_status END AS auction_status,
    coalesce(as_of, updated_date) AS updated_date,
    coalesce(leader_id, winning_customer_id) AS winning_customer_id
)
FROM auction LEFT JOIN due USING (auction_id)"""

CLOSE_CAPPED_AUCTIONS = f"""WITH {STATE},
buyer AS (
    SELECT auction_id, customer_id, bid_date
    FROM bid JOIN auction USING (auction_id) JOIN eligible USING (product_id)
    WHERE auction_status = 'Active' AND bid_amount = list_price
    QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY bid_date, bid_id) = 1
)
SELECT auction.* REPLACE (
    if(customer_id IS NULL, auction_status, 'Sold') AS auction_status,
    coalesce(bid_date, updated_date) AS updated_date,
    coalesce(customer_id, winning_customer_id) AS winning_customer_id
)
FROM auction LEFT JOIN buyer USING (auction_id)"""

CANCEL_LISTINGS = """
WITH first_call AS (
    SELECT product_id, min(request_ts) AS moment FROM auction_request WHERE kind = 'cancel'
    GROUP BY ALL
)
SELECT a.* REPLACE (
    if(moment IS NULL, auction_status, 'Cancelled') AS auction_status,
    coalesce(moment, updated_date) AS updated_date,
    if(moment IS NULL, winning_customer_id, NULL) AS winning_customer_id
)
FROM auction a
LEFT JOIN first_call c ON c.product_id = a.product_id AND auction_status = 'Active'"""

RESCHEDULE_AUCTIONS = f"""
WITH last_call AS (
    SELECT product_id, {round_to_second("expire_date")} AS expiry FROM auction_request
    WHERE kind = 'reschedule'
    WINDOW latest_first AS (PARTITION BY product_id ORDER BY request_ts DESC, request_id DESC)
    QUALIFY row_number() OVER latest_first = 1
)
SELECT a.* REPLACE (if(c.product_id IS NULL, expire_date, expiry) AS expire_date)
FROM auction a LEFT JOIN last_call c ON c.product_id = a.product_id AND auction_status = 'Active'"""

PURGE_PRODUCTS = f"""WITH {STATE}
SELECT auction_id, product_id, auction_status, bid_count
FROM priced ANTI JOIN (FROM call WHERE kind = 'purge') USING (product_id)"""

COMPACT_AUCTION_TABLES = """
SELECT 'auction' AS table_name, count(*) AS row_count FROM auction
UNION ALL SELECT 'bid', count(*) FROM bid"""
