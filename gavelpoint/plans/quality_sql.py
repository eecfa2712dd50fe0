"""DuckDB SQL equivalents of the data quality checks, using the default threshold."""

from gavelpoint.plans.auction_reports_sql import STATE
from gavelpoint.sources.schemas import RETAIL_TABLES, SCHEMAS

LOAD_TABLES = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count FROM {table}"""
    for table in RETAIL_TABLES
    for column in SCHEMAS[table].fieldNames()
)

NULL_VIOLATIONS = "\nUNION ".join(
    f"""SELECT '{table}' AS table_name, {primary_key} AS row_id, '{column}' AS column_name
        FROM {table} WHERE {column} IS NULL AND {predicate}"""
    for table, primary_key, columns, predicate in [
        ("auction", "auction_id", "product_id initial_bid_price", "true"),
        ("auction", "auction_id", "auction_status listed_date", "true"),
        ("bid", "bid_id", "auction_id customer_id bid_amount bid_date", "true"),
        (
            "auction_request",
            "request_id",
            "product_id",
            "kind IN ('list', 'bid', 'cancel', 'reschedule', 'purge', 'status')",
        ),
        ("auction_request", "request_id", "customer_id", "kind IN ('bid', 'history')"),
        (
            "auction_request",
            "request_id",
            "start_time end_time active_only",
            "kind = 'history'",
        ),
    ]
    for column in columns.split()
)

DUPLICATE_KEYS = """
SELECT table_name, key_value, count(*) AS occurrences FROM (
    SELECT 'product' AS table_name, product_id AS key_value FROM product
    UNION ALL SELECT 'auction', auction_id FROM auction
    UNION ALL SELECT 'bid', bid_id FROM bid
    UNION ALL SELECT 'auction_request', request_id FROM auction_request
) GROUP BY ALL HAVING occurrences > 1"""

ORPHAN_ROWS = f"""WITH {STATE}
SELECT 'auction.product_id' AS foreign_key, auction_id AS row_id, product_id AS missing_id
FROM auction ANTI JOIN eligible USING (product_id)
UNION ALL SELECT 'auction.winning_customer_id', auction_id, winning_customer_id
FROM auction ANTI JOIN sales_customer ON customer_id = winning_customer_id
WHERE winning_customer_id IS NOT NULL
UNION ALL SELECT 'bid.auction_id', bid_id, auction_id FROM bid ANTI JOIN auction USING (auction_id)
UNION ALL SELECT 'bid.customer_id', bid_id, customer_id
FROM bid ANTI JOIN sales_customer USING (customer_id)"""

DUPLICATE_ACTIVE_AUCTIONS = """
SELECT product_id, count(*) AS active_count, min(auction_id) AS first_auction_id,
    max(auction_id) AS last_auction_id
FROM auction WHERE auction_status = 'Active' GROUP BY ALL HAVING active_count > 1"""

AUDIT_AUCTIONS = f"""WITH {STATE},
capped AS (SELECT * FROM priced JOIN eligible USING (product_id))
SELECT 'zero_opening_price' AS rule, auction_id FROM auction WHERE initial_bid_price = 0
UNION ALL SELECT 'unknown_status', auction_id FROM auction
WHERE auction_status NOT IN ('Active', 'Sold', 'Expired', 'Cancelled')
UNION ALL SELECT 'cap_below_first_bid', auction_id FROM capped
WHERE list_price < initial_bid_price + 0.05
UNION ALL SELECT 'cap_below_next_bid', auction_id FROM capped
WHERE auction_status = 'Active' AND list_price < price + 0.05
UNION ALL SELECT 'active_at_cap', auction_id FROM capped
WHERE auction_status = 'Active' AND price >= list_price"""

AUDIT_BIDS = """
WITH placed AS (
    SELECT *, (0.05 + coalesce(max(bid_amount) OVER earlier, initial_bid_price))::DECIMAL(19, 4)
        AS required_minimum
    FROM bid JOIN auction USING (auction_id)
    WINDOW earlier AS (
        PARTITION BY auction_id ORDER BY bid_date, bid_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT 'bid_below_minimum' AS rule, bid_id, auction_id, required_minimum FROM placed
WHERE bid_amount < required_minimum
UNION ALL SELECT 'bid_after_expiry', bid_id, auction_id, required_minimum FROM placed
WHERE bid_date >= expire_date"""

AUDIT_SETTLEMENTS = f"""WITH {STATE}
SELECT 'sold_without_bids' AS rule, auction_id, highest_bid FROM priced
WHERE auction_status = 'Sold' AND bid_count = 0
UNION ALL SELECT 'expired_with_bids', auction_id, highest_bid FROM priced
WHERE auction_status = 'Expired' AND bid_count > 0
UNION ALL SELECT 'winner_without_sale', auction_id, highest_bid FROM priced
WHERE auction_status <> 'Sold' AND winning_customer_id IS NOT NULL
UNION ALL SELECT 'wrong_winner', auction_id, highest_bid FROM priced
WHERE auction_status = 'Sold' AND bid_count > 0 AND NOT EXISTS (
    FROM bid WHERE auction_id = priced.auction_id
        AND bid_amount = highest_bid AND customer_id = winning_customer_id
)"""
