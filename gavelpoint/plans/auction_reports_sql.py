"""DuckDB SQL equivalents of the auction reports with their default arguments."""

# Common table expressions: deduplicated requests, eligible products, and auctions with their bids.
STATE = """
call AS (SELECT DISTINCT * EXCLUDE (client_note) FROM auction_request),
eligible AS (
    SELECT * FROM product
    WHERE list_price > 0 AND coalesce(sell_end_date, discontinued_date) IS NULL
),
top_bid AS (
    SELECT *, count(*) OVER (PARTITION BY auction_id) AS bids FROM bid
    QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY bid_amount DESC, bid_id) = 1
),
priced AS (
    SELECT auction.*, bid_amount AS highest_bid, customer_id AS leader_id,
        coalesce(bids, 0) AS bid_count, coalesce(bid_amount, initial_bid_price) AS price
    FROM auction LEFT JOIN top_bid USING (auction_id)
),
running AS (
    SELECT * FROM priced WHERE auction_status = 'Active'
    QUALIFY auction_id = max(auction_id) OVER (PARTITION BY product_id)
)"""


def round_to_second(time: str) -> str:
    """Return a SQL expression that rounds ``time`` half up to the nearest second."""
    return f"date_trunc('second', {time} + INTERVAL 500 MILLISECONDS)"


def utc_date(time: str) -> str:
    """Return a SQL expression for the UTC date of ``time``."""
    return f"({time} AT TIME ZONE 'UTC')::DATE"


def bid_decisions_sql(rules: str, predicate: str = "true") -> str:
    """Build a recursive query that evaluates each product's bid requests in order.

    ``rules`` is a query returning rows of increment, multiplier and close_at_cap, and ``predicate``
    filters the requests. At each step, ``depth`` counts how many of the product's active auctions
    have been sold, and ``top`` is the highest new bid.
    """
    return f"""WITH RECURSIVE {STATE},
    rules(increment, multiplier, close_at_cap) AS ({rules}),
    offer AS MATERIALIZED (
        SELECT request_id, request_ts, product_id, bid_amount, list_price,
            coalesce(customer_id IN (SELECT customer_id FROM sales_customer), false) AS known,
            row_number() OVER (PARTITION BY product_id ORDER BY request_ts, request_id) AS turn
        FROM call LEFT JOIN eligible USING (product_id) WHERE kind = 'bid' AND {predicate}
    ),
    active AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY auction_id DESC) - 1 AS depth
        FROM priced WHERE auction_status = 'Active'
    ),
    step AS (
        SELECT rules.*, product_id, 0::BIGINT AS turn, 0 AS depth, NULL::DECIMAL(19, 4) AS top,
            NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome, NULL::BIGINT AS auction_id,
            NULL::DECIMAL(19, 4) AS stored_amount, false AS at_cap
        FROM rules, eligible
        UNION ALL
        SELECT increment, multiplier, close_at_cap, product_id, turn, depth + sells::INT,
            CASE WHEN NOT sells THEN greatest(top, stored) END, request_id, verdict,
            CASE WHEN stored IS NOT NULL THEN auction_id END, stored, coalesce(stored = cap, false)
        FROM (
            SELECT increment, multiplier, close_at_cap, o.product_id, o.turn, s.depth, s.top,
                o.request_id, a.auction_id,
                round(multiplier * list_price::DECIMAL(28, 4), 4) AS cap,
                coalesce(greatest(s.top, highest_bid), initial_bid_price) + increment AS minimum,
                CASE WHEN a.auction_id IS NULL THEN 'NO_ACTIVE_AUCTION'
                    WHEN expire_date <= request_ts THEN 'EXPIRED'
                    WHEN bid_amount < minimum THEN 'TOO_LOW'
                    WHEN NOT known THEN 'UNKNOWN_CUSTOMER' ELSE 'ACCEPTED' END AS verdict,
                CASE WHEN verdict = 'ACCEPTED' THEN least(coalesce(bid_amount, minimum), cap) END
                    AS stored,
                close_at_cap AND coalesce(stored = cap, false) AS sells
            FROM step s JOIN offer o ON o.product_id = s.product_id AND o.turn = s.turn + 1
            LEFT JOIN active a ON a.product_id = s.product_id AND a.depth = s.depth
        )
    )
    SELECT * FROM step WHERE turn > 0
    UNION ALL BY NAME
    SELECT rules.*, request_id, 'INVALID_PRODUCT' AS outcome FROM rules, offer
    WHERE list_price IS NULL"""


# Maps an outcome to its error code.
ERROR_CODE = """CASE outcome WHEN 'NO_ACTIVE_AUCTION' THEN 50003 WHEN 'EXPIRED' THEN 50004
    WHEN 'TOO_LOW' THEN 50005 WHEN 'INVALID_PRODUCT' THEN 50011 END"""

LISTING_DEFAULTS = f"""WITH {STATE}
SELECT request_id, product_id,
    coalesce(initial_bid_price, round(list_price * if(make_flag, 0.5, 0.75), 4))::DECIMAL(19, 4)
        AS initial_bid_price,
    {round_to_second("coalesce(expire_date, request_ts + INTERVAL 168 HOURS)")} AS expire_date
FROM call LEFT JOIN eligible USING (product_id) WHERE kind = 'list'"""

BID_LIMITS = f"""WITH {STATE}
SELECT product_id, 0.05::DECIMAL(19, 4) AS increment, list_price AS max_bid FROM eligible"""

ACTIVE_AUCTIONS = (
    f"WITH {STATE} SELECT * FROM auction SEMI JOIN running USING (auction_id)"
)

QUOTE_AUCTIONS = f"""WITH {STATE}
SELECT auction_id, product_id, price AS current_price,
    (price + 0.05)::DECIMAL(19, 4) AS min_next_bid
FROM priced WHERE auction_status = 'Active'"""

CHECK_BIDS = f"""WITH {STATE},
decided AS (
    SELECT request_id, list_price, coalesce(bid_amount, price + 0.05) AS amount,
        CASE WHEN list_price IS NULL THEN 'INVALID_PRODUCT'
            WHEN auction_id IS NULL THEN 'NO_ACTIVE_AUCTION'
            WHEN running.expire_date <= request_ts THEN 'EXPIRED'
            WHEN amount < price + 0.05 THEN 'TOO_LOW'
            WHEN customer_id IN (SELECT customer_id FROM sales_customer) THEN 'ACCEPTED'
            ELSE 'UNKNOWN_CUSTOMER' END AS outcome
    FROM call LEFT JOIN eligible USING (product_id) LEFT JOIN running USING (product_id)
    WHERE kind = 'bid'
)
SELECT request_id, outcome, {ERROR_CODE} AS error_code,
    if(outcome = 'ACCEPTED', least(amount, list_price), NULL)::DECIMAL(19, 4) AS stored_amount,
    outcome = 'ACCEPTED' AND amount > list_price AS capped
FROM decided"""

_TRIAL_RULES = """
SELECT i::DECIMAL(19, 4) AS increment, m::DECIMAL(10, 4) AS multiplier, c AS close_at_cap
FROM unnest([0.05, 1.00]) a(i), unnest([0.85, 1.00]) b(m), unnest([true, false]) d(c)"""

COMPARE_BID_RULES = f"""
WITH per_auction AS (
    SELECT increment, multiplier, close_at_cap, auction_id, count(*) AS bids,
        bool_or(at_cap) AS capped, max(stored_amount) AS top
    FROM ({bid_decisions_sql(_TRIAL_RULES)}) WHERE outcome = 'ACCEPTED' GROUP BY ALL
)
SELECT increment, multiplier, close_at_cap, coalesce(sum(bids), 0)::BIGINT AS accepted_bids,
    count(*) FILTER (capped) AS capped_auctions, coalesce(sum(top), 0) AS top_bid_total
FROM ({_TRIAL_RULES}) LEFT JOIN per_auction USING (increment, multiplier, close_at_cap)
GROUP BY ALL"""

ASSIGN_IDS = f"""WITH {STATE}
SELECT request_id, (SELECT coalesce(max(bid_id), 0) FROM bid)
    + row_number() OVER (ORDER BY request_ts, request_id) AS bid_id
FROM call WHERE kind = 'bid'"""

WINNING_BIDS = f"""WITH {STATE}
SELECT auction_id, bid_id, customer_id, bid_amount, bid_date FROM top_bid"""

AUCTION_STATUS = """
SELECT auction_id, product_id, auction_status, winning_customer_id, expire_date FROM auction
WHERE product_id IN (SELECT product_id FROM auction_request WHERE kind = 'status')"""

ACTIVE_BIDS = f"""WITH {STATE}
SELECT bid_id, product_id, auction_id, customer_id, bid_amount, bid_date
FROM bid JOIN running USING (auction_id)"""

HIGHEST_ACTIVE_BID = (
    f"WITH {STATE} SELECT product_id, auction_id, highest_bid FROM running"
)

LATEST_ACTIVE_BID = f"""WITH {STATE}
SELECT product_id, auction_id, bid_id, customer_id, bid_amount, bid_date
FROM bid JOIN running USING (auction_id)
QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY bid_date DESC, bid_id DESC) = 1"""

BID_HISTORY = f"""WITH {STATE}
SELECT request_id, bid_id, customer_id, auction_id, auction.product_id, bid.bid_amount, bid_date,
    auction_status
FROM call JOIN bid USING (customer_id) JOIN auction USING (auction_id)
WHERE kind = 'history' AND bid_date BETWEEN start_time AND end_time
    AND active_only IS NOT NULL AND (auction_status = 'Active' OR NOT active_only)"""

AUCTION_RESULTS = f"""WITH {STATE},
listed AS (
    SELECT *, auction_status = 'Sold' AND bid_count > 0 AS sale
    FROM priced JOIN product USING (product_id)
)
SELECT date_trunc('month', {utc_date("listed_date")})::DATE AS listed_month,
    coalesce(product_line, '(none)') AS product_line, make_flag, count(*) AS auction_count,
    count(*) FILTER (auction_status = 'Sold') AS sold_count,
    count(*) FILTER (auction_status = 'Expired') AS expired_count,
    sum(bid_count)::BIGINT AS bid_count,
    coalesce(sum(highest_bid) FILTER (sale), 0) AS revenue,
    coalesce(sum(initial_bid_price) FILTER (sale), 0) AS opening_value,
    coalesce(sum(list_price) FILTER (sale), 0) AS list_value
FROM listed GROUP BY 1, 2, 3"""

BIDDER_SUMMARY = f"""WITH {STATE},
part AS (
    SELECT customer_id, auction_id, count(*) AS bids, max(bid_date) AS latest,
        max(bid_amount) AS best,
        auction_status = 'Sold' AND winning_customer_id = customer_id AS won,
        auction_status = 'Active' AND leader_id = customer_id AS leads
    FROM bid LEFT JOIN priced USING (auction_id) GROUP BY ALL
)
SELECT customer_id, sum(bids)::BIGINT AS bid_count, count(*) AS auction_count,
    max(latest) AS last_bid_date,
    count(*) FILTER (won) AS won_count, coalesce(sum(best) FILTER (won), 0) AS won_amount,
    count(*) FILTER (leads) AS leading_count,
    coalesce(sum(best) FILTER (leads), 0) AS leading_amount
FROM part GROUP BY ALL"""

DAILY_AUCTION_BOOK = f"""
WITH span AS (SELECT min(d) AS low, max(d) AS high FROM (SELECT {utc_date("listed_date")} AS d
    FROM auction)),
calendar AS (SELECT unnest(generate_series(low, high, INTERVAL 1 DAY))::DATE AS book_day FROM span),
position AS (
    SELECT book_day, a.auction_id, initial_bid_price, max(bid_amount) AS highest
    FROM calendar LEFT JOIN auction a ON {utc_date("listed_date")} <= book_day
        AND (auction_status = 'Active' OR {utc_date("updated_date")} > book_day)
    LEFT JOIN bid ON bid.auction_id = a.auction_id AND {utc_date("bid_date")} <= book_day
    GROUP BY ALL
)
SELECT book_day, count(auction_id) AS open_auctions, count(highest) AS auctions_with_bids,
    coalesce(sum(coalesce(highest, initial_bid_price)), 0) AS book_value
FROM position GROUP BY ALL"""

RELISTING_RUNS = """
WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (auction_status = 'Sold') OVER (
        PARTITION BY product_id ORDER BY listed_date, auction_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )::INT AS run_number
    FROM auction
)
SELECT product_id, run_number, count(*) AS listings, min(listed_date) AS first_listed,
    max(listed_date) AS last_listed,
    (last(initial_bid_price ORDER BY listed_date, auction_id)
        - first(initial_bid_price ORDER BY listed_date, auction_id))::DECIMAL(19, 4)
        AS opening_change,
    bool_or(auction_status = 'Sold') AS sold
FROM numbered GROUP BY ALL"""

BIDDER_RINGS = """
WITH RECURSIVE meeting AS (
    SELECT auction_id, customer_id,
        lag(customer_id) OVER (PARTITION BY auction_id ORDER BY bid_date, bid_id) AS rival_id
    FROM bid
),
link AS (
    SELECT customer_id, rival_id
    FROM (FROM meeting UNION SELECT auction_id, rival_id, customer_id FROM meeting)
    WHERE customer_id <> rival_id GROUP BY ALL HAVING count(*) >= 3
),
reachable AS (
    SELECT customer_id, customer_id AS origin_id FROM link
    UNION SELECT rival_id, origin_id FROM reachable JOIN link USING (customer_id)
    WHERE origin_id < rival_id
),
member AS (SELECT customer_id, min(origin_id) AS ring_id FROM reachable GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    (SELECT count(*) FROM link WHERE customer_id = member.customer_id) AS link_count
FROM member"""
