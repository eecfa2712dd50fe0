"""Generators for small synthetic test tables with many ties, missing values and orphaned foreign keys."""

import itertools
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import timestamp_at

CUSTOMER_IDS = range(1, 121)
UNKNOWN_CUSTOMER_ID = 999
OTHER_KINDS = ["list"] * 5 + ["reschedule"] * 3 + ["cancel", "status", "BID", ""]
EDGE_CASE_BID_AMOUNTS = [Decimal(-5), Decimal("999999999999999.9999")]

# Per-product bidding profiles: (fraction of bids that default to the minimum amount, range of
# bid increments in cents, fraction of non-bid requests).
BIDDING_STYLES = [
    (0.0, (1, 2), 0.0),
    (0.2, (-4, 9), 0.02),
    (1.0, (0, 0), 0.02),
    (0.5, (-10, 25), 0.05),
    (0.3, (-30, 60), 0.25),
]


def cents(amount: int) -> Decimal:
    return Decimal(amount) / 100


def generate_auction_tables(seed: int, products: int = 60) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    product_rows = [
        _generate_product(rng, product_id) for product_id in range(1, products + 1)
    ]
    auctions = _generate_auctions(rng, products)
    return {
        "product": product_rows,
        "auction": auctions,
        "bid": _generate_bids(rng, auctions),
        "auction_request": _generate_requests(rng, products),
        "sales_customer": [
            {"customer_id": customer_id} for customer_id in CUSTOMER_IDS
        ],
    }


def _generate_product(rng: random.Random, product_id: int) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Lamp",
        "product_line": rng.choice([None, "", "Trail", "trail", "(none)"]),
        "make_flag": rng.random() < 0.5,
        "list_price": Decimal(
            rng.choice(["0", "0.03", "10.0001", *["11", "12", "14", "40"] * 3])
        ),
        "sell_start_date": timestamp_at(days=rng.choice([-400, -184, -100])),
        "sell_end_date": rng.choice(
            [None] * 20
            + [timestamp_at(days=-184), timestamp_at(days=-50), timestamp_at(days=900)]
        ),
        "discontinued_date": rng.choice([None] * 25 + [timestamp_at(days=-20)]),
        "product_text": rng.choice([None, "", 'two\n"lines" 灯']),
    }


def _generate_auctions(rng: random.Random, products: int) -> list[dict]:
    statuses = (
        ["Active"] * 6
        + ["Sold"] * 4
        + ["Expired", "Cancelled", "active", "Active ", ""]
    )
    return [
        {
            "auction_id": auction_id,
            "product_id": rng.choice([2, *[rng.randint(1, products + 2)] * 7]),
            "initial_bid_price": Decimal(rng.choice(["0", "10.98", "50", *["10"] * 6])),
            "expire_date": rng.choice(
                [
                    None,
                    timestamp_at(days=7),
                    timestamp_at(days=9),
                    timestamp_at(hours=-1),
                    timestamp_at(minutes=10 * rng.randint(0, 36)),
                ]
            ),
            "auction_status": rng.choice(statuses),
            "listed_date": timestamp_at(hours=-6 * rng.randint(1, 40)),
            "updated_date": rng.choice(
                [None, timestamp_at(hours=-6 * rng.randint(-4, 30))]
            ),
            "winning_customer_id": rng.choice(
                [None, None, UNKNOWN_CUSTOMER_ID, 1, 2, 3]
            ),
        }
        for auction_id in rng.sample(range(1, 900), 4 * products)
    ]


def _generate_bids(rng: random.Random, auctions: list[dict]) -> list[dict]:
    auction_ids = [auction["auction_id"] for auction in auctions[::2]] + [901]
    rows = []
    for bid_id in rng.sample(range(1, 9000), 6 * len(auction_ids)):
        auction_id = rng.choice(
            [auction_ids[0], rng.choice(auction_ids), rng.choice(auction_ids)]
        )
        bidder_group_offset = 4 * (auction_id % 5)
        rows.append(
            {
                "bid_id": bid_id,
                "auction_id": auction_id,
                "customer_id": rng.choice(
                    [
                        UNKNOWN_CUSTOMER_ID,
                        *[bidder_group_offset + rng.randint(1, 4)] * 30,
                    ]
                ),
                "bid_amount": cents(rng.choice([1100, 1250, *range(980, 1040, 2)])),
                "bid_date": timestamp_at(hours=-6 * rng.randint(0, 44)),
            }
        )
    return rows


def _generate_requests(rng: random.Random, products: int) -> list[dict]:
    def generate_timestamp():
        jitter_us = rng.choice([0, 0, 0, 1, -1, -500_000, -500_001, 499_999, 500_000])
        return timestamp_at(minutes=5 * rng.randint(0, 72), microseconds=jitter_us)

    def generate_expiry(request_ts):
        return rng.choice(
            [
                None,
                generate_timestamp(),
                generate_timestamp(),
                request_ts + timedelta(minutes=45),
                timestamp_at(days=2),
            ]
        )

    requests = [
        {"kind": "settle", "request_ts": generate_timestamp()} for _ in range(9)
    ]
    for product_id in [None, *range(1, products + 3)]:
        min_bid_fraction, increment_range, non_bid_fraction = rng.choice(BIDDING_STYLES)
        bid_cents = 1000
        for request_ts in sorted(
            generate_timestamp() for _ in range(rng.choice([3, 30, 70, 110]))
        ):
            bid_cents += rng.randint(*increment_range)
            request = {"request_ts": request_ts, "product_id": product_id}
            if rng.random() < non_bid_fraction:
                kind = rng.choice(OTHER_KINDS)
                price = rng.choice(
                    [None, None, cents(bid_cents), cents(0), cents(-50), cents(5000)]
                )
                request |= {
                    "kind": kind,
                    "initial_bid_price": price,
                    "expire_date": generate_expiry(request_ts),
                }
            else:
                explicit_amount = rng.choice(
                    [cents(bid_cents)] * 150 + EDGE_CASE_BID_AMOUNTS
                )
                request |= {
                    "kind": "bid",
                    "customer_id": rng.choice(
                        [None, UNKNOWN_CUSTOMER_ID, *[1] * 10, *range(2, 22)]
                    ),
                    "bid_amount": (
                        None if rng.random() < min_bid_fraction else explicit_amount
                    ),
                }
            requests.append(request)
    for product_id in (None, 3, 3, 7, 5000):
        requests.append(
            {
                "kind": "purge",
                "request_ts": generate_timestamp(),
                "product_id": product_id,
            }
        )
    for _ in range(40):
        start = timestamp_at(hours=-6 * rng.randint(0, 44))
        duration = timedelta(hours=rng.choice([-6, 0, 6, 48, 24 * 365 * 100]))
        requests.append(
            {
                "kind": "history",
                "request_ts": generate_timestamp(),
                "customer_id": rng.choice([None, UNKNOWN_CUSTOMER_ID, *range(1, 9)]),
                "start_time": rng.choice(
                    [None, timestamp_at(days=-30_000), *[start] * 8]
                ),
                "end_time": start + duration,
                "active_only": rng.choice([None, True, True, False, False, False]),
            }
        )

    on_time_delays = [
        timedelta(0),
        timedelta(seconds=2),
        timedelta(minutes=7),
        timedelta(minutes=10),
    ]
    edge_case_delays = [
        timedelta(minutes=10, microseconds=1),
        timedelta(hours=2),
        timedelta(hours=-3),
    ]
    for request, request_id in zip(
        requests, rng.sample(range(1, 10 * len(requests)), len(requests))
    ):
        delay = rng.choice(edge_case_delays if rng.random() < 0.05 else on_time_delays)
        request |= {
            "request_id": request_id,
            "received_ts": request["request_ts"] + delay,
        }
    requests += rng.choices(requests, k=len(requests) // 10)
    rng.shuffle(requests)
    return requests


def generate_retail_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    # (state, country code, country, latitude, longitude); addresses are sampled around these coordinates.
    states = [
        ("Oregon", "US", "United States", 44.0, -120.0),
        ("Maryland", "US", "United States", 44.6, -120.5),
        ("Maine", "US", "United States", 52.0, 179.7),
        ("Oregon", "US", "United States", 89.7, 10.0),
        ("Nevada", "US", "United States", 0.0, 0.0),
        ("Maryland", "CA", "Canada", 44.3, -119.6),
        ("Utah", "us", "united states", -44.0, 60.0),
    ]
    cities = [
        "Zell",
        "zell",
        " Zell",
        "Éden Hill",
        "Éden  hill ",
        "Eden Hill",
        "Ash",
        "Oak",
        "",
    ]
    addresses = []
    for address_id in range(1, 301):
        state_id = rng.randrange(len(states) + 1)
        city_index = rng.randrange(len(cities))
        *_, centre_lat, centre_lon = states[state_id % len(states)]
        latitude = min(
            90.0, round(centre_lat + 0.13 * (city_index - 4) + rng.gauss(0, 0.07), 3)
        )
        longitude = round(
            (centre_lon + 0.3 * (city_index % 3) + rng.gauss(0, 0.1) + 180) % 360 - 180,
            3,
        )
        addresses.append(
            {
                "address_id": address_id,
                "address_line": "1 Main Street",
                "city": cities[city_index],
                "state_province_id": state_id,
                "latitude": None if rng.random() < 0.08 else latitude,
                "longitude": None if rng.random() < 0.04 else longitude,
            }
        )
    addresses += [
        rng.choice(addresses) | {"address_id": duplicate_id}
        for duplicate_id in range(301, 331)
    ]

    person_ids = range(1, 101)
    store_ids = range(201, 251)
    non_maryland_address_ids = [
        row["address_id"] for row in addresses if row["state_province_id"] != 1
    ]
    entity_addresses = set()
    for entity_id in itertools.chain(person_ids, store_ids, [777]):
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            address_id = (
                rng.choice(non_maryland_address_ids)
                if entity_id in store_ids
                else rng.randint(1, 335)
            )
            entity_addresses |= {
                (entity_id, address_id, address_type)
                for address_type in rng.choices(["home", "billing"], k=2)
            }
    orders = []
    for order_id in range(1, 901):
        order_date = timestamp_at(days=-30.5 * rng.randint(0, 35))
        orders.append(
            {
                "sales_order_id": order_id,
                "order_date": order_date,
                "customer_id": rng.choice(
                    [1, rng.randint(1, 125), rng.randint(1, 125)]
                ),
                "ship_to_address_id": rng.randint(1, 335),
                "online_order_flag": rng.random() < 0.7,
                "sub_total": Decimal(
                    rng.choice(["0", "-20", "100", "100", "100", "250.0001"])
                ),
                "total_due": Decimal(rng.choice(["110", "275.5"])),
                "territory_id": rng.choice([None, 1, 1, 2, 3, 4]),
                "sales_person_id": rng.choice([None, 1, 2, 3, 4]),
                "booked_ts": order_date
                + timedelta(days=rng.choice([0, 0, 0, 60, 500])),
            }
        )
    return {
        "state_province": [
            {
                "state_province_id": state_province_id,
                "state_name": name,
                "country_region_code": code,
                "country_name": country,
                "territory_id": 1,
            }
            for state_province_id, (name, code, country, *_) in enumerate(states)
        ],
        "sales_territory": [
            {
                "territory_id": territory_id,
                "territory_name": "North",
                "country_region_code": code,
            }
            for territory_id, code in enumerate(["US", "CA", "us"], 1)
        ],
        "address": addresses,
        "person": [
            {
                "business_entity_id": person_id,
                "person_type": rng.choice(["IN"] * 6 + ["in", "SC"]),
                "first_name": "",
                "last_name": "Doe",
            }
            for person_id in person_ids
        ],
        "sales_store": [
            {
                "business_entity_id": store_id,
                "store_name": rng.choice(["North", "West"]),
                "sales_person_id": rng.choice([None, 1, 1, 2, 3]),
            }
            for store_id in store_ids
        ],
        "business_entity_address": [
            dict(
                zip(
                    ["business_entity_id", "address_id", "address_type"], entity_address
                )
            )
            for entity_address in sorted(entity_addresses)
        ],
        "sales_customer": [
            {
                "customer_id": customer_id,
                "person_id": rng.choice([None, 777, *[rng.choice(person_ids)] * 8]),
                "store_id": rng.choice(
                    [None] * 5 + [777, *[rng.choice(store_ids)] * 5]
                ),
            }
            for customer_id in CUSTOMER_IDS
        ],
        "sales_order_header": orders,
    } | _generate_roads(rng)


def _generate_roads(rng: random.Random) -> dict[str, list[dict]]:
    """Generate a road network with a hub at junction 0 and drive times that often tie or sum to exactly one hour."""
    segments = [
        {
            "segment_id": segment_id,
            "from_junction_id": rng.choice([0, *[rng.randrange(400)] * 9]),
            "to_junction_id": rng.randrange(400),
            "one_way": rng.random() < 0.4,
            "length_m": 1000,
            "drive_seconds": rng.choice([None, 1, 599, 600, 600, 1200, 1800, 3600]),
        }
        for segment_id in range(600)
    ]
    address_junctions = [
        {"address_id": n, "junction_id": rng.randrange(410)} for n in range(10, 333)
    ]
    return {"road_segment": segments, "address_junction": address_junctions}
