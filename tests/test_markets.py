"""Test market reports against hand-computed results for nine orders, and market job output."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from gavelpoint.plans import (
    market_jobs,
    market_jobs_sql,
    market_reports,
    market_reports_sql,
)
from gavelpoint.sources.output import OutputFolder
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    stopped_at_commit,
    write_tables,
)

# Synthetic data chosen so that the draft and final definitions give different results.
ADDRESSES = {
    1: ("Portland", "Oregon"),
    2: ("Lebanon", "Oregon"),
    3: ("Baltimore", "Maryland"),
    4: ("Portland", "Maine"),
    5: ("Toronto", "Ontario"),
    6: ("Reno", "Nevada"),
}
STORES = {21: "North", 22: "West"}
REGISTERED_ADDRESS_IDS = {
    11: [1],
    12: [2],
    13: [3],
    14: [4],
    15: [5],
    21: [1, 2],
    22: [6],
}
# (customer ID, ship-to address ID, online flag, amount)
ORDERS = [
    (11, 1, True, 100),
    (12, 2, True, 300),
    (12, 1, True, 50),
    (13, 3, True, 80),
    (13, 3, False, 20),
    (14, 4, True, 80),
    (15, 5, True, 999),
    (21, 1, False, 200),
    (22, 6, False, 500),
]
EXPECTED = [
    (
        "top_reseller_cities",
        {"limit": 2},
        [("Reno", "Nevada", 500), ("Lebanon", "Oregon", 200)],
    ),
    (
        "store_candidates",
        {},
        [("Baltimore", "Maryland", 100, 0, 100), ("Portland", "Maine", 80, 0, 80)],
    ),
    (
        "store_candidates",
        {"reseller_limit": 1, "limit": 1},
        [("Lebanon", "Oregon", 350, 200, 150)],
    ),
    (
        "state_ranking_registered",
        {},
        [
            ("Oregon", 450, 400, 1, 1),
            ("Maryland", 100, None, 2, 2),
            ("Maine", 80, None, 3, 2),
        ],
    ),
    (
        "state_ranking",
        {},
        [("Oregon", 450, 200, 1, 1), ("Maine", 80, 0, 2, 2), ("Maryland", 80, 0, 2, 2)],
    ),
    (
        "market_gap_registered",
        {},
        [("Lebanon", 350, 200, 150), ("Portland", 100, 200, -100)],
    ),
    ("market_gap", {}, [("Lebanon", 300, 0, 300), ("Portland", 150, 200, -50)]),
    ("city_demand_registered", {}, [("Baltimore", 100)]),
    ("city_demand", {}, [("Baltimore", 80)]),
    ("city_demand", {"country": "Canada", "state": "Ontario"}, [("Toronto", 999)]),
    ("territory_city_sales", {}, [("Lebanon", 770), ("Portland", 770), ("Reno", 770)]),
]


@pytest.fixture(scope="module")
def nine_orders(tmp_path_factory):
    states = list(dict.fromkeys(state for _, state in ADDRESSES.values()))
    return write_tables(
        tmp_path_factory.mktemp("nine_orders"),
        state_province=[
            {
                "state_province_id": state_id,
                "state_name": state,
                "country_name": "Canada" if state == "Ontario" else "United States",
            }
            for state_id, state in enumerate(states)
        ],
        address=[
            {
                "address_id": address_id,
                "city": city,
                "state_province_id": states.index(state),
            }
            for address_id, (city, state) in ADDRESSES.items()
        ],
        sales_territory=[{"territory_id": 1, "country_region_code": "US"}],
        sales_store=[
            {"business_entity_id": store_id, "store_name": name, "sales_person_id": 7}
            for store_id, name in STORES.items()
        ],
        person=[
            {"business_entity_id": n, "person_type": "IN"}
            for n in REGISTERED_ADDRESS_IDS.keys() - STORES
        ],
        sales_customer=[
            {"customer_id": n, "store_id" if n in STORES else "person_id": n}
            for n in REGISTERED_ADDRESS_IDS
        ],
        business_entity_address=[
            {"business_entity_id": entity_id, "address_id": address_id}
            for entity_id, address_ids in REGISTERED_ADDRESS_IDS.items()
            for address_id in address_ids
        ],
        sales_order_header=[
            {
                "customer_id": customer_id,
                "ship_to_address_id": address_id,
                "online_order_flag": is_online,
                "sub_total": Decimal(amount),
                "total_due": amount * Decimal("1.1"),
                "territory_id": 1,
                "sales_person_id": 7 if customer_id in STORES else None,
            }
            for customer_id, address_id, is_online, amount in ORDERS
        ],
    )


@pytest.mark.parametrize(
    "report, options, expected", EXPECTED, ids=[row[0] for row in EXPECTED]
)
def test_report_on_nine_orders(spark, nine_orders, report, options, expected):
    assert (
        collect_rows(getattr(market_reports, report)(spark, nine_orders, **options))
        == expected
    )


@pytest.mark.parametrize(
    "job, count",
    [(market_jobs.site_report_final, 4), (market_jobs.site_study_draft, 8)],
)
def test_site_study_overwrites_reports_and_preserves_row_order(
    spark, odd_folder, tmp_path, job, count
):
    job(spark, odd_folder, tmp_path, country="Canada")
    job(spark, odd_folder, tmp_path)
    report_paths = OutputFolder(spark, tmp_path).paths
    assert len(report_paths) == count
    for name, (path,) in report_paths.items():
        actual = pq.read_table(path.removeprefix("file:"))
        expected = run_sql(odd_folder, getattr(market_reports_sql, name.upper()))
        assert (actual.column_names, collect_rows(actual)) == (
            expected.column_names,
            collect_rows(expected),
        )


def test_city_sales_refresh_resumes_without_double_counting(
    spark, odd_folder, tmp_path
):
    expected = collect_rows(run_sql(odd_folder, market_jobs_sql.REFRESH_CITY_SALES))
    with stopped_at_commit(3):
        market_jobs.refresh_city_sales(spark, odd_folder, tmp_path, batches=5)
    for _ in range(2):
        assert_same_rows(
            market_jobs.refresh_city_sales(spark, odd_folder, tmp_path), expected
        )
