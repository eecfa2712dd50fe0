"""Check that every report and job with a SQL equivalent returns the same rows and types."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from gavelpoint.plans import (
    auction_jobs,
    auction_jobs_sql,
    auction_reports,
    auction_reports_sql,
    estimates,
    estimates_sql,
    market_jobs,
    market_jobs_sql,
    market_reports,
    market_reports_sql,
    quality,
    quality_sql,
    site_selection,
    site_selection_sql,
)
from gavelpoint.streaming import auctions, boards, results_sql, traffic
from tests.support import assert_same_rows, finely_sliced, collect_rows, run_sql

MODULES = {
    auction_jobs: auction_jobs_sql,
    auction_reports: auction_reports_sql,
    market_jobs: market_jobs_sql,
    market_reports: market_reports_sql,
    quality: quality_sql,
    site_selection: site_selection_sql,
}
STATEMENTS = {
    query: getattr(sql_module, name.upper())
    for module, sql_module in MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(sql_module, name.upper())
} | {
    estimates.approx_heavy_traffic: estimates_sql.HEAVY_TRAFFIC,
    auctions.stream_bids: results_sql.BID_OUTCOMES,
    boards.stream_quotes: results_sql.QUOTE_BOARD,
    boards.stream_outbid_notices: results_sql.OUTBID_NOTICES,
    boards.stream_market_gap: results_sql.MARKET_GAPS,
    traffic.stream_bid_activity: results_sql.BID_ACTIVITY,
    traffic.stream_bidder_sessions: results_sql.BIDDER_SESSIONS,
}
RANKINGS = {
    "city_demand",
    "city_demand_registered",
    "conflict_free_candidates",
    "market_gap",
    "market_gap_merged_spellings",
    "market_gap_registered",
    "online_sales_by_city",
    "reseller_sales_by_city",
    "state_ranking",
    "state_ranking_registered",
    "store_candidates",
    "store_candidates_final",
    "territory_city_sales",
    "top_reseller_cities",
    "top_resellers",
}


@pytest.fixture(scope="module", params=STATEMENTS, ids=lambda query: query.__name__)
def query(request):
    return request.param


@pytest.fixture(scope="module")
def folders(data_dir, odd_folder, empty_folder):
    return {
        "sample": str(data_dir / "sf0.001"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(spark, query, folders):
    """Run the query on all datasets concurrently, slicing every hot key in the edge-case data."""

    def run_query(session, folder):
        return query(session, folder).toArrow()

    sessions = dict.fromkeys(folders, spark) | {"odd": spark.newSession()}
    with finely_sliced(sessions["odd"]), ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_query, sessions[name], folders[name])
            for name in folders
        }


def get_column_types(table):
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_matches_sql(query, folders, results, tables):
    actual = results[tables].result()
    expected = run_sql(folders[tables], STATEMENTS[query])
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    if query.__name__ in RANKINGS:
        assert collect_rows(actual) == collect_rows(expected)
