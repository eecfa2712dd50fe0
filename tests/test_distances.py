"""Test spatial searches and site selection against brute-force pairwise distances."""

import itertools
import random

import pytest

from gavelpoint.functions import geo
from gavelpoint.operators import coverage, proximity
from gavelpoint.operators.relational import create_small_df
from gavelpoint.plans import site_selection
from gavelpoint.plans.market_reports_sql import STATE_RANKING
from gavelpoint.plans.site_selection_sql import MAP, NEAREST_RESELLER
from gavelpoint.streaming.results_sql import MARKET_GAPS
from tests.brute_force import distance_km, find_component_ids
from tests.support import assert_same_rows, collect_rows, run_sql


def generate_points(seed, count):
    """Generate dense, nearby, polar, antimeridian and scattered points, including duplicates."""
    rng = random.Random(seed)
    areas = [
        (45, 7, 0.003),
        (45, 7, 0.3),
        (89.9, 0, 0.2),
        (-20, 180, 0.2),
        (0, 0, 0.2),
        (0, 0, 60),
    ]
    points = []
    for _ in range(count):
        mean_lat, mean_lon, stddev = rng.choice(areas)
        latitude = max(-90.0, min(90.0, rng.gauss(mean_lat, stddev)))
        points.append((latitude, (rng.gauss(mean_lon, stddev) + 180) % 360 - 180))
    return dict(enumerate(points + points[:20]))


def make_points_df(spark, points):
    rows = [(point_id, *coords) for point_id, coords in points.items()]
    df = create_small_df(spark, rows, "id long, latitude double, longitude double")
    return df.select("id", geo.point().alias("point"))


def run_map_query(folder, statement):
    return collect_rows(run_sql(folder, f"WITH {MAP} {statement}"))


@pytest.fixture
def small_leaves(monkeypatch):
    monkeypatch.setattr(proximity, "LEAF_POINTS", 25)


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, data_dir, odd_folder, empty_folder):
    return {"sample": data_dir / "sf0.01", "odd": odd_folder, "empty": empty_folder}[
        request.param
    ]


def test_find_nearest_matches_brute_force(spark, small_leaves):
    probes = generate_points(1, 300)
    targets = generate_points(2, 500)
    probes_df = make_points_df(spark, probes).toDF("probe", "point")
    actual_df = proximity.find_nearest(
        probes_df, ["probe"], make_points_df(spark, targets)
    )
    expected = [
        (
            probe_id,
            *min(
                (distance_km(probe, target), target_id)
                for target_id, target in targets.items()
            ),
        )
        for probe_id, probe in probes.items()
    ]
    assert_same_rows(actual_df.select("probe", "distance_km", "id"), expected)


@pytest.mark.parametrize("radius", [0.1, 4, 3000])
def test_proximity_flag_matches_brute_force(spark, small_leaves, radius):
    probes = generate_points(3, 500)
    targets = generate_points(4, 500)
    actual_df = proximity.with_proximity_flag(
        make_points_df(spark, probes), "near", make_points_df(spark, targets), radius
    )
    expected = [
        (
            probe_id,
            any(distance_km(probe, target) <= radius for target in targets.values()),
        )
        for probe_id, probe in probes.items()
    ]
    assert_same_rows(actual_df.drop("point"), expected)


def test_distance_clusters_match_connected_components(spark, small_leaves):
    points = generate_points(5, 900)
    edges = [
        (src, dst)
        for src, dst in itertools.combinations_with_replacement(points, 2)
        if distance_km(points[src], points[dst]) <= 5
    ]
    clusters_df = proximity.cluster_by_distance(
        make_points_df(spark, points), 5
    ).select("id", "group_id")
    assert_same_rows(clusters_df, list(find_component_ids(edges).items()))


def test_sum_within_radius_matches_brute_force(spark):
    sites = generate_points(6, 100)
    points = generate_points(7, 5000)
    actual_df = coverage.sum_within_radius(
        make_points_df(spark, sites).toDF("site_id", "centre"),
        make_points_df(spark, points),
        ["id"],
        30,
    )
    covered_ids = {
        site_id: [
            point_id
            for point_id, point in points.items()
            if distance_km(centre, point) <= 30
        ]
        for site_id, centre in sites.items()
    }
    assert_same_rows(
        actual_df, [(site_id, sum(ids)) for site_id, ids in covered_ids.items() if ids]
    )


def test_each_selected_site_maximises_marginal_gain(spark, folder):
    demand = run_map_query(
        folder, "SELECT address_id, latitude, longitude, sales FROM demand"
    )
    candidates = run_map_query(
        folder,
        """SELECT state, city, latitude, longitude FROM centre
        ANTI JOIN (FROM place SEMI JOIN store_link USING (address_id)) USING (city, state)""",
    )
    demand_by_site = {
        (state, city): {row for row in demand if distance_km(centre, row[1:3]) <= 50}
        for state, city, *centre in candidates
    }
    expected, covered = [], set()
    while demand_by_site and len(expected) < 10:
        gains = {
            site: sum(row[3] for row in rows - covered)
            for site, rows in demand_by_site.items()
        }
        site = max(sorted(gains), key=gains.get)
        if gains[site] <= 0:
            break
        covered |= demand_by_site[site]
        expected.append((len(expected) + 1, site[1], site[0], gains[site]))
    assert collect_rows(site_selection.choose_store_sites(spark, folder)) == expected


def test_demand_centres_match_weighted_k_means(spark, folder):
    points = run_map_query(
        folder,
        """SELECT latitude, longitude, sales FROM demand SEMI JOIN place USING (address_id)
        WHERE sales > 0 ORDER BY sales DESC, address_id""",
    )
    centres = [point[:2] for point in points[:10]]
    for _ in range(10):
        clusters = [[] for _ in centres]
        for point in points:
            distances = [distance_km(point[:2], centre) for centre in centres]
            clusters[distances.index(min(distances))].append(point)
        weights = [sum(point[2] for point in cluster) for cluster in clusters]
        for index, (cluster, weight) in enumerate(zip(clusters, weights)):
            if cluster:
                centres[index] = [
                    sum(point[axis] * float(point[2] / weight) for point in cluster)
                    for axis in (0, 1)
                ]
    expected = [
        (index + 1, *centre, len(clusters[index]), weights[index])
        for index, centre in enumerate(centres)
    ]
    assert_same_rows(site_selection.demand_centres(spark, folder), expected)


@pytest.mark.parametrize("minutes", [60.0, 100_000.0])
def test_recommends_largest_market_gap_meeting_min_drive_time(spark, data_dir, minutes):
    folder = data_dir / "sf0.01"
    gaps = {
        (state, city): gap
        for city, state, *_, gap in collect_rows(run_sql(folder, MARKET_GAPS))
    }
    reseller_km = {
        (state, city): km
        for city, state, *_, km in collect_rows(run_sql(folder, NEAREST_RESELLER))
    }
    ranks = {
        state: rank
        for state, _, _, rank, _ in collect_rows(run_sql(folder, STATE_RANKING))
    }
    store_state_rows = run_map_query(
        folder, "SELECT state FROM place JOIN store_link USING (address_id)"
    )
    served_states = {state for (state,) in store_state_rows}
    markets = {
        "strong": {state for state, rank in ranks.items() if rank <= 10}
        & served_states,
        "unserved": set(ranks) - served_states,
    }
    expected = []
    for market, states in markets.items():
        candidates = [
            site for site in sorted(gaps) if site[0] in states and gaps[site] > 0
        ]
        candidates = [site for site in candidates if reseller_km[site] is not None]
        eligible = [
            site for site in candidates if reseller_km[site] * 1.3 / 65 * 60 >= minutes
        ]
        best = (
            max(eligible, key=gaps.get)
            if eligible
            else max(candidates, key=reseller_km.get)
        )
        expected.append((market, *best, bool(eligible)))
    actual_df = site_selection.site_recommendation(
        spark, folder, min_drive_minutes=minutes
    )
    assert (
        collect_rows(actual_df.select("market", "state", "city", "far_enough"))
        == expected
    )


def test_recommendations_are_empty_without_sales(spark, empty_folder):
    assert site_selection.site_recommendation(spark, empty_folder).isEmpty()
