"""Compute site coverage without joining each site to every point within its radius.

Points are pre-aggregated into grid subcells (the ``patch`` column). A subcell fully inside a site's
radius contributes one row; per-point distances are computed only for subcells on the boundary.

``sites`` have a ``site_id`` and a ``centre`` point; ``points`` have a ``point`` and value columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    desc,
    explode,
    sort_array,
    struct,
    when,
)

from gavelpoint.functions import geo
from gavelpoint.operators.proximity import explode_neighbour_cells
from gavelpoint.operators.relational import join_aggregate
from gavelpoint.session import checkpoint

# A power of two, so that each subcell lies in exactly one cell.
SUBCELLS_PER_CELL = 16


def sum_within_radius(
    sites: DataFrame, points: DataFrame, value_cols: Sequence[str], radius_km: float
) -> DataFrame:
    """Sum ``value_cols`` per ``site_id`` over the points at most ``radius_km`` away."""
    agg_exprs = [F.sum(value_col).alias(value_col) for value_col in value_cols]
    intersections = _join_intersecting_subcells(sites, points, radius_km, agg_exprs)
    boundary_points = (
        intersections.filter(~col("is_inside"))
        .select("site_id", "centre", "patch")
        .join(points.withColumn("patch", _subcell(radius_km)), "patch")
        .filter(geo.distance_km("centre", "point") <= radius_km)
    )
    columns = ["site_id", *value_cols]
    covered = (
        intersections.filter("is_inside")
        .select(columns)
        .union(boundary_points.select(columns))
    )
    return covered.groupBy("site_id").agg(*agg_exprs)


def greedy_max_coverage(
    sites: DataFrame,
    points: DataFrame,
    value_col: str,
    radius_km: float,
    max_sites: int,
    tie_break_cols: Sequence[str],
) -> list[Row]:
    """Greedily select up to ``max_sites`` sites by largest positive marginal gain in ``value_col``.

    Points covered by the same set of sites are first aggregated into one zone. The number of zones
    depends on how coverage areas overlap, not on the number of points, and each selection takes one
    pass over the zones.
    """
    zones = checkpoint(_aggregate_coverage_zones(sites, points, value_col, radius_km))
    selected_sites: list[Row] = []
    while len(selected_sites) < max_sites:
        best_site = (
            zones.select(explode("site_ids").alias("site_id"), value_col)
            .groupBy("site_id")
            .agg(F.sum(value_col).alias(value_col))
            .filter(col(value_col) > 0)
            .join(sites.drop("centre"), "site_id")
            .orderBy(desc(value_col), *tie_break_cols)
            .first()
        )
        if best_site is None:
            break
        selected_sites.append(best_site)
        zones = zones.filter(~array_contains("site_ids", best_site.site_id))
    return selected_sites


def _aggregate_coverage_zones(
    sites: DataFrame, points: DataFrame, value_col: str, radius_km: float
) -> DataFrame:
    """Group points by the ``site_ids`` that cover them and sum ``value_col``."""

    def collect_sites_where(condition: Column, site: Column) -> Column:
        return sort_array(collect_list(when(condition, site)))

    def covers_point(site: Column) -> Column:
        return geo.distance_km(site["centre"], "point") <= radius_km

    sites_by_subcell = (
        _join_intersecting_subcells(sites, points, radius_km, [])
        .groupBy("patch")
        .agg(
            collect_sites_where(col("is_inside"), col("site_id")).alias("inside"),
            collect_sites_where(~col("is_inside"), struct("site_id", "centre")).alias(
                "crossing"
            ),
        )
    )
    site_ids = concat("inside", F.filter("crossing", covers_point)["site_id"])
    return (
        join_aggregate(
            points.withColumn("patch", _subcell(radius_km)), sites_by_subcell, "patch"
        )
        .groupBy(site_ids.alias("site_ids"))
        .agg(F.sum(value_col).alias(value_col))
    )


def _join_intersecting_subcells(
    sites: DataFrame, points: DataFrame, radius_km: float, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Join each site to the subcells its radius intersects; ``is_inside`` flags full coverage."""
    radius_chord_km = geo.arc_to_chord_km(radius_km)
    cell_size = geo.cell_size_for_radius(radius_km)
    grid_cols = [
        geo.grid_cell("point", cell_size).alias("cell"),
        _subcell(radius_km).alias("patch"),
    ]
    subcells = points.groupBy(grid_cols).agg(
        struct(*geo.bounding_box("point")).alias("box"), *agg_exprs
    )
    site_cells = explode_neighbour_cells(
        sites.select(
            "site_id",
            "centre",
            struct(*geo.point_bounding_box("centre")).alias("site_box"),
        ),
        geo.grid_cell("centre", cell_size),
        geo.cell_offsets(1),
    )
    return (
        subcells.join(site_cells, "cell")
        .filter(
            geo.min_chord_km("site_box", "box") <= radius_chord_km + geo.TOLERANCE_KM
        )
        .withColumn(
            "is_inside",
            geo.max_chord_km("site_box", "box") < radius_chord_km - geo.TOLERANCE_KM,
        )
    )


def _subcell(radius_km: float) -> Column:
    return geo.grid_cell(
        "point", geo.cell_size_for_radius(radius_km) / SUBCELLS_PER_CELL
    )
