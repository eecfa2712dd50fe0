"""Exact nearest-neighbour searches that avoid comparing all pairs of nearby points.

Points are indexed in a hierarchical grid. A search starts from pairs of coarse cells and expands
cells into their children, one join per level. After each join it prunes the pairs whose bounding
boxes are farther apart than the closest two points found so far. A dense area therefore adds a few
levels rather than more candidate pairs.

Inputs have a ``point`` column. A *node* represents a cell: its cell id, the bounding box of its
points, and the ``id`` and ``point`` of the point with the lowest id.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from gavelpoint.functions import geo
from gavelpoint.functions.arrays import constant_array
from gavelpoint.operators.components import connected_components
from gavelpoint.operators.relational import broadcast_if_small, join_aggregate
from gavelpoint.session import checkpoint

# Cells are split in four along each axis until none holds more than LEAF_POINTS locations.
SPLIT = 4
LEAF_POINTS = 128
# Cubic cells of this size all touch at the centre of the Earth, so they are all adjacent.
WHOLE_EARTH_KM = 8192.0


@dataclass(frozen=True)
class _GridLevel:
    """One level of the grid index: ``size`` rows, each with a ``node`` and its ``parent`` cell."""

    nodes: DataFrame
    size: int


def find_nearest(
    query_points: DataFrame, key: Sequence[str], targets: DataFrame
) -> DataFrame:
    """Return each query point's ``key`` with the ``id`` and ``distance_km`` of its nearest target.

    There is no distance limit. Ties are broken by lowest id. Without targets, the result is empty.
    """
    top_level, *lower_levels = _build_grid_levels(
        _deduplicate_locations(targets), WHOLE_EARTH_KM
    )
    pairs = _join_neighbour_cells(
        query_points.select(*key, "point"), top_level, WHOLE_EARTH_KM
    )
    return _find_closest_pairs(pairs, key, lower_levels, ["other"])


def with_proximity_flag(
    query_points: DataFrame, output_col: str, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``output_col``, which is true if any target is at most ``radius_km`` from the point.

    Where targets are dense, most query points share a small cell with one and skip the search.
    """
    locations = _deduplicate_locations(targets)
    cell_size = geo.cell_size_for_radius(radius_km)
    clique_cell = geo.grid_cell("point", _clique_cell_size(radius_km))
    target_cells = locations.select(
        clique_cell.alias("_clique"), lit(True).alias("_shared")
    ).distinct()
    indexed = query_points.withColumns(
        {
            "_clique": clique_cell,
            "_location": struct("point.latitude", "point.longitude"),
        }
    )
    flagged = join_aggregate(indexed, target_cells, "_clique", "left")

    top_level, *lower_levels = _build_grid_levels(locations, cell_size)
    unmatched = (
        flagged.filter(col("_shared").isNull()).select("_location", "point").distinct()
    )
    pairs = _join_neighbour_cells(unmatched, top_level, cell_size)
    distances = _find_closest_pairs(
        pairs, ["_location"], lower_levels, ["other"], radius_km
    ).drop("id")
    is_near = coalesce("_shared", col("distance_km") <= radius_km, lit(False))
    joined = join_aggregate(flagged, distances, "_location", "left")
    return joined.select(*query_points.columns, is_near.alias(output_col))


def cluster_by_distance(points: DataFrame, radius_km: float) -> DataFrame:
    """Add ``group_id``, the lowest ``id`` reachable in hops of at most ``radius_km``.

    Cells are small enough that all points in a cell are neighbours, so only cells need to be
    linked. The size of the Earth bounds the number of cells.
    """
    cell_size = _clique_cell_size(radius_km)
    key = ["one_id", "other_id"]
    top_level, *lower_levels = _build_grid_levels(
        _deduplicate_locations(points), cell_size
    )
    cells = checkpoint(top_level.nodes.select("node"))
    positive_offsets = [offset for offset in geo.cell_offsets(2) if offset > 0]
    pairs = (
        explode_neighbour_cells(cells.toDF("one"), col("one.cell"), positive_offsets)
        .join(cells.toDF("other"), col("cell") == col("other.cell"))
        .select("one.id", "other.id", "one", "other")
        .toDF(*key, "one", "other")
    )
    closest = _find_closest_pairs(pairs, key, lower_levels, ["one", "other"], radius_km)
    edges = closest.filter(col("distance_km") <= radius_km).select(key)
    groups = (
        cells.select("node.cell", col("node.id").alias("node"))
        .join(connected_components(edges), "node", "left")
        .select("cell", coalesce("component", "node").alias("group_id"))
    )
    return (
        points.withColumn("cell", geo.grid_cell("point", cell_size))
        .join(groups, "cell")
        .drop("cell")
    )


def explode_neighbour_cells(
    rows: DataFrame, base_cell: Column, offsets: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per ``cell`` at the given offsets from ``base_cell``."""
    offset = explode(constant_array(offsets))
    return rows.withColumn("cell", offset).withColumn("cell", col("cell") + base_cell)


def _clique_cell_size(radius_km: float) -> float:
    """Return the side length of a cell whose points are all within the radius of each other."""
    return (geo.arc_to_chord_km(radius_km) - geo.TOLERANCE_KM) / math.sqrt(3)


def _deduplicate_locations(points: DataFrame) -> DataFrame:
    """Deduplicate points by location, keeping the lowest id."""
    distinct = points.groupBy("point.latitude", "point.longitude").agg(
        F.min("id").alias("id")
    )
    return checkpoint(distinct.select("id", geo.point().alias("point")))


def _build_grid_levels(locations: DataFrame, cell_size: float) -> list[_GridLevel]:
    """Build levels from ``cell_size`` down until cells fit ``LEAF_POINTS``, then a point level."""
    cells = [geo.grid_cell("point", cell_size)]
    while (cell_size := cell_size / SPLIT) >= geo.MIN_CELL_SIZE_KM:
        cells.append(geo.grid_cell("point", cell_size))
    level_stats = (
        locations.select(posexplode(array(*cells)).alias("depth", "cell"))
        .groupBy("depth", "cell")
        .count()
        .groupBy("depth")
        .agg(count("*"), F.max("count"), F.sum("count"))
        .collect()
    )
    representative = [F.min("id").alias("id"), min_by("point", "id").alias("point")]
    node = struct("cell", *geo.bounding_box("point"), *representative).alias("node")
    levels, parent = [], lit(0)
    for depth, cell_count, max_cell_points, point_count in sorted(level_stats) or [
        (0, 0, 0, 0)
    ]:
        indexed = locations.withColumns({"parent": parent, "cell": cells[depth]})
        levels.append(
            _GridLevel(
                indexed.groupBy("parent", "cell").agg(node).drop("cell"), cell_count
            )
        )
        parent = cells[depth]
        if max_cell_points <= LEAF_POINTS:
            break
    point_node = struct(*geo.point_bounding_box("point"), "id", "point").alias("node")
    return [
        *levels,
        _GridLevel(locations.select(parent.alias("parent"), point_node), point_count),
    ]


def _join_neighbour_cells(
    query_points: DataFrame, level: _GridLevel, cell_size: float
) -> DataFrame:
    """Join each query point (``one``) to the nodes (``other``) of its own and adjacent cells."""
    offsets = geo.cell_offsets(1)
    nodes = explode_neighbour_cells(
        level.nodes.select(col("node").alias("other")), col("other.cell"), offsets
    )
    indexed = query_points.withColumns(
        {
            "cell": geo.grid_cell("point", cell_size),
            "one": struct(*geo.point_bounding_box("point"), "point"),
        }
    )
    pairs = indexed.join(broadcast_if_small(nodes, level.size * len(offsets)), "cell")
    return pairs.drop("cell", "point")


def _find_closest_pairs(
    pairs: DataFrame,
    key: Sequence[str],
    levels: Sequence[_GridLevel],
    expand_cols: Sequence[str],
    radius_km: float | None = None,
) -> DataFrame:
    """Return the ``distance_km`` and ``other.id`` of the closest pair of points for each ``key``.

    ``expand_cols`` names the node columns that hold cells rather than points. With a radius, the
    result is exact only as to whether the distance is within it: the search accepts any pair that
    close, and a key with no such pair may be omitted.
    """
    chords = {
        "shortest": geo.min_chord_km("one", "other"),
        "seen": geo.chord_km("one.point", "other.point"),
    }
    lower_bound = col("shortest")
    upper_bound = col("seen")
    best = col("best")
    min_upper_bound = F.min(upper_bound).over(Window.partitionBy(*key))
    should_expand = lower_bound <= best + geo.TOLERANCE_KM
    if radius_km is not None:
        max_chord = geo.arc_to_chord_km(radius_km)
        should_expand = when(
            best < max_chord - geo.TOLERANCE_KM, upper_bound == best
        ).otherwise(lower_bound <= max_chord + geo.TOLERANCE_KM)
    for level, node_col in itertools.product(levels, expand_cols):
        children = broadcast_if_small(
            level.nodes.withColumnRenamed("node", node_col), level.size
        )
        pairs = (
            pairs.withColumns(chords)
            .withColumns({"best": min_upper_bound, "parent": col(f"{node_col}.cell")})
            .filter(should_expand)
            .drop(node_col, "best", *chords)
            .join(children, "parent")
        )
    distance = geo.distance_km("one.point", "other.point").alias("distance_km")
    closest = F.min(struct(distance, "other.id")).alias("closest")
    return pairs.groupBy(*key).agg(closest).select(*key, "closest.*")
