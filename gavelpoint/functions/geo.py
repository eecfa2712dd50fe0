"""Spherical distance expressions and a spatial grid index for proximity searches.

A *point* is a struct of latitude and longitude in degrees plus Earth-centred Cartesian coordinates
in km. The grid divides 3D space into cubes, so the poles and the antimeridian need no special
handling. Straight-line distances (*chords*) are only used to accept or reject pairs with a safety
margin; borderline pairs are resolved by great-circle distance.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    expr,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
# Well above the rounding error of a chord length, and well below any meaningful distance.
TOLERANCE_KM = 1e-6
# A cell id packs three 21-bit indexes, which determines the minimum cell size.
INDEX_BITS = 21
MIN_CELL_SIZE_KM = 0.007

AXES = ("x", "y", "z")
_AXIS_WEIGHTS = (1 << 2 * INDEX_BITS, 1 << INDEX_BITS, 1)


def has_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both non-null."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def point() -> Column:
    """Build a point struct from the ``latitude`` and ``longitude`` columns."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    return struct(
        "latitude",
        "longitude",
        (cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def distance_km(left: Column | str, right: Column | str) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    left, right = (F.col(col) if isinstance(col, str) else col for col in (left, right))

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(right[field] - left[field]) / 2), 2)

    cos_lat_product = cos(radians(left["latitude"])) * cos(radians(right["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return asin(least(half_chord, lit(1.0))) * (2 * EARTH_RADIUS_KM)


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def cell_size_for_radius(radius_km: float) -> float:
    """Return a cell size that keeps points within ``radius_km`` in the same or adjacent cells."""
    return max(arc_to_chord_km(radius_km) + TOLERANCE_KM, MIN_CELL_SIZE_KM)


def chord_km(left: str, right: str) -> Column:
    """Compute the chord length between two point columns."""
    return _euclidean_norm(f"{left}.{{axis}} - {right}.{{axis}}")


def bounding_box(point_col: str) -> list[Column]:
    """Aggregate a point column into the ``low`` and ``high`` corners of its bounding box."""

    def aggregate_corner(agg_func: str) -> Column:
        return struct(
            *(expr(f"{agg_func}({point_col}.{axis}) as {axis}") for axis in AXES)
        )

    return [aggregate_corner("min").alias("low"), aggregate_corner("max").alias("high")]


def point_bounding_box(point_col: str) -> list[Column]:
    """Return the ``low`` and ``high`` corners of a single point's zero-size bounding box."""
    corner = struct(*(f"{point_col}.{axis}" for axis in AXES))
    return [corner.alias("low"), corner.alias("high")]


def min_chord_km(left: str, right: str) -> Column:
    """Return a lower bound on the chord length between points in two bounding boxes."""
    return _euclidean_norm(
        f"greatest({left}.low.{{axis}} - {right}.high.{{axis}},"
        f" {right}.low.{{axis}} - {left}.high.{{axis}}, 0D)"
    )


def max_chord_km(left: str, right: str) -> Column:
    """Return an upper bound on the chord length between points in two bounding boxes."""
    return _euclidean_norm(
        f"greatest({left}.high.{{axis}} - {right}.low.{{axis}},"
        f" {right}.high.{{axis}} - {left}.low.{{axis}})"
    )


def grid_cell(point_col: str, cell_size_km: float) -> Column:
    """Return the id of the grid cell containing a point, for cubes of side ``cell_size_km``."""
    if cell_size_km < MIN_CELL_SIZE_KM:
        raise ValueError(f"the grid has no cells below {MIN_CELL_SIZE_KM} km")
    return expr(
        " + ".join(
            f"floor({point_col}.{axis} / {float(cell_size_km)!r}D) * {weight}L"
            for axis, weight in zip(AXES, _AXIS_WEIGHTS)
        )
    )


def cell_offsets(max_steps: int) -> list[int]:
    """Return the cell id offsets of all cells at most ``max_steps`` away on every axis."""
    deltas = itertools.product(range(-max_steps, max_steps + 1), repeat=len(AXES))
    return [
        sum(step * weight for step, weight in zip(delta, _AXIS_WEIGHTS))
        for delta in deltas
    ]


def _euclidean_norm(template: str) -> Column:
    components = [f"({template.format(axis=axis)})" for axis in AXES]
    return expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )
