"""Weighted k-means clustering of geographic coordinates."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from gavelpoint.functions import geo
from gavelpoint.operators.relational import create_small_df
from gavelpoint.session import checkpoint


def weighted_kmeans(
    points: DataFrame, num_clusters: int, num_iterations: int
) -> DataFrame:
    """Compute centroids for ``points``, which have an ``id``, coordinates and positive ``weight``.

    Centroids are initialised at the highest-weight points. Each iteration assigns every point to
    its nearest centroid, then moves each non-empty cluster's centroid to the weighted mean latitude
    and longitude. An iteration is one aggregation that shuffles one row per task and centroid. The
    ``points`` and ``weight`` output columns reflect the last assignment.
    """
    geo_points = checkpoint(points.select("id", "weight", geo.point().alias("point")))
    seed_points = geo_points.orderBy(desc("weight"), "id").take(num_clusters)
    centroids = [(row.point.latitude, row.point.longitude) for row in seed_points]
    weight = col("weight").cast("double")
    weighted_means = [
        (F.sum(weight * col(f"point.{coordinate}")) / F.sum(weight)).alias(coordinate)
        for coordinate in ("latitude", "longitude")
    ]
    cluster_stats = {}
    for _ in range(num_iterations if centroids else 0):
        clusters = geo_points.groupBy(
            _nearest_centroid_index(centroids).alias("centre")
        ).agg(
            *weighted_means, count("*").alias("points"), F.sum("weight").alias("weight")
        )
        cluster_stats = {}
        for row in clusters.collect():
            centroids[row.centre] = row.latitude, row.longitude
            cluster_stats[row.centre] = row.points, row.weight
    rows = [
        (index + 1, *centroid, *cluster_stats.get(index, (0, 0)))
        for index, centroid in enumerate(centroids)
    ]
    schema = "centre_id int, latitude double, longitude double, points long, weight decimal(38,4)"
    return create_small_df(points.sparkSession, rows, schema)


def _nearest_centroid_index(centroids: list[tuple[float, float]]) -> Column:
    """Return the index of the centroid nearest to ``point``, breaking ties by lowest index."""

    def build_squared_chord_expr(latitude: float, longitude: float) -> str:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        unit_vector = (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )
        deltas = [
            f"(point.{axis} - {coord * geo.EARTH_RADIUS_KM!r}D)"
            for axis, coord in zip(geo.AXES, unit_vector)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    squared_chords = f"array({', '.join(build_squared_chord_expr(*centroid) for centroid in centroids)})"
    return expr(f"array_position({squared_chords}, array_min({squared_chords})) - 1")
