"""Brute-force reference implementations of the graph and distance computations."""

import math
from collections import defaultdict
from collections.abc import Iterable

Location = tuple[float, float]


def distance_km(origin: Location, destination: Location) -> float:
    delta_lat, delta_lon = (math.radians(b - a) for a, b in zip(origin, destination))
    cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(destination[0])
    )
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def find_component_ids(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
