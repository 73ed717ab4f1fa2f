"""Test nearest-neighbour search and distance-based clustering against brute-force results."""

from math import asin, cos, floor, radians, sin, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyard.functions import geo
from tallyard.operators import proximity
from tests.building import create_df
from tests.comparing import to_sorted_rows

Point = tuple[float, float]


def generate_points() -> list[Point]:
    """Generate a city cluster with a dense hotspot, duplicates, and date line and polar points."""
    rng = Random(0)

    def sample_around(
        latitude: float, longitude: float, stddev: float, n: int
    ) -> list[Point]:
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(n)
        ]

    coords = (
        sample_around(41.39, 2.17, 0.012, 120)
        + sample_around(41.39, 2.17, 0.0001, 60)
        + [(41.4, 2.2)] * 10
    )
    coords += [
        (0.0, 179.999),
        (0.0, -179.999),
        (89.999, 0.0),
        (89.999, 180.0),
        (-30.0, 30.0),
    ]
    return rng.sample(coords, len(coords))


POINTS = generate_points()


def haversine_metres(a: Point, b: Point) -> float:
    lat_a, lon_a, lat_b, lon_b = map(radians, (*a, *b))
    lon_term = cos(lat_a) * cos(lat_b) * sin((lon_a - lon_b) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * asin(sqrt(sin((lat_a - lat_b) / 2) ** 2 + lon_term))


@pytest.fixture(params=["plain", "crowded"])
def points(request, spark):
    if request.param == "crowded":
        request.getfixturevalue("tiny_thresholds")
    rows = [(0, point_id, *point) for point_id, point in enumerate(POINTS)]
    coords_df = create_df(
        spark, "layer int, id bigint, latitude double, longitude double", rows
    )
    cartesian_df = coords_df.withColumns(
        geo.to_cartesian(F.col("latitude"), F.col("longitude"))
    )
    return cartesian_df.drop("latitude", "longitude")


def test_nearest_rounds_to_metres_and_breaks_ties_by_lowest_id(points):
    expected = {}
    for source_id in range(0, len(POINTS), 2):
        matches = [
            (
                floor(haversine_metres(POINTS[source_id], POINTS[target_id]) + 0.5),
                target_id,
            )
            for target_id in range(1, len(POINTS), 2)
        ]
        if min(matches)[0] <= 500:
            expected[source_id] = min(matches)

    is_even = F.col("id") % 2 == 0
    actual = proximity.nearest(
        points.filter(is_even), points.filter(~is_even), radius=500
    )
    matches = to_sorted_rows(actual.select("id", "distance", "target"))
    assert {row[0]: row[1:] for row in matches} == expected


def test_distance_clusters_match_connected_components(points):
    clusters: list[set[int]] = []
    for point_id, point in enumerate(POINTS):
        nearby = [
            c
            for c in clusters
            if any(haversine_metres(point, POINTS[other_id]) <= 400 for other_id in c)
        ]
        clusters = [c for c in clusters if c not in nearby] + [
            {point_id}.union(*nearby)
        ]

    actual = proximity.cluster_by_distance(points, radius=400).select(
        "id", "label", "n_members"
    )
    assert sorted(to_sorted_rows(actual)) == sorted(
        (n, min(c), len(c)) for c in clusters for n in c
    )
