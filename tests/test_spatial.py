"""Distances, nearest city, radius pairs against brute force, and polygon tests."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators.spatial import assign_timezone, nearest_zone, pairs_within_radius


def _dist(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la double, lo double, lb double, lob double")
    return df.select(haversine_km("la", "lo", "lb", "lob").alias("d")).first()["d"]


def test_known_distances(spark):
    assert _dist(spark, (-33.865, 151.209), (-37.814, 144.963)) == pytest.approx(713.710, abs=1e-3)
    assert _dist(spark, (0.0, 179.999), (0.0, -179.999)) == pytest.approx(0.222, abs=1e-3)
    assert _dist(spark, (0.0, 0.0), (0.0, 180.0)) == pytest.approx(20015.087, abs=1e-3)
    assert _dist(spark, (None, 0.0), (0.0, 1.0)) is None


def _py_dist(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_pairs_within_radius_equals_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    # Clusters at a pole, on the antimeridian and in a city, plus scattered points.
    for centre in [(89.999, 0.0), (0.0, 180.0), (-33.87, 151.2)]:
        for _ in range(120):
            lon = centre[1] + rnd.uniform(-0.02, 0.02)
            lon = (lon + 180.0) % 360.0 - 180.0
            pts.append((min(90.0, centre[0] + rnd.uniform(-0.01, 0.01)), lon))
    pts += [(rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for _ in range(100)]
    rows = [(i, la, lo) for i, (la, lo) in enumerate(pts)]
    df = spark.createDataFrame(rows, "user_id long, lat double, lon double")
    for hot in (50_000, 20):
        got = {(r.user_left, r.user_right) for r in pairs_within_radius(df, 1.0, hot_cell_points=hot).collect()}
        want = {(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if _py_dist(a[1:], b[1:]) <= 1.0}
        assert got == want and len(want) > 1000


def test_radius_must_be_positive(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "user_id long, lat double, lon double")
    with pytest.raises(ValueError):
        pairs_within_radius(df, 0)


def test_nearest_zone_ties_and_nulls(spark):
    cities = spark.createDataFrame(
        [(1, "Beta", 0.0, 1.0, "UTC"), (2, "Alpha", 0.0, -1.0, "UTC"), (3, "Nowhere", None, None, "UTC")],
        "id long, city string, city_lat double, city_lon double, timezone string",
    )
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 5.0), (3, 0.0, 0.9)], "k int, lat double, lon double")
    got = {r.k: r.city for r in nearest_zone(pts, cities).collect()}
    assert got == {1: "Alpha", 2: None, 3: "Beta"}


def test_point_in_polygon(spark):
    shapes = spark.createDataFrame(
        [
            ("Zone/B", [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0)]),
            ("Zone/A", [(5.0, 5.0), (5.0, 20.0), (20.0, 20.0), (20.0, 5.0)]),
            # A concave ring: a square with a notch cut into its top edge.
            ("Zone/C", [(30.0, 0.0), (40.0, 0.0), (40.0, 10.0), (35.0, 10.0), (35.0, 5.0), (34.0, 5.0), (34.0, 10.0), (30.0, 10.0)]),
        ],
        "timezone string, ring array<struct<lat double, lon double>>",
    )
    pts = spark.createDataFrame(
        [(1, 2.0, 2.0), (2, 7.0, 7.0), (3, 50.0, 50.0), (4, None, 1.0), (5, 34.5, 8.0), (6, 34.5, 2.0)],
        "k int, lat double, lon double",
    )
    got = {r.k: r.timezone for r in assign_timezone(pts, shapes).collect()}
    assert got == {1: "Zone/B", 2: "Zone/A", 3: None, 4: None, 5: None, 6: "Zone/C"}


@pytest.mark.parametrize("count", [1, 36, 256, 30_000])
def test_nearest_city_equals_brute_force(spark, count):
    rnd = random.Random(count)
    places = [(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -180.0), (0.0, 5.0), (0.0, -5.0)]
    places += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) if i % 2 else (rnd.gauss(-33, 0.5), rnd.gauss(151, 0.5)) for i in range(count)]
    cities = [(i, f"c{(i * 7919) % 100_003:06d}", la, lo, "UTC") for i, (la, lo) in enumerate(places[-count:] if count < 6 else places[:count])]
    points = [(0.0, 0.0), (90.0, 33.0), (-90.0, -170.0), (10.0, 179.999), (10.0, -179.999), (-45.0, 45.0), (1.8, 9.0)]
    points += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(15)] + [(rnd.gauss(-33, 1), rnd.gauss(151, 1)) for _ in range(15)]
    rows = [(i, *p) for i, p in enumerate(points)] + [(-1, None, 3.0)]
    dictionary = spark.createDataFrame([*cities, (-1, "a", None, 1.0, None)], "id long, city string, city_lat double, city_lon double, timezone string")
    found = nearest_zone(spark.createDataFrame(rows, "k long, lat double, lon double"), dictionary)
    got = {r.k: (r.city, r.distance_km) for r in found.where("distance_km >= 0 OR k = -1").collect()}
    assert got.pop(-1) == (None, None) and len(got) == len(points)
    for k, point in enumerate(points):
        best = min(_py_dist(point, c[2:4]) for c in cities)
        own = [c[1] for c in cities if c[1] == got[k][0]]
        assert own and got[k][1] == pytest.approx(best, abs=1e-6)


def test_equal_distances_go_to_the_smaller_name(spark):
    dictionary = spark.createDataFrame([(1, "b", 0.0, 5.0, "UTC"), (2, "a", 0.0, -5.0, "UTC")], "id long, city string, city_lat double, city_lon double, timezone string")
    assert nearest_zone(spark.createDataFrame([(0.0, 0.0)], "lat double, lon double"), dictionary).first()["city"] == "a"
