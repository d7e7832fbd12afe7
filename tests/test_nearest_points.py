"""The nearest points on the globe, and how many are looked at to find them."""

import math
import random

from waymark.operators import nearest


def invented_points(count):
    """Made-up points: a city, a wide country around it, both sides of the 180th meridian, a pole and copies."""
    made = random.Random(3)
    near = lambda lat, lng, width: (lat + made.uniform(-width, width), lng + made.uniform(-width, width))
    rows = [near(40, -100, 0.01) for _ in range(count // 2)] + [near(40, -100, 15) for _ in range(count // 2)]
    rows += [(10.0, 179.9999), (10.0, -179.9999), (90.0, 0.0), (-90.0, 5.0)] + rows[:1] * 9
    return [(f"u{i}", *row) for i, row in enumerate(rows)]


def test_neighbours_are_those_of_all_pairs(spark):
    for points in (invented_points(200), invented_points(0)):
        found = nearest.nearest_points(spark.createDataFrame(points, "url string, lat double, lng double")).collect()
        by_url = {}
        for r in sorted(found, key=lambda r: r["rank"]):
            by_url.setdefault(r.url, []).append((round(r.distance_km, 6), r.neighbour_url))
        for url, lat, lng in points:
            a, b = math.radians(lat), math.radians(lng)
            away = []
            for other, *place in points:
                c, d = map(math.radians, place)
                share = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
                away.append((2 * 6371 * math.asin(min(math.sqrt(share), 1)), other))
            expected = [(round(d, 6), u) for d, u in sorted(away) if u != url][:5]
            assert [d for d, _ in by_url[url]] == [d for d, _ in expected]
            assert by_url[url] == expected


def test_only_points_that_can_be_among_the_nearest_are_ranked(spark):
    points = spark.createDataFrame(invented_points(2000), "url string, lat double, lng double").dropDuplicates(["lat", "lng"])
    places = points.selectExpr("lat", "lng", "array(url) as urls", "1L as n")
    assert nearest.near_places(places, 5).count() < 20 * places.count()
