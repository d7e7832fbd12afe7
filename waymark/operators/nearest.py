"""The nearest neighbours of every point on the globe, exactly and without comparing all pairs.

Points are placed in cubes around the globe, on levels of halving size. The finest cube that
holds enough points besides a given one shows how far its neighbours can be away at most. Then
only the few cubes within that distance are looked at, in a city and on a remote island alike, and
only the points within it are ranked. On each level only a few points can need cubes so much
larger than their neighbours do, which bounds the number of pairs.
"""

import math
from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# The finest cubes measure less than a metre.
LEVELS = 24


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    share = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _cubes(places: DataFrame, level: Column, reach: Optional[Column] = None) -> DataFrame:
    """A row for the cube of each place on ``level``, or for all cubes up to ``reach`` away, in radii of the globe."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    rows = places.withColumn("level", level)
    number = lambda value: F.floor((value + 1) * F.pow(F.lit(2.0), F.col("level") - 1))
    for name, value in axes.items():
        around = number(value) if reach is None else F.explode(F.sequence(number(value - reach), number(value + reach)))
        rows = rows.withColumn(name, around)
    return rows


def near_places(places: DataFrame, k: int) -> DataFrame:
    """For each place those that can hold one of its ``k`` nearest points: ``from_lat, from_lng, distance_km, urls``.

    ``places`` has a row for each ``lat`` and ``lng``, with the ``urls`` of its points and their number ``n``.
    """
    on_levels = _cubes(places, F.explode(F.sequence(F.lit(-1), F.lit(LEVELS))))
    cube, asking = ["level", "x", "y", "z"], {"lat": "from_lat", "lng": "from_lng"}
    away = distance_km(F.col("from_lat"), F.col("from_lng"), F.col("lat"), F.col("lng"))

    full = on_levels.groupBy(*cube).agg(F.sum("n").alias("n")).filter(F.col("n") > k).drop("n")
    finest = on_levels.join(full, cube).groupBy("lat", "lng").agg(F.max("level").alias("finest"))
    # The k + 1 nearest places of that cube hold more than k points, or they are all of it.
    inside = _cubes(finest, F.col("finest")).drop("finest").withColumnsRenamed(asking).join(on_levels, cube)
    first = Window.partitionBy("from_lat", "from_lng").orderBy("distance_km")
    inside = inside.select("from_lat", "from_lng", away.alias("distance_km")).withColumn("_n", F.row_number().over(first))
    limits = inside.filter(F.col("_n") <= k + 1).groupBy("from_lat", "from_lng").agg(F.max("distance_km").alias("limit"))

    at_place = (F.col("lat") == F.col("from_lat")) & (F.col("lng") == F.col("from_lng"))
    asked = places.select("lat", "lng").join(limits, at_place, "left").select("lat", "lng", "limit")
    # With too few points for a limit, the whole globe is looked at. Some room is left for rounding.
    limit = F.coalesce(F.col("limit") * (1 + 1e-9) + 1e-6, F.lit(4 * EARTH_KM))
    asked = asked.withColumn("limit", limit)
    reach = 2 * F.sin(F.least(F.col("limit") / (2 * EARTH_KM), F.lit(math.pi / 2))) + 1e-9
    # Cubes at least as wide as the reach: it meets at most three of them on each axis.
    level = F.greatest(F.lit(-1), F.least(F.lit(LEVELS), F.floor(1 - F.log2(reach)).cast("int")))
    asked = _cubes(asked.withColumn("reach", reach), level, F.col("reach")).drop("reach").withColumnsRenamed(asking)
    pairs = asked.join(on_levels, cube).withColumn("distance_km", away).filter(F.col("distance_km") <= F.col("limit"))
    return pairs.select("from_lat", "from_lng", "distance_km", "urls")


def nearest_points(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of every point: ``url, rank, neighbour_url, distance_km``.

    ``points`` has a unique ``url``, ``lat`` and ``lng`` in degrees. Equal distances go by
    ``neighbour_url``. Points at the same place are neighbours at distance 0. There is no limit of
    distance; with fewer than ``k`` other points, all are returned.
    """
    # Any number of points may share a place. Only the first k + 1 can be among anyone's
    # nearest, so a place stands for all its points, with those names.
    here = Window.partitionBy("lat", "lng").orderBy("url")
    named = points.select("url", "lat", "lng").withColumn("_n", F.row_number().over(here)).filter(F.col("_n") <= k + 1)
    places = named.groupBy("lat", "lng").agg(F.collect_list("url").alias("urls"), F.count("*").alias("n"))

    pairs = near_places(places, k).select("from_lat", "from_lng", "distance_km", F.explode("urls").alias("neighbour_url"))
    first = Window.partitionBy("from_lat", "from_lng").orderBy("distance_km", "neighbour_url")
    best = pairs.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k + 1)
    found = best.groupBy("from_lat", "from_lng").agg(F.array_sort(F.collect_list(F.struct("distance_km", "neighbour_url"))).alias("found"))

    at_place = (F.col("lat") == F.col("from_lat")) & (F.col("lng") == F.col("from_lng"))
    own = points.select("url", "lat", "lng").join(found, at_place)
    others = F.slice(F.filter("found", lambda f: f["neighbour_url"] != F.col("url")), 1, k)
    ranked = own.select("url", F.posexplode(others).alias("pos", "f"))
    return ranked.select("url", (F.col("pos") + 1).alias("rank"), "f.neighbour_url", "f.distance_km")
