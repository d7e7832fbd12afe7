"""One catalogue of all attractions that any crawl listed, and what maps and trips need from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.records import clean_field, clean_name
from waymark.operators import geocode as G
from waymark.operators.harvest import pending_entries, saved_entry_rows
from waymark.operators.joins import lookup_join
from waymark.operators.pages import capture_digest, listing_entries_from_digest, stored_digest

CATALOGUE_COLUMNS = ["url", "regions", "name", "address", "fetched_at", "status", *G.REPLY_FIELDS[1:7]]


def attraction_catalogue(
    crawl_pages: DataFrame, regions: DataFrame, saved_entries: DataFrame, geo_responses: DataFrame, base: str
) -> DataFrame:
    """Every listed attraction with a usable page once, as its newest page over all crawls shows it.

    ``url, regions, name, address, fetched_at, status`` and the fields of the address's
    resolved reply. ``regions`` are those that list the URL, in order. ``status`` is
    'invalid_address' for an empty address, 'no_response' for one never answered, else the
    reply's; without 'ok' the reply fields are NULL.
    """
    digest = stored_digest(capture_digest(crawl_pages, regions, base))
    entries = pending_entries(listing_entries_from_digest(digest, base), saved_entries).select("url", "region")
    entries = entries.union(saved_entry_rows(saved_entries, base).select("url", "region"))
    listed = entries.groupBy("url").agg(F.sort_array(F.collect_set("region")).alias("regions"))
    page = F.struct("chosen.fetched_at", "chosen.capture_id", "chosen.name", "chosen.address")
    newest = digest.filter("chosen is not null").groupBy(F.col("url").alias("_url")).agg(F.max(page).alias("page"))
    rows = lookup_join(listed, newest, ["url"], ["_url"], "inner").select(
        "url",
        "regions",
        clean_name(F.col("page.name")).alias("name"),
        clean_field(F.col("page.address")).alias("address"),
        "page.fetched_at",
        F.lit(False).alias("malformed"),
    )
    found = G.resolve_rows(rows, G.resolve_replies(geo_responses))
    status = F.when(F.col("address") == "", "invalid_address").otherwise(F.coalesce("status", F.lit("no_response")))
    return found.withColumn("status", status).select(*CATALOGUE_COLUMNS)


def located(catalogue: DataFrame) -> DataFrame:
    """The attractions that have a place on the map."""
    return catalogue.filter("status = 'ok' and lat between -90 and 90 and lng between -180 and 180")


def map_tiles(points: DataFrame, deepest: int = 14) -> DataFrame:
    """Markers for a web map: ``zoom, x, y, attractions, lat, lng, url`` for every tile with attractions.

    Zoom ``z`` has ``2**z`` by ``2**z`` tiles in the usual web projection. A marker stands at
    the mean of its attractions and names the URL if there is only one. Each point is
    added up for all zooms before it is shuffled.
    """
    zoomed = points.select("url", "lat", "lng", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom"))
    tiles = F.pow(F.lit(2.0), F.col("zoom"))
    east = (F.col("lng") + 180) / 360
    south = (1 - F.asinh(F.tan(F.radians("lat"))) / F.pi()) / 2
    # Near the poles the projection has no end, and beyond the last tile there is none.
    inside = lambda share: F.greatest(F.lit(0.0), F.least(F.floor(tiles * share).cast("double"), tiles - 1)).cast("int")
    return (
        zoomed.groupBy("zoom", inside(east).alias("x"), inside(south).alias("y"))
        .agg(F.count("*").alias("attractions"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng"), F.min("url").alias("url"))
        .withColumn("url", F.when(F.col("attractions") == 1, F.col("url")))
    )
