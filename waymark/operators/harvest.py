"""Harvest: follow every listing entry of every crawl to its detail page.

All lookups are equi-joins against the capture digest of the same crawl; a
miss acts as an empty page, so the entry still yields a row with empty name and
address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.markup import link_target
from waymark.operators.joins import lookup_join
from waymark.operators.pages import (
    capture_digest,
    stored_digest,
    detail_fields_from_digest,
    listing_entries_from_digest,
    listing_requests,
)


def attach_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Join entries to the chosen detail fields of the same crawl and exact URL.

    Entries keep all their columns and gain ``name, address`` ('' on a miss).
    Both sides are short strings and both are shuffled on ``(crawl_id, url)``,
    so adaptive execution can split the key of a link listed very often.
    """
    right = details.select(
        F.col("crawl_id").alias("_crawl"), F.col("url").alias("_url"), "name", "address"
    )
    joined = lookup_join(entries, right, ["crawl_id", "url"], ["_crawl", "_url"]).drop("_crawl", "_url")
    return joined.withColumn("name", F.coalesce(F.col("name"), F.lit(""))).withColumn(
        "address", F.coalesce(F.col("address"), F.lit(""))
    )


def harvest(crawl_pages: DataFrame, regions: DataFrame, base: str) -> DataFrame:
    """Harvested details of every crawl: ``crawl_id, region, line_no, url, name, address``."""
    digest = stored_digest(capture_digest(crawl_pages, regions, base))
    entries = listing_entries_from_digest(digest, base).select("crawl_id", "region", "line_no", "url")
    out = attach_details(entries, detail_fields_from_digest(digest))
    return out.select("crawl_id", "region", "line_no", "url", "name", "address")


def saved_entry_rows(saved_entries: DataFrame, base: str) -> DataFrame:
    """Entries saved by a stopped run, with their detail URL, as they were saved.

    Rows equal in ``(crawl_id, region, line_no)`` are copies and count once.
    """
    return saved_entries.select("crawl_id", "region", "line_no", "entry").distinct().select(
        "crawl_id",
        "region",
        "line_no",
        "entry",
        F.concat(F.lit(base), link_target(F.col("entry"))).alias("url"),
    )


def pending_regions(regions: DataFrame, crawls: DataFrame, saved_entries: DataFrame) -> DataFrame:
    """Regions of each crawl that have no saved listing yet: ``crawl_id, region, region_no``.

    Every crawl is paired with the fixed region dimension through a scalar
    subquery exploded per crawl, then saved ``(crawl_id, region)`` keys are
    removed with an anti join.
    """
    dims = regions.select(F.collect_list(F.struct("region", "region_no"))).scalar()
    all_pairs = crawls.select("crawl_id").distinct().select("crawl_id", F.inline(dims))
    saved_keys = saved_entries.select("crawl_id", "region").distinct()
    return all_pairs.join(saved_keys, ["crawl_id", "region"], "left_anti")


def pending_entries(entries: DataFrame, saved_entries: DataFrame) -> DataFrame:
    """Entries of regions that have no saved listing for their crawl.

    The saved side is reduced to its distinct ``(crawl_id, region)`` keys first,
    at most one row per region and crawl, before the anti join.
    """
    saved_keys = saved_entries.select("crawl_id", "region").distinct()
    return entries.join(saved_keys, ["crawl_id", "region"], "left_anti")


def harvest_resume(
    crawl_pages: DataFrame, regions: DataFrame, saved_entries: DataFrame, base: str
) -> DataFrame:
    """Resume a stopped harvest.

    Saved entries are reused as saved (``from_saved`` true) and their listings
    are not looked up; every other region gets its entries from the crawl log.
    ``crawl_id, region, line_no, url, name, address, from_saved``.
    """
    digest = stored_digest(capture_digest(crawl_pages, regions, base))
    fresh = pending_entries(listing_entries_from_digest(digest, base), saved_entries).select(
        "crawl_id", "region", "line_no", "url", F.lit(False).alias("from_saved")
    )
    saved = saved_entry_rows(saved_entries, base).select(
        "crawl_id", "region", "line_no", "url", F.lit(True).alias("from_saved")
    )
    out = attach_details(fresh.unionByName(saved), detail_fields_from_digest(digest))
    return out.select("crawl_id", "region", "line_no", "url", "name", "address", "from_saved")


def crawl_worklist(crawl_pages: DataFrame, regions: DataFrame, base: str) -> DataFrame:
    """URLs a harvest asks for but has no usable capture of, per crawl.

    Requests are the region listing URLs of every crawl plus the detail links of
    its listing entries. ``crawl_id, url, kind, attempts`` with ``attempts`` the
    number of captures of any status.

    The listing URLs of a crawl come from a scalar subquery over the fixed
    region dimension, exploded per crawl: a generator, not a cross join.
    """
    digest = stored_digest(capture_digest(crawl_pages, regions, base, details=False))
    crawls = digest.select("crawl_id").distinct()
    region_urls = listing_requests(regions, base).select(F.collect_list("url")).scalar()
    listing = crawls.select("crawl_id", F.explode(region_urls).alias("url"), F.lit("listing").alias("kind"))
    detail = (
        listing_entries_from_digest(digest, base)
        .select("crawl_id", "url", F.lit("detail").alias("kind"))
    )
    # A URL asked for both ways is reported once, as a listing.
    requests = listing.unionByName(detail).groupBy("crawl_id", "url").agg(F.max("kind").alias("kind"))
    seen = digest.select("crawl_id", "url", "n_captures", F.col("chosen").isNotNull().alias("usable"))
    out = requests.join(seen, ["crawl_id", "url"], "left").filter(~F.coalesce(F.col("usable"), F.lit(False)))
    return out.select(
        "crawl_id", "url", "kind", F.coalesce(F.col("n_captures"), F.lit(0)).cast("bigint").alias("attempts")
    )
