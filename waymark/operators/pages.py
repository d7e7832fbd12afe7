"""The crawl log: choosing one capture per crawl and URL, and cutting pages.

A capture is *usable* when its HTTP status is 200. For each ``(crawl_id, url)``
the chosen capture is the usable one with the latest ``fetched_at``, then the
larger ``capture_id``; a NULL body counts as ''.

``capture_digest`` is the workhorse: it cuts every usable capture where it is
scanned (name, address and, for listing pages, the entries) and only then
reduces to the chosen capture per ``(crawl_id, url)``. Page bodies therefore
never cross a shuffle; only short extracted strings do. Every harvest product
(listing entries, detail fields, worklists) derives from this one aggregate;
``stored_digest`` writes it once so the crawl log is scanned once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.markup import (
    LISTING_MARKER,
    link_target,
    listing_entry,
    listing_lines,
    listing_url,
    page_address,
    page_name,
)

OK_STATUS = 200
STORY_PATH = "/story/"


def listing_requests(regions: DataFrame, base: str) -> DataFrame:
    """Each region with the URL of its full listing: ``region, region_no, url``."""
    return regions.select("region", "region_no", listing_url(base, F.col("region")).alias("url"))


def capture_digest(
    crawl_pages: DataFrame,
    regions: DataFrame,
    base: str,
    marker: str = LISTING_MARKER,
    details: bool = True,
    only_listings: bool = False,
) -> DataFrame:
    """One row per ``(crawl_id, url)`` of the crawl log.

    Columns: ``crawl_id, url, region, n_captures, n_usable, chosen`` where
    ``region`` is set when the URL is a region's listing URL, ``n_captures``
    counts every capture whatever its status, ``n_usable`` the usable ones, and
    ``chosen`` (NULL when no capture was usable) holds
    ``fetched_at, capture_id, name, address, entries`` of the chosen capture.
    ``entries`` are a listing page's marker lines already cut down to their
    entries (NULL for other pages).

    Without ``details``, names and addresses are not cut from the pages and stay NULL.
    With ``only_listings``, just the usable captures of listing pages are read.

    The region dimension is tiny and fixed, so its join is a broadcast hash join
    chosen by Spark's size check; the crawl log is never shuffled whole.
    """
    requests = listing_requests(regions, base).select("url", "region")
    caps = crawl_pages.select("crawl_id", "url", "capture_id", "fetched_at", "http_status", "html").join(
        requests, "url", "inner" if only_listings else "left"
    )
    if only_listings:
        caps = caps.filter(F.col("http_status") == OK_STATUS)
    nothing = F.lit(None).cast("string")
    usable = F.col("http_status") == OK_STATUS
    cut = F.struct(
        F.col("fetched_at"),
        F.col("capture_id"),
        (page_name(F.col("html")) if details else nothing).alias("name"),
        (page_address(F.col("html")) if details else nothing).alias("address"),
        F.when(
            F.col("region").isNotNull(), F.transform(listing_lines(F.col("html"), marker), listing_entry)
        ).alias("entries"),
    )
    # The cut fields are projected before the reduction and used twice in it,
    # so the optimizer keeps that projection below the map-side sort: the sort
    # carries short strings, never page bodies.
    cuts = caps.select("crawl_id", "url", "region", F.when(usable, cut).alias("cut"))
    return cuts.groupBy("crawl_id", "url").agg(
        F.max("region").alias("region"),
        F.count(F.lit(1)).alias("n_captures"),
        F.count("cut").alias("n_usable"),
        F.max("cut").alias("chosen"),
    )


def stored_digest(digest: DataFrame) -> DataFrame:
    """The digest written once to the shared checkpoint folder.

    Listing entries and detail fields both read the digest; Spark would prune
    each side differently and scan the crawl log twice. The digest holds only
    short strings per crawl and URL, so writing it once is far cheaper than
    decoding every page body a second time, and it also cuts the lineage.
    Without a shared checkpoint folder the digest stays a plan (same result).
    """
    from waymark.session import shared_root

    if shared_root(digest.sparkSession) is None:
        return digest
    return digest.checkpoint(eager=True)


def listing_entries_from_digest(digest: DataFrame, base: str) -> DataFrame:
    """Numbered listing entries of every chosen listing capture.

    ``crawl_id, region, line_no, entry, url``. ``line_no`` numbers the marker
    lines from 1 in page order, so no window is needed: the position in the
    filtered line array is the number.
    """
    pages = digest.filter(F.col("region").isNotNull() & F.col("chosen").isNotNull()).select(
        "crawl_id", "region", F.posexplode(F.col("chosen.entries")).alias("pos", "entry")
    )
    return pages.select(
        "crawl_id",
        "region",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "entry",
    ).withColumn("url", F.concat(F.lit(base), link_target(F.col("entry"))))


def detail_fields_from_digest(digest: DataFrame) -> DataFrame:
    """Name and address of the chosen capture of every URL: ``crawl_id, url, name, address``."""
    return digest.filter(F.col("chosen").isNotNull()).select(
        "crawl_id", "url", F.col("chosen.name").alias("name"), F.col("chosen.address").alias("address")
    )


def detail_page_fields(crawl_pages: DataFrame) -> DataFrame:
    """Name and address of every usable detail-page capture (URL holds ``/story/``).

    ``capture_id, crawl_id, url, name, address``. A narrow projection: no shuffle.
    """
    return crawl_pages.filter(
        (F.col("http_status") == OK_STATUS) & F.col("url").contains(STORY_PATH)
    ).select(
        "capture_id",
        "crawl_id",
        "url",
        page_name(F.col("html")).alias("name"),
        page_address(F.col("html")).alias("address"),
    )


def page_lookup(crawl_pages: DataFrame) -> DataFrame:
    """One usable body per ``(crawl_id, url)``: the lookup table harvesting joins.

    ``crawl_id, url, capture_id, fetched_at, n_captures, html``. Rows exist only
    where some capture was usable; ``n_captures`` counts all captures of the key.
    The capture is chosen by time and id alone, and its body is looked up last. So bodies
    move only once and are never sorted. ``capture_id`` has to be unique.
    """
    usable = F.col("http_status") == OK_STATUS
    chosen = (
        crawl_pages.groupBy("crawl_id", "url")
        .agg(F.count(F.lit(1)).alias("n_captures"), F.max(F.when(usable, F.struct("fetched_at", "capture_id"))).alias("best"))
        .filter(F.col("best").isNotNull())
        .select("crawl_id", "url", "best.capture_id", "best.fetched_at", "n_captures")
    )
    bodies = crawl_pages.filter(usable).select("capture_id", "html")
    return bodies.join(chosen.hint("shuffle_hash"), "capture_id").select(
        "crawl_id", "url", "capture_id", "fetched_at", "n_captures", "html"
    )


def page_lookup_all(crawl_pages: DataFrame) -> DataFrame:
    """Per ``(crawl_id, url)``: ``n_captures`` and the best usable capture struct (may be NULL)."""
    usable = F.col("http_status") == OK_STATUS
    best = F.struct("fetched_at", "capture_id", "html")
    return crawl_pages.groupBy("crawl_id", "url").agg(
        F.count(F.lit(1)).alias("n_captures"), F.max(F.when(usable, best)).alias("best")
    )


def assert_unique_key(df: DataFrame, keys) -> None:
    """Raise when ``keys`` do not identify the rows of ``df``.

    The check is one distributed aggregation that returns at most one row.
    """
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"key {list(keys)} is not unique: {dup[0].asDict()}")
