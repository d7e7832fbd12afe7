"""The named batch queries, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``crawl_pages.parquet`` and
so on). Each function reads the tables it needs and returns a DataFrame; the
jobs in ``plans.jobs`` add the file outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import details as D
from waymark.operators import geocode as G
from waymark.operators import harvest as H
from waymark.operators import pages as P
from waymark.operators import catalogue as C
from waymark.operators.changes import harvest_changes as diff_harvests
from waymark.operators.fuzzy import fuzzy_address_match as match_addresses
from waymark.operators.history import attraction_history as history_of
from waymark.operators.nearest import nearest_points
from waymark.session import keep
from waymark.sources.tables import read_table, regions_from_table

# Base URL of the catalogue site; it ends in "/", so requested URLs hold "//".
SITE_BASE = "https://www.oddstops.example/"

DETAILS_KEY = ["source", "region", "line_no"]
HARVEST_KEY = ["crawl_id", "region", "line_no"]


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "crawl_pages")


def _lines(spark, tables_dir):
    return D.distinct_lines(read_table(spark, tables_dir, "detail_lines"))


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "geo_responses")


def _parsed(spark, tables_dir):
    return D.parse_details(_lines(spark, tables_dir))


# --- crawl log and harvest -------------------------------------------------


def page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable body per crawl and URL, with the number of captures."""
    return P.page_lookup(_pages(spark, tables_dir))


def listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered entries of every region's chosen listing page, per crawl."""
    pages, regions = _pages(spark, tables_dir), regions_from_table(spark, tables_dir)
    digest = P.capture_digest(pages, regions, SITE_BASE, details=False, only_listings=True)
    return P.listing_entries_from_digest(digest, SITE_BASE)


def detail_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and address of every usable detail-page capture."""
    return P.detail_page_fields(_pages(spark, tables_dir))


def harvest_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link, name and address of every listing entry of every crawl."""
    return H.harvest(_pages(spark, tables_dir), regions_from_table(spark, tables_dir), SITE_BASE)


def harvest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest that reuses the entries a stopped run saved."""
    return H.harvest_resume(
        _pages(spark, tables_dir),
        regions_from_table(spark, tables_dir),
        read_table(spark, tables_dir, "saved_entries"),
        SITE_BASE,
    )


def crawl_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested URLs with no usable capture, for the crawler to fetch."""
    return H.crawl_worklist(_pages(spark, tables_dir), regions_from_table(spark, tables_dir), SITE_BASE)


def harvest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries added, removed or changed since each region's previous harvest."""
    requests = P.listing_requests(regions_from_table(spark, tables_dir), SITE_BASE)
    fetched = _pages(spark, tables_dir).filter(F.col("http_status") == P.OK_STATUS).select("crawl_id", "url")
    listed = fetched.join(requests, "url").select("crawl_id", "region").distinct()
    return diff_harvests(harvest_details(spark, tables_dir), listed)


# --- details files -----------------------------------------------------------


def clean_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every details line normalised into url, name and address."""
    return D.clean_details(_lines(spark, tables_dir))


def details_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every details line read as a quoted pipe-delimited record, malformed ones flagged."""
    return _parsed(spark, tables_dir)


def dedupe_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned records per details file with first line and copy count."""
    return D.dedupe_details(D.clean_details(_lines(spark, tables_dir)))


def merged_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record for each attraction of a region, from the details files of all runs."""
    return D.merge_details(read_table(spark, tables_dir, "detail_lines"))


# --- geocoding ---------------------------------------------------------------


def resolved_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One resolved reply per address string."""
    return G.resolved_addresses(_replies(spark, tables_dir))


def _rows(spark, tables_dir):
    return G.resolve_rows(_parsed(spark, tables_dir), G.resolve_replies(_replies(spark, tables_dir)))


def geocode_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details records that geocode to a place."""
    return G.places(_rows(spark, tables_dir), DETAILS_KEY)


def geocode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details records that do not, with the first reason that applies."""
    return G.rejects(_rows(spark, tables_dir), DETAILS_KEY)


def _carried_rows(spark, tables_dir):
    # Carrying reads the rows twice. They are stored, so that the replies are joined once.
    return G.carry_admin_areas(keep(_rows(spark, tables_dir)))


def geocode_places_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places when county and state carry forward within a details file."""
    return G.places(_carried_rows(spark, tables_dir), DETAILS_KEY)


def geocode_rejects_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects of the carry mode, including rows left without county or state."""
    return G.rejects(_carried_rows(spark, tables_dir), DETAILS_KEY)


def geocode_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per details file: input rows, places and rejects by reason."""
    return G.run_report(_rows(spark, tables_dir))


def region_state_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed region: places, and those geocoded into another state."""
    return G.region_state_check(_rows(spark, tables_dir))


def geocode_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that still need a geocoder call."""
    return G.geocode_worklist(_parsed(spark, tables_dir), _replies(spark, tables_dir))


def geocode_call_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate geocoder calls still needed per region."""
    return G.call_estimate(_parsed(spark, tables_dir), _replies(spark, tables_dir))


def fuzzy_address_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows matched to usable replies, tolerating case, spacing and punctuation."""
    return match_addresses(_parsed(spark, tables_dir), G.resolve_replies(_replies(spark, tables_dir)))


# --- end to end --------------------------------------------------------------


def cleaned_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested records with their fields cleaned in memory (never re-split)."""
    return D.clean_record_fields(harvest_details(spark, tables_dir))


def crawl_to_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest every crawl, clean the records and geocode them into places."""
    rows = G.resolve_rows(
        cleaned_harvest(spark, tables_dir).withColumn("malformed", F.lit(False)),
        G.resolve_replies(_replies(spark, tables_dir)),
    )
    return G.places(rows, HARVEST_KEY)


def files_to_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the archived details files, then geocode the cleaned records."""
    cleaned = D.clean_details(_lines(spark, tables_dir)).withColumn("malformed", F.lit(False))
    rows = G.resolve_rows(cleaned, G.resolve_replies(_replies(spark, tables_dir)))
    return G.places(rows, DETAILS_KEY)


# --- catalogue -----------------------------------------------------------------


def attraction_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed attraction once, with its newest name and address and where it is."""
    return C.attraction_catalogue(
        _pages(spark, tables_dir),
        regions_from_table(spark, tables_dir),
        read_table(spark, tables_dir, "saved_entries"),
        _replies(spark, tables_dir),
        SITE_BASE,
    )


def nearest_attractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five attractions nearest to each attraction, for planning trips."""
    # The search reads the points several times, so the catalogue is built only once.
    return nearest_points(keep(C.located(attraction_catalogue(spark, tables_dir)).select("url", "lat", "lng")))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers of a web map of all attractions, for every zoom level."""
    return C.map_tiles(C.located(attraction_catalogue(spark, tables_dir)))


def attraction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each attraction's name and address, with the time it was shown."""
    return history_of(_pages(spark, tables_dir))
