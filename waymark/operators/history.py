"""The versions of each attraction's name and address over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.markup import page_address, page_name
from waymark.functions.records import clean_field, clean_name
from waymark.operators.pages import OK_STATUS, STORY_PATH

HISTORY_COLUMNS = ["url", "version", "name", "address", "valid_from", "valid_to", "captures"]


def _versions(shown: DataFrame) -> DataFrame:
    """Join rows of a URL that follow each other with the same name and address into versions.

    ``shown`` has ``url, name, address``, the time ``valid_from``, ``capture_id`` to order equal
    times, and the number of ``captures`` that a row stands for.
    """
    in_time = Window.partitionBy("url").orderBy("valid_from", "capture_id")
    before = F.lag(F.struct("name", "address")).over(in_time)
    changed = F.when(before.isNull() | (before != F.struct("name", "address")), 1).otherwise(0)
    numbered = shown.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_time).cast("int"))
    versions = numbered.groupBy("url", "version", "name", "address").agg(
        F.min("valid_from").alias("valid_from"), F.sum("captures").cast("bigint").alias("captures")
    )
    after = Window.partitionBy("url").orderBy("version")
    return versions.withColumn("valid_to", F.lead("valid_from").over(after)).select(*HISTORY_COLUMNS)


def _shown(crawl_pages: DataFrame) -> DataFrame:
    """What each usable capture of a detail page shows; pages are cut where they are read."""
    usable = crawl_pages.filter((F.col("http_status") == OK_STATUS) & F.col("url").contains(STORY_PATH))
    return usable.select(
        "url",
        clean_name(page_name(F.col("html"))).alias("name"),
        clean_field(page_address(F.col("html"))).alias("address"),
        F.col("fetched_at").alias("valid_from"),
        "capture_id",
        F.lit(1).cast("bigint").alias("captures"),
    )


def attraction_history(crawl_pages: DataFrame) -> DataFrame:
    """Every version of every attraction: ``url, version, name, address, valid_from, valid_to, captures``.

    Captures of a URL that follow each other with the same name and address are one
    version; content that returns after a change is a new one. ``valid_to`` is when the next
    version was first seen, NULL for the newest. Failed fetches count for nothing.
    """
    return _versions(_shown(crawl_pages))


def extend_history(history: DataFrame, crawl_pages: DataFrame) -> DataFrame:
    """``history`` with the captures of a later crawl added; they have to be newer than those it was made from."""
    stored = history.select("url", "name", "address", "valid_from", F.lit(None).cast("bigint").alias("capture_id"), "captures")
    return _versions(stored.unionByName(_shown(crawl_pages)))
