"""What changed between consecutive harvests of a region.

Crawls are ordered by ``crawl_id``. Each crawl that harvested a region is
compared with the previous crawl that harvested the same region, so a crawl in
which a region's listing failed does not count as "everything removed". An
entry is identified by its detail URL; a link listed twice in one listing
counts once.
"""

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGE_COLUMNS = [
    "crawl_id",
    "previous_crawl_id",
    "region",
    "url",
    "change",
    "name",
    "address",
    "previous_name",
    "previous_address",
]


def harvest_changes(harvest: DataFrame, listed: Optional[DataFrame] = None) -> DataFrame:
    """Entries added, removed or changed (name or address) since the region's previous harvest.

    ``harvest`` has ``crawl_id, region, url, name, address``. Entries are first
    reduced to one row per crawl, region and URL. Each region's runs (the
    crawls that harvested it) get their previous and next run from a window
    over one row per region and run. A second window, over the appearances of
    one URL in one region in crawl order, lets each row see whether the URL was
    in the previous run (else it was added), whether its name or address
    differ (changed), and whether it is in the next run (else it was removed
    there). All change rows come from one pass over the entries: no self join.

    ``listed`` has the ``crawl_id`` and ``region`` of every listing that was fetched. A
    region harvested with an empty listing is known only from there; all its entries are removed then.
    """
    entries = harvest.groupBy("crawl_id", "region", "url").agg(F.min(F.struct("name", "address")).alias("v"))
    runs = entries.select("region", "crawl_id")
    if listed is not None:
        runs = runs.union(listed.select("region", "crawl_id"))
    runs = runs.distinct()
    by_run = Window.partitionBy("region").orderBy("crawl_id")
    runs = runs.select(
        "region",
        "crawl_id",
        F.lag("crawl_id").over(by_run).alias("prev_run"),
        F.lead("crawl_id").over(by_run).alias("next_run"),
    )
    seen = Window.partitionBy("region", "url").orderBy("crawl_id")
    rows = entries.join(runs, ["region", "crawl_id"]).select(
        "*",
        F.lag("crawl_id").over(seen).alias("prev_seen"),
        F.lag("v").over(seen).alias("prev_v"),
        F.lead("crawl_id").over(seen).alias("next_seen"),
    )
    none = F.lit(None).cast("struct<name:string,address:string>")

    def change(crawl, previous, kind, cur, prev):
        return F.struct(
            crawl.alias("crawl_id"),
            previous.alias("previous_crawl_id"),
            F.lit(kind).alias("change"),
            cur.alias("cur"),
            prev.alias("prev"),
        )

    in_previous = F.col("prev_seen") == F.col("prev_run")
    arrived = F.when(
        F.col("prev_run").isNotNull() & ~F.coalesce(in_previous, F.lit(False)),
        change(F.col("crawl_id"), F.col("prev_run"), "added", F.col("v"), none),
    ).when(
        F.col("prev_run").isNotNull() & in_previous & (F.col("v") != F.col("prev_v")),
        change(F.col("crawl_id"), F.col("prev_run"), "changed", F.col("v"), F.col("prev_v")),
    )
    left = F.when(
        F.col("next_run").isNotNull() & ~F.coalesce(F.col("next_seen") == F.col("next_run"), F.lit(False)),
        change(F.col("next_run"), F.col("crawl_id"), "removed", none, F.col("v")),
    )
    out = rows.select("region", "url", F.explode(F.filter(F.array(arrived, left), lambda c: c.isNotNull())).alias("c"))
    return out.select(
        F.col("c.crawl_id").alias("crawl_id"),
        F.col("c.previous_crawl_id").alias("previous_crawl_id"),
        "region",
        "url",
        F.col("c.change").alias("change"),
        F.col("c.cur.name").alias("name"),
        F.col("c.cur.address").alias("address"),
        F.col("c.prev.name").alias("previous_name"),
        F.col("c.prev.address").alias("previous_address"),
    )
