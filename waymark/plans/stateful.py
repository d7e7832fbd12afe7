"""Tables kept current by merging batches: the reply cache and the page lookup.

Plain Parquet has no MERGE, so a table here is stored in parts, by a hash of its key.
Merging batch ``n`` reads the current version of the parts that the batch has keys in,
reduces ``stored rows ∪ batch`` by key and writes them anew as ``<root>/v=<n>/part=<p>``; all other
parts stay where they are. A small file ``<root>/_batches/<n>`` then says which version
of each part is current. It appears only once everything else is written, so a batch
that failed half-way is simply rerun, and a finished one is not applied again. The
reductions are associative maxima, so the final table is the same however the input
was cut into batches.
"""

import json
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import geocode as G
from waymark.operators import pages as P
from waymark.session import work_dir
from waymark.sources.tables import read_table
from waymark.sources.whole_files import Storage

Merge = Callable[[Optional[DataFrame], DataFrame], DataFrame]

PARTS = 16


def applied_batches(spark: SparkSession, root: str) -> list:
    """Ids of the batches merged into the table at ``root``; none if there is no table yet.

    Only names are listed. Any other failure to look is raised, since a table that seems new would be started anew.
    """
    storage, folder = Storage(spark, root), f"{root}/_batches"
    if not storage.exists(folder):
        return []
    names = [status.getPath().getName() for status in storage.files.listStatus(storage.path(folder))]
    return sorted(int(name) for name in names if name.lstrip("-").isdigit())


def _current_parts(spark: SparkSession, root: str, batch_id: int) -> dict:
    """The version of every part, by its number, after batch ``batch_id``."""
    [row] = spark.read.text(f"{root}/_batches/{batch_id}", wholetext=True).collect()
    return {int(part): version for part, version in json.loads(row.value).items()}


def _read_parts(spark: SparkSession, root: str, parts: dict) -> Optional[DataFrame]:
    paths = [f"{root}/v={version}/part={part}" for part, version in sorted(parts.items())]
    return spark.read.parquet(*paths) if paths else None


def current_snapshot(spark: SparkSession, root: str) -> Optional[DataFrame]:
    """The table as of its latest merged batch, or None before the first rows."""
    done = applied_batches(spark, root)
    return _read_parts(spark, root, _current_parts(spark, root, done[-1])) if done else None


def apply_batch(
    spark: SparkSession,
    root: str,
    batch_id: int,
    batch: DataFrame,
    merge: Merge,
    keys: list,
    parts: int = PARTS,
) -> DataFrame:
    """Merge ``batch`` into the table at ``root`` as batch ``batch_id``, at most once.

    Batches are applied in increasing id order. Rerunning a batch that is in
    the log changes nothing; rerunning one that failed rewrites its parts
    from the same earlier ones. ``parts`` has to stay the same for a table.
    """
    done = applied_batches(spark, root)
    if batch_id not in done:
        if done and done[-1] > batch_id:
            raise ValueError(f"batch {batch_id} arrives after batch {done[-1]} was merged")
        current = _current_parts(spark, root, done[-1]) if done else {}
        part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
        touched = [row.part for row in batch.select(part).distinct().collect()]
        if touched:
            stored = _read_parts(spark, root, {p: current[p] for p in touched if p in current})
            merged = merge(stored, batch).select("*", part).repartition("part")
            merged.write.mode("overwrite").partitionBy("part").parquet(f"{root}/v={batch_id}")
        storage, name = Storage(spark, root), f"{root}/_batches/{batch_id}"
        storage.create(f"{name}.new", json.dumps(current | {p: batch_id for p in touched}))
        storage.move_over(f"{name}.new", name)
    table = current_snapshot(spark, root)
    return merge(None, batch.limit(0)) if table is None else table


# --- reply cache -------------------------------------------------------------

_CACHE_FIELDS = G.REPLY_FIELDS


def merge_replies(current: Optional[DataFrame], replies: DataFrame) -> DataFrame:
    """Fold a batch of geocoder calls into the stored lookup table.

    A newer chosen call replaces the stored row; a failed call (NULL reply)
    never replaces a stored reply. Same choice as ``resolve_replies``: the
    batch's calls are parsed where they are read and reduced together with the
    stored rows in one aggregation.
    """
    calls = G.reply_outcome(replies)
    has_reply = F.col("has_reply")
    new = calls.select(
        "address",
        F.when(has_reply, F.col("response_id")).alias("response_id"),
        F.when(has_reply, F.col("fetched_at")).alias("fetched_at"),
        *[(F.when(has_reply, F.col(f)).cast("int") if f == "n_candidates" else F.col(f)).alias(f) for f in _CACHE_FIELDS],
    )
    both = new if current is None else current.unionByName(new)
    rank = F.struct(
        F.col("response_id").isNotNull().alias("has_reply"), "fetched_at", "response_id", *_CACHE_FIELDS
    )
    best = both.groupBy("address").agg(F.max(rank).alias("best"))
    return best.select(
        "address",
        F.col("best.response_id").alias("response_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        *[F.col(f"best.{f}").alias(f) for f in _CACHE_FIELDS],
    )


def upsert_replies(spark: SparkSession, root: str, batch_id: int, replies: DataFrame) -> DataFrame:
    """Merge one batch of calls into the reply cache at ``root``."""
    return apply_batch(spark, root, batch_id, replies, merge_replies, ["address"])


def response_cache_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the reply cache by merging the reply log month by month, in time order.

    Each calendar month of ``fetched_at`` is one batch; the result is the cache
    after the last batch, with the lookup table's columns.
    """
    replies = read_table(spark, tables_dir, "geo_responses")
    month = F.date_trunc("month", F.col("fetched_at"))
    after = F.add_months(month, 1).cast("timestamp")
    months = replies.select(month.alias("start"), after.alias("end")).distinct().orderBy("start").collect()
    root = work_dir(spark, "reply-cache")
    table = merge_replies(None, replies.limit(0))
    for i, m in enumerate(months):
        # Plain limits reach the scan, so a batch reads only files that hold its month.
        batch = replies.filter((F.col("fetched_at") >= F.lit(m.start)) & (F.col("fetched_at") < F.lit(m.end)))
        table = upsert_replies(spark, root, i, batch)
    return table.select(*G.RESOLVED_COLUMNS)


# --- page lookup table -------------------------------------------------------


def merge_captures(current: Optional[DataFrame], captures: DataFrame) -> DataFrame:
    """Fold a batch of captures into the page lookup table, keeping every key.

    Rows hold ``crawl_id, url, n_captures, best`` where ``best`` is the latest
    usable capture (NULL while a key has none); ``n_captures`` adds up.
    """
    new = P.page_lookup_all(captures)
    both = new if current is None else current.unionByName(new)
    return both.groupBy("crawl_id", "url").agg(
        F.sum("n_captures").cast("bigint").alias("n_captures"), F.max("best").alias("best")
    )


def page_lookup_table(snapshot: DataFrame) -> DataFrame:
    """The lookup table's rows from a merged snapshot: keys with a usable body."""
    return snapshot.filter(F.col("best").isNotNull()).select(
        "crawl_id",
        "url",
        F.col("best.capture_id").alias("capture_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        "n_captures",
        F.col("best.html").alias("html"),
    )


def upsert_captures(spark: SparkSession, root: str, batch_id: int, captures: DataFrame) -> DataFrame:
    """Merge one batch of captures into the page lookup table at ``root``.

    Fails when the result does not have one row per ``(crawl_id, url)``.
    """
    snapshot = apply_batch(spark, root, batch_id, captures, merge_captures, ["crawl_id", "url"])
    table = page_lookup_table(snapshot)
    P.assert_unique_key(table, ["crawl_id", "url"])
    return table
