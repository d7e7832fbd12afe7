"""Streaming versions of the clean, geocode and harvest jobs.

Sources are file streams over the stored tables (new files are new arrivals;
any other streaming source with the same columns works too). Every query
checkpoints its progress, so after a stop it resumes where it left off:
file sinks are exactly-once by their own log, and ``foreachBatch`` outputs are
written per batch id, so a replayed batch replaces its own output instead of
adding to it.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import details as D
from waymark.operators import geocode as G
from waymark.operators import harvest as H
from waymark.operators import pages as P
from waymark.plans.queries import DETAILS_KEY, SITE_BASE
from waymark.session import checkpoint_root, work_dir
from waymark.sources.tables import COLUMNS, read_table, regions_from_table


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """Stream the files of stored table ``name``; each new file is new input.

    A micro-batch takes at most ``files_per_batch`` new files. The path is
    given as a glob so that a table stored as one file is accepted as well as a
    folder of part files.
    """
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*COLUMNS[name]).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
    )


def distinct_arrivals(lines: DataFrame) -> DataFrame:
    """Drop a second delivery of the same ``(source, line_no)``, however late it comes.

    Files may arrive in any order, so no line is dropped for its age. The state store
    keeps every key, on the executors' disks rather than in their memory.
    """
    return lines.dropDuplicates(["source", "line_no"]).select(*D.LINE_COLUMNS)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- clean -------------------------------------------------------------------


def clean_lines_stream(lines: DataFrame) -> DataFrame:
    """Cleaned records of arriving details lines, each ``(source, line_no)`` once."""
    return D.clean_details(distinct_arrivals(lines))


def start_clean(lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append cleaned records to the Parquet table at ``out_path``."""
    run_available(clean_lines_stream(lines).writeStream.format("parquet").option("path", out_path), checkpoint)


def clean_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming clean of ``detail_lines``; returns the output table after all input."""
    root = work_dir(spark, "clean-stream")
    start_clean(table_stream(spark, tables_dir, "detail_lines"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


# --- geocode -----------------------------------------------------------------


def geocode_batch(resolved: DataFrame, out_root: str):
    """``foreachBatch`` body: resolve one batch of lines, write places and rejects."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = G.resolve_rows(D.parse_details(batch), resolved).persist()
        G.places(rows, DETAILS_KEY).write.mode("overwrite").parquet(f"{out_root}/places/batch={batch_id}")
        G.rejects(rows, DETAILS_KEY).write.mode("overwrite").parquet(f"{out_root}/rejects/batch={batch_id}")
        rows.unpersist()

    return write


def start_geocode(lines: DataFrame, resolved: DataFrame, out_root: str, checkpoint: str) -> None:
    """Resolve arriving lines against a fixed reply table; two outputs under ``out_root``."""
    writer = distinct_arrivals(lines).writeStream.foreachBatch(geocode_batch(resolved, out_root))
    run_available(writer, checkpoint)


def geocode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming geocode of ``detail_lines``; returns the places after all input.

    The reply table is resolved once and written to the work folder, so each
    micro-batch joins a stored table instead of re-resolving the reply log.
    """
    root = work_dir(spark, "geocode-stream")
    G.resolve_replies(read_table(spark, tables_dir, "geo_responses")).write.parquet(f"{root}/resolved")
    resolved = spark.read.parquet(f"{root}/resolved")
    start_geocode(table_stream(spark, tables_dir, "detail_lines"), resolved, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out/places").drop("batch")


def geocode_stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects output of a geocode stream whose work folder is ``root``."""
    return spark.read.parquet(f"{root}/out/rejects").drop("batch")


# --- detail captures -----------------------------------------------------------


def start_detail_captures(captures: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append the name and address of each arriving usable detail capture."""
    rows = P.detail_page_fields(captures)
    run_available(rows.writeStream.format("parquet").option("path", out_path), checkpoint)


def detail_capture_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming extraction over ``crawl_pages``; returns the output table after all input."""
    root = work_dir(spark, "capture-stream")
    start_detail_captures(table_stream(spark, tables_dir, "crawl_pages"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


# --- harvest -----------------------------------------------------------------

HARVEST_SCHEMA = "crawl_id bigint, region string, line_no int, url string, name string, address string"


def merge_digest(current: DataFrame, digest: DataFrame) -> DataFrame:
    """Fold a batch's capture digest into the stored one: the latest usable capture wins.

    A maximum per key, so folding the same batch twice changes nothing.
    """
    both = digest if current is None else current.unionByName(digest)
    return both.groupBy("crawl_id", "url").agg(F.max("region").alias("region"), F.max("chosen").alias("chosen"))


def harvest_from_digest(digest: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """Harvest rows from a (merged) capture digest."""
    entries = P.listing_entries_from_digest(digest, base).select("crawl_id", "region", "line_no", "url")
    out = H.attach_details(entries, P.detail_fields_from_digest(digest))
    return out.select("crawl_id", "region", "line_no", "url", "name", "address")


def _read_or_none(spark: SparkSession, path: str, schema):
    """The table at ``path``, or None before its first batch; any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# Stored rows lie in folders by crawl and by a hash of their URL. Listing pages have a folder of their own.
URL_PARTS = 16
LISTINGS = -1


def _url_part() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(URL_PARTS)).cast("int")


def _replace_parts(rows: DataFrame, path: str) -> None:
    (
        rows.hint("rebalance", "crawl_id", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("crawl_id", "part")
        .parquet(path)
    )


def _rows_of_parts(stored: DataFrame, places: DataFrame) -> DataFrame:
    """The stored rows of the ``crawl_id`` and ``part`` in ``places``.

    The range of crawls and the few part numbers are known before the scan, so it
    skips the folders outside them; the join leaves out what else lies between.
    """
    span = places.agg(F.min("crawl_id").alias("low"), F.max("crawl_id").alias("high"), F.collect_set("part").alias("parts"))
    [(low, high, parts)] = span.collect()
    near = stored.filter(F.col("crawl_id").between(low, high) & F.col("part").isin(parts))
    return near.join(places, ["crawl_id", "part"], "left_semi")


def _with_empty_parts(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with a row without region for each of ``places``.

    It makes the overwrite replace a folder also when no entry is left in it.
    """
    return rows.unionByName(places, allowMissingColumns=True)


def harvest_batch(spark: SparkSession, regions: DataFrame, root: str, base: str = SITE_BASE):
    """``foreachBatch`` body: fold the batch into the stored captures and rewrite only the rows that depend on it.

    State (the digest) and output (the harvest rows) are Parquet tables
    partitioned by ``crawl_id`` and a hash of the URL. A detail capture touches the
    folder of its URL in both, where the entries that point at it lie too. A
    listing capture can add or remove entries anywhere in its crawl, so all
    harvest rows of that crawl are rewritten. A capture that becomes the chosen one replaces
    the earlier one. A replayed batch folds to the same maxima.
    """
    state_path, out_path = f"{root}/digest", f"{root}/harvest"

    def write(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        part = F.when(F.col("region").isNotNull(), LISTINGS).otherwise(_url_part()).alias("part")
        digest = P.capture_digest(batch, regions, base).select("crawl_id", "url", "region", "chosen", part).checkpoint()
        if digest.isEmpty():
            return
        changed = digest.select("crawl_id", "part").distinct()
        stored = _read_or_none(spark, state_path, digest.schema)
        if stored is not None:
            stored = _rows_of_parts(stored, changed)
        # Stored first: the folders read here are replaced below, so the merge must not be recomputed from them.
        merged = merge_digest(stored, digest).select("crawl_id", "url", "region", "chosen", part).checkpoint()
        _replace_parts(merged, state_path)

        every_part = F.explode(F.sequence(F.lit(0), F.lit(URL_PARTS - 1))).alias("part")
        relisted = changed.filter(F.col("part") == LISTINGS).select("crawl_id", every_part)
        due = changed.filter(F.col("part") != LISTINGS).union(relisted).distinct().checkpoint()
        listings = due.select("crawl_id", F.lit(LISTINGS).alias("part")).distinct()
        known = _rows_of_parts(spark.read.schema(digest.schema).parquet(state_path), due.union(listings))
        rows = harvest_from_digest(known, base).withColumn("part", _url_part())
        _replace_parts(_with_empty_parts(rows.join(due, ["crawl_id", "part"], "left_semi"), due), out_path)

    return write


def start_harvest(
    spark: SparkSession, captures: DataFrame, regions: DataFrame, root: str, base: str = SITE_BASE
) -> None:
    """Keep harvest rows current as captures arrive; state and output under ``root``."""
    writer = captures.writeStream.foreachBatch(harvest_batch(spark, regions, root, base))
    run_available(writer, f"{root}/checkpoint")


def current_harvest(spark: SparkSession, root: str, base: str = SITE_BASE) -> DataFrame:
    """The harvest rows kept by the stream at ``root`` (empty before its first batch)."""
    out = _read_or_none(spark, f"{root}/harvest", HARVEST_SCHEMA)
    if out is None:
        return spark.createDataFrame([], HARVEST_SCHEMA)
    return out.filter("region is not null").select("crawl_id", "region", "line_no", "url", "name", "address")


def harvest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming harvest over ``crawl_pages``; returns the harvest after all input."""
    root = work_dir(spark, "harvest-stream")
    regions = regions_from_table(spark, tables_dir)
    start_harvest(spark, table_stream(spark, tables_dir, "crawl_pages"), regions, root)
    return current_harvest(spark, root)


# --- merged tables -------------------------------------------------------------


def start_table_merge(stream: DataFrame, root: str, checkpoint: str, upsert) -> None:
    """Merge each micro-batch into the batch-merged table at ``root``.

    ``upsert(spark, root, batch_id, batch)`` is ``plans.stateful.upsert_replies``
    or ``upsert_captures``. The stream's batch id is the table's batch id, so a
    micro-batch replayed after a failure finds itself in the table's batch log
    and is not applied twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, root, batch_id, batch)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
