"""The jobs with their file outputs: harvest, clean, geocode and the end-to-end runs.

Each job returns the DataFrame it wrote. Where one computed table feeds two
outputs (places and rejects), it is checkpointed once to the cluster's shared
checkpoint folder so the second output does not recompute the first, and a
lost executor costs a re-read rather than a re-run.
"""

from typing import Iterable, Optional, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.records import serialise_details
from waymark.operators import details as D
from waymark.operators import geocode as G
from waymark.operators import harvest as H
from waymark.operators import pages as P
from waymark.plans.queries import DETAILS_KEY, HARVEST_KEY, SITE_BASE
from waymark.session import checkpoint_root, work_dir
from waymark.sources import sinks
from waymark.sources.tables import read_table, regions_from_table
from waymark.sources.text_files import csv_records, file_label, file_lines
from waymark.sources.whole_files import finish_moves, write_whole_files


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def harvest_job(
    spark: SparkSession,
    crawl_pages: DataFrame,
    regions: DataFrame,
    entries_path: str,
    details_path: str,
    base: str = SITE_BASE,
    saved_entries: Optional[DataFrame] = None,
) -> DataFrame:
    """Harvest every crawl from stored pages.

    Writes one entries file per crawl and region (overwritten; with
    ``saved_entries`` only pending regions get one) and appends each region's
    records to its details folder. Pages are read only from ``crawl_pages``.
    """
    digest = P.stored_digest(P.capture_digest(crawl_pages, regions, base))
    entries = P.listing_entries_from_digest(digest, base)
    if saved_entries is not None:
        entries = H.pending_entries(entries, saved_entries)
    listed = digest.filter(F.col("region").isNotNull() & F.col("chosen").isNotNull()).select("crawl_id", "region")
    if saved_entries is not None:
        listed = H.pending_entries(listed, saved_entries)
    sinks.write_entries_files(entries, entries_path, listed)
    fresh = entries.select("crawl_id", "region", "line_no", "url")
    if saved_entries is not None:
        fresh = fresh.unionByName(
            H.saved_entry_rows(saved_entries, base).select("crawl_id", "region", "line_no", "url")
        )
    details = H.attach_details(fresh, P.detail_fields_from_digest(digest)).select(
        "crawl_id", "region", "line_no", "url", "name", "address"
    )
    sinks.append_details_files(details, details_path)
    return details


def clean_job(spark: SparkSession, detail_lines: DataFrame, out_path: str, input_paths: Iterable[str] = ()) -> DataFrame:
    """Clean details lines and replace each processed file's records.

    ``detail_lines`` may come from the stored table or from ``line_scan`` over
    text files; twice-delivered rows count once. Files not in the input stay
    untouched at ``out_path``.
    """
    sinks.refuse_overwrite_of_inputs(out_path, input_paths)
    cleaned = D.clean_details(D.distinct_lines(detail_lines))
    sinks.replace_details_files(cleaned, out_path)
    return cleaned


def _moves(spark: SparkSession) -> str:
    """Where files wait until they replace others."""
    return f"{checkpoint_root(spark)}/waymark/file-moves"


def clean_files_job(spark: SparkSession, paths: Union[str, list], work: Optional[str] = None) -> DataFrame:
    """Clean details text files where they lie; returns the lines they then hold: ``file, line_no, text``.

    Every line is replaced by its cleaned record, so no file gets longer or shorter, and
    files that ``paths`` doesn't name stay as they are. A run that stops midway loses
    nothing: the next one first finishes what it left (see ``sources.whole_files``, also for ``work``).
    """
    work = work or _moves(spark)
    finish_moves(spark, work)
    lines = file_lines(spark, paths)
    cleaned = D.clean_details(lines.select(F.col("file").alias("source"), F.lit(None).alias("region"), "line_no", "line"))
    record = serialise_details(F.col("url"), F.col("name"), F.col("address"))
    write_whole_files(cleaned.select(F.col("source").alias("file"), "line_no", record.alias("value")), lines.select("file"), work)
    return file_lines(spark, paths).withColumnRenamed("line", "text")


def places_csv_job(
    spark: SparkSession,
    detail_lines: DataFrame,
    geo_responses: DataFrame,
    out_path: str,
    input_paths: Iterable[str] = (),
    work: Optional[str] = None,
) -> DataFrame:
    """Geocode details lines into one CSV file for each of their sources; returns the records written.

    For tools that load plain files. A source without places gets an empty file, and
    files of other sources at ``out_path`` stay as they are. ``detail_lines`` may come from the stored
    table or from ``line_scan``. The records are read back from the files: ``file``, the
    source, ``line_no``, the record's place, and ``text``, with its line end.
    """
    sinks.refuse_overwrite_of_inputs(out_path, input_paths)
    work = work or _moves(spark)
    finish_moves(spark, work)
    lines = D.distinct_lines(detail_lines)
    rows = G.resolve_rows(D.parse_details(lines), G.resolve_replies(geo_responses))
    name = F.concat(file_label(F.col("source")), F.lit(".csv"))
    file = F.concat(F.lit(f"{out_path.rstrip('/')}/"), name).alias("file")
    places = G.places(rows, DETAILS_KEY)
    sources = lines.select("source", name.alias("_name"), file).distinct()
    write_whole_files(places.select(file, "line_no", sinks.places_csv_lines(places).alias("value")), sources, work, "\r\n")
    written = csv_records(spark, out_path).withColumn("_name", F.substring_index("file", "/", -1)).drop("file")
    return written.join(sources, "_name").select(F.col("source").alias("file"), "line_no", "text")


def merge_details_job(spark: SparkSession, detail_lines: DataFrame, out_path: str, work: Optional[str] = None) -> DataFrame:
    """Merge the details files of all runs into one master file for each region, ``<out_path>/<REGION>_details.txt``.

    Returns the merged records, sorted by URL within each file. The given files stay as they are.
    """
    work = work or _moves(spark)
    finish_moves(spark, work)
    merged = D.merge_details(detail_lines)
    file = F.concat(F.lit(f"{out_path.rstrip('/')}/"), "region", F.lit("_details.txt")).alias("file")
    record = serialise_details(F.col("url"), F.col("name"), F.col("address")).alias("value")
    write_whole_files(merged.select(file, F.col("url").alias("line_no"), record), merged.select(file), work)
    return merged


def geocode_job(
    spark: SparkSession,
    detail_lines: DataFrame,
    geo_responses: DataFrame,
    places_path: str,
    rejects_path: str,
    input_paths: Iterable[str] = (),
    admin_fill: str = "none",
) -> DataFrame:
    """Geocode details lines against stored replies.

    Writes a headerless places CSV per source and the rejects, with file, line
    number, address and reason, as Parquet. A rerun replaces both for exactly the
    sources it is given, also where nothing is left of one. ``admin_fill='carry'`` lets a place
    lacking county or state inherit them from an earlier line of its file. A bad
    row is rejected, never fatal; an output path equal to an input is refused.
    """
    if admin_fill not in ("none", "carry"):
        raise ValueError("admin_fill must be 'none' or 'carry'")
    for out in (places_path, rejects_path):
        sinks.refuse_overwrite_of_inputs(out, input_paths)
    parsed = D.parse_details(D.distinct_lines(detail_lines))
    rows = G.resolve_rows(parsed, G.resolve_replies(geo_responses))
    if admin_fill == "carry":
        rows = G.carry_admin_areas(rows)
    rows = _materialise(spark, rows)
    places = G.places(rows, DETAILS_KEY)
    files = rows.select("source", "region").distinct()
    sinks.write_places_csv(places, places_path, input_paths, processed=files)
    sinks.write_rejects(G.rejects(rows, DETAILS_KEY), rejects_path, files)
    return places


def files_to_places_job(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Clean the archived details files, then geocode the cleaned records.

    The cleaned files are written first (``<out_root>/details``); geocoding uses
    the cleaned fields as they are, without re-parsing the lines.
    """
    cleaned = clean_job(spark, read_table(spark, tables_dir, "detail_lines"), f"{out_root}/details")
    rows = G.resolve_rows(
        cleaned.withColumn("malformed", F.lit(False)),
        G.resolve_replies(read_table(spark, tables_dir, "geo_responses")),
    )
    rows = _materialise(spark, rows)
    places = G.places(rows, DETAILS_KEY)
    files = rows.select("source", "region").distinct()
    sinks.write_places_csv(places, f"{out_root}/places", processed=files)
    sinks.write_rejects(G.rejects(rows, DETAILS_KEY), f"{out_root}/rejects", files)
    return places


def crawl_to_places_job(spark: SparkSession, tables_dir: str, out_root: str, base: str = SITE_BASE) -> DataFrame:
    """Harvest, clean in memory and geocode every crawl in one run.

    Writes the cleaned details per region (``<out_root>/details``), places as
    the geocode job does (one CSV per crawl and region) and the rejects.
    """
    harvested = H.harvest(read_table(spark, tables_dir, "crawl_pages"), regions_from_table(spark, tables_dir), base)
    cleaned = _materialise(spark, D.clean_record_fields(harvested))
    sinks.replace_region_details(cleaned, f"{out_root}/details")
    rows = G.resolve_rows(
        cleaned.withColumn("malformed", F.lit(False)),
        G.resolve_replies(read_table(spark, tables_dir, "geo_responses")),
    )
    rows = _materialise(spark, rows)
    places = G.places(rows, HARVEST_KEY)
    source = F.concat_ws("/", F.col("crawl_id").cast("string"), F.col("region"))
    files = rows.select(source.alias("source"), "region").distinct()
    sinks.write_places_csv(places.withColumn("source", source), f"{out_root}/places", processed=files)
    sinks.write_rejects(G.rejects(rows, HARVEST_KEY).withColumn("source", source), f"{out_root}/rejects", files)
    return places


def page_lookup_job(spark: SparkSession, crawl_pages: DataFrame, path: str) -> DataFrame:
    """Write the page lookup table keyed and clustered by ``(crawl_id, url)``.

    Fails when the key is not unique, as it isn't if captures share an id. New captures are merged in with
    ``plans.stateful.upsert_captures``.
    """
    table = P.page_lookup(crawl_pages)
    P.assert_unique_key(table, ["crawl_id", "url"])
    sinks.write_keyed_table(table, path, ["crawl_id", "url"])
    return spark.read.parquet(path)


def places_csv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the places of every archived details file as a CSV file; returns the text of these files."""
    tables = [read_table(spark, tables_dir, name) for name in ("detail_lines", "geo_responses")]
    return places_csv_job(spark, *tables, f"{work_dir(spark, 'places-csv')}/places")
