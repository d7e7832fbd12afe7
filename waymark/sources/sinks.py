"""File outputs of the jobs.

Text files are the interchange format of the catalogue: one entries file per
crawl and region, one details file per region or input file, one places CSV
per input file. Spark writes each as a folder (``region=AL/part-*``); rows keep
their order because the data is range-partitioned on the file key and line
number and sorted within each task, so part files of one folder follow each
other in name order, and ``line_scan`` reads such a folder back as one file.
Large tables should stay in Parquet with their key columns.
"""

import os
from typing import Iterable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.csvfmt import csv_line, float_text, quoted_list
from waymark.functions.records import serialise_details
from waymark.sources.text_files import file_label

# Folder name that stands for NULL in a partition column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _ordered(df: DataFrame, keys: list, order: list) -> DataFrame:
    return df.repartitionByRange(*[F.col(k) for k in keys + order]).sortWithinPartitions(*(keys + order))


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:") :] if p.startswith("file:") else p
        return os.path.normpath(p)

    return norm(a) == norm(b)


def refuse_overwrite_of_inputs(out_path: str, input_paths: Iterable[str]) -> None:
    """Raise when the output path is one of the inputs (it would be truncated first)."""
    for p in input_paths:
        if _same_path(out_path, p):
            raise ValueError(f"output path {out_path} is also an input")


def replace_files(
    rows: DataFrame,
    keys: list,
    order: list,
    columns: list,
    path: str,
    processed: Optional[DataFrame] = None,
    kind: str = "text",
    **options: str,
) -> None:
    """Replace the files of ``rows``, one folder per value of ``keys``, and leave all others as they are.

    ``processed`` holds the keys of every file the job has worked on. Those that have
    no rows now but have content from an earlier run become empty files, one small
    write each.
    """
    out = _ordered(rows, keys, order).select(*keys, *columns)
    dynamic = out.write.format(kind).mode("overwrite").options(partitionOverwriteMode="dynamic", **options)
    dynamic.partitionBy(*keys).save(path)
    if processed is None:
        return
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit(NO_VALUE))) for k in keys])
    files = rows.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    pattern = "/(" + "/".join(f"{k}=[^/]*" for k in keys) + ")/[^/]*$"
    earlier = files.filter("length > 0").select(F.regexp_extract("path", pattern, 1).alias("folder")).distinct()
    emptied = earlier.join(processed.select(folder.alias("folder")).distinct(), "folder", "left_semi")
    emptied = emptied.join(rows.select(folder.alias("folder")).distinct(), "folder", "left_anti")
    nothing = out.drop(*keys).limit(0)
    for row in emptied.toLocalIterator():
        nothing.write.format(kind).mode("overwrite").save(f"{path}/{row.folder}")


def write_entries_files(entries: DataFrame, path: str, processed: Optional[DataFrame] = None) -> None:
    """One text file of entries per crawl and region, overwritten, in line order.

    Only the crawls and regions in ``entries`` or ``processed`` are replaced; those of
    ``processed`` without entries get an empty file.
    """
    value = F.col("entry").alias("value")
    replace_files(entries, ["crawl_id", "region"], ["line_no"], [value], path, processed)


def append_details_files(details: DataFrame, path: str, order: list = None) -> None:
    """Append always-quoted, pipe-delimited records to each region's details folder.

    Inner quotes are not escaped, and a rerun appends every record again.
    """
    order = order or [c for c in ("crawl_id", "line_no") if c in details.columns]
    line = serialise_details(F.col("url"), F.col("name"), F.col("address")).alias("value")
    out = _ordered(details, ["region"], order).select("region", line)
    out.write.mode("append").partitionBy("region").text(path)


def replace_region_details(details: DataFrame, path: str) -> None:
    """One details file for each region of ``details``, replacing what an earlier run wrote there."""
    order = [c for c in ("crawl_id", "line_no") if c in details.columns]
    line = serialise_details(F.col("url"), F.col("name"), F.col("address")).alias("value")
    replace_files(details, ["region"], order, [line], path)


def replace_details_files(cleaned: DataFrame, path: str, file_key: str = "source") -> None:
    """Replace each processed file's records with the cleaned ones, in line order.

    Each input file gets the folder ``region=<region>/file=<label>`` (see
    ``file_label``). Dynamic partition overwrite replaces only the folders of
    files present in ``cleaned``; details files that were not processed stay
    untouched, and nothing is deleted up front as a static overwrite would.
    """
    line = serialise_details(F.col("url"), F.col("name"), F.col("address")).alias("value")
    labelled = cleaned.withColumn("file", file_label(F.col(file_key)))
    replace_files(labelled, ["region", "file"], ["line_no"], [line], path)


def places_csv_lines(places: DataFrame) -> Iterable:
    """The eight CSV columns of a place rendered as one line of text."""
    return csv_line(
        F.col("name"),
        F.col("formatted_address"),
        float_text(F.col("lat") + F.lit(0.0)),  # -0.0 becomes 0.0
        float_text(F.col("lng") + F.lit(0.0)),
        quoted_list(F.col("types")),
        F.col("county"),
        F.col("state"),
        F.col("url"),
    )


def write_places_csv(
    places: DataFrame,
    path: str,
    input_paths: Iterable[str] = (),
    file_key: str = "source",
    processed: Optional[DataFrame] = None,
) -> None:
    """Headerless places CSV per input file, CRLF line ends, minimal quoting.

    Columns: name, formatted_address, lat, lng, types as ``['a', 'b']``, county,
    state, url. One folder ``region=<region>/file=<label>`` per input file; files of
    ``processed`` without places get an empty one. Refuses an output path equal to
    an input path.
    """
    refuse_overwrite_of_inputs(path, input_paths)
    label = file_label(F.col(file_key)).alias("file")
    value = places_csv_lines(places).alias("value")
    replace_files(
        places.select("*", label),
        ["region", "file"],
        ["line_no"],
        [value],
        path,
        processed if processed is None else processed.select("region", label),
        lineSep="\r\n",
    )


def write_rejects(rejects: DataFrame, path: str, processed: DataFrame, file_key: str = "source") -> None:
    """Rejects as Parquet, in folders like those of the places; the files of ``processed`` are replaced."""
    label = file_label(F.col(file_key)).alias("file")
    columns = [c for c in rejects.columns if c != "region"]
    keys, known = ["region", "file"], processed.select("region", label)
    replace_files(rejects.select("*", label), keys, ["line_no"], columns, path, known, "parquet")


def write_keyed_table(df: DataFrame, path: str, keys: list, mode: str = "overwrite") -> None:
    """Write a Parquet table clustered by its key columns."""
    df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys).write.mode(mode).parquet(path)
