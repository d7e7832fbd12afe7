"""Reading per-region text files (listing and details files) line by line."""

from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.session import keep

# Region of a file: a "region=<REGION>" folder written by the sinks, or a file
# named "<REGION>_details.txt" or "<REGION>.txt".
_REGION_FOLDER = r"/region=([A-Z]{2})(?:/|$)"
_REGION_FILE = r"/([A-Z]{2})(?:_details)?\.txt$"
# A Spark output folder holds one logical file as part files read in name order.
_PART_FILE = r"/part-[^/]*$"
# The write job id inside a part file name, "part-00000-<job id>-c000.txt".
_PART_JOB = r"/part-\d+-(.+?)(?:-c\d+)?(?:\.[^/.]*)*$"


def file_label(source: Column) -> Column:
    """Stable folder name for the output of one input file.

    The start of the input's own name (without extension, folder prefix or an
    earlier label's hash), and the SHA-256 of the full source path, so different
    files never share a folder and names do not grow from one job to the next.
    """
    last = F.regexp_extract(source, r"([^/]+)/?$", 1)
    last = F.regexp_replace(last, r"^file=", "")
    last = F.regexp_replace(last, r"\.[A-Za-z0-9]{1,8}$", "")
    last = F.regexp_replace(last, r"-[0-9a-f]{64}$", "")
    last = F.regexp_replace(last, r"[^A-Za-z0-9._-]", "_")
    return F.concat(F.substring(last, 1, 80), F.lit("-"), F.sha2(source, 256))


def plain_path(path: Column) -> Column:
    """A file's path as it is written, not as a URI: ``%20`` and the like stand for the characters again."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _lines_by_block(spark: SparkSession, paths: Union[str, list], line_end: str) -> DataFrame:
    """Every line with its file, the byte range it was read with, and its place in the order of reading.

    Stored once: how files are cut into ranges depends on the cores at hand, so a second scan
    might number lines otherwise.
    """
    lines = spark.read.option("lineSep", line_end).text(paths)
    return keep(
        lines.select(
            plain_path(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        )
    )


def _numbered(lines: DataFrame, source: Column, order: list) -> DataFrame:
    """Add ``source`` and ``line_no``: the lines of a source count on from one byte range to the next.

    Only one row for each range goes through a window, so a file of any size is numbered by
    all the tasks that read it.
    """
    blocks = lines.groupBy("file", "block").agg(
        F.min("at").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.min("mtime").alias("mtime")
    )
    blocks = blocks.withColumn("source", source)
    before = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if "job_time" in order:
        job = F.regexp_extract("file", _PART_JOB, 1)
        blocks = blocks.withColumn("job_time", F.min("mtime").over(Window.partitionBy("source", job)))
    start = F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1
    starts = blocks.select("file", "block", "source", start.alias("_start"))
    numbered = lines.drop("mtime").join(starts, ["file", "block"])
    return numbered.withColumn("line_no", (F.col("at") + F.col("_start")).cast("int")).drop("_start")


def file_lines(spark: SparkSession, paths: Union[str, list]) -> DataFrame:
    """``file``, ``line_no`` and ``line`` of every text file, each file by itself.

    Lines end at LF only, so a CR stays. A file without lines gives no rows.
    """
    lines = _numbered(_lines_by_block(spark, paths, "\n"), F.col("file"), ["block"])
    return lines.select("file", "line_no", "line")


def line_scan(spark: SparkSession, paths: Union[str, list]) -> DataFrame:
    """Lines of text files with file and 1-based line number.

    Returns ``source, region, line_no, line``. Files are split on LF only, so a CR
    stays at the end of its line, blank lines are kept, and an unterminated last line
    is kept while the empty piece after a final LF is not. A folder of ``part-*`` files,
    as Spark writes one logical file, is one source: its lines are numbered across the
    parts in the order they were written (appends after earlier writes, parts of one
    write by number). Many tasks read a large file, each a range of its bytes.
    """
    source = F.when(F.col("file").rlike(_PART_FILE), F.regexp_replace("file", _PART_FILE, "")).otherwise(F.col("file"))
    lines = _numbered(_lines_by_block(spark, paths, "\n"), source, ["job_time", "file", "block"])
    region = F.coalesce(
        F.nullif(F.regexp_extract("source", _REGION_FOLDER, 1), F.lit("")),
        F.nullif(F.regexp_extract("source", _REGION_FILE, 1), F.lit("")),
    )
    return lines.select("source", region.alias("region"), "line_no", "line")


def csv_records(spark: SparkSession, paths: Union[str, list]) -> DataFrame:
    """``file``, ``line_no`` and ``text`` of every record of CSV files whose records end in CRLF.

    A record goes on over line ends that stand inside quotes; ``line_no`` counts records and
    ``text`` is the record as written, with its CRLF. A record is over where the quotes so
    far are even in number. They are counted within each byte range and carried on from range to range.
    """
    end = "\r\n"
    lines = _numbered(_lines_by_block(spark, paths, end), F.col("file"), ["block"])
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def running(rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the sum of ``value`` over this line and all before it in its file."""
        valued = rows.withColumn("_value", value)
        blocks = valued.groupBy("file", "block").agg(F.sum("_value").alias("_sum"))
        carried = blocks.select("file", "block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
        summed = valued.withColumn("_inside", F.sum("_value").over(so_far)).join(carried, ["file", "block"])
        return summed.withColumn(name, F.col("_inside") + F.col("_carried")).drop("_value", "_inside", "_carried")

    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    over = running(lines, quotes, "quotes").withColumn("over", (F.col("quotes") % 2 == 0).cast("int"))
    # A line that ends a record belongs to it, so only the ends before the line count.
    placed = running(over, F.col("over"), "ends").withColumn("record", F.col("ends") - F.col("over") + 1)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    text = F.concat(F.array_join(F.transform(parts, lambda p: p["line"]), end), F.lit(end))
    records = placed.groupBy("file", "record").agg(text.alias("text"))
    return records.select("file", F.col("record").cast("int").alias("line_no"), "text")
