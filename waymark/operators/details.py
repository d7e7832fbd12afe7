"""Details files as rows: cleaning, parsing and de-duplicating records.

Input is ``lines``: ``source, region, line_no, line`` where ``(source, line_no)``
identifies and orders a line. Rows delivered twice are identical in every
column, so ``distinct`` over the key and payload removes them with a hash
aggregation (no sort, map-side combined).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.records import clean_field, clean_name, pipe_fields, split_field, unquote_field
from waymark.functions.text import drop_final_cr

LINE_COLUMNS = ["source", "region", "line_no", "line"]


def distinct_lines(detail_lines: DataFrame) -> DataFrame:
    """One row per ``(source, line_no)``: twice-delivered copies count once."""
    return detail_lines.select(*LINE_COLUMNS).distinct()


def split_records(lines: DataFrame) -> DataFrame:
    """Naive three-field split of each line, quotes ignored (raw fields)."""
    return lines.select(
        "source",
        "region",
        "line_no",
        split_field(F.col("line"), 1).alias("url"),
        split_field(F.col("line"), 2).alias("name"),
        split_field(F.col("line"), 3).alias("address"),
    )


def clean_details(lines: DataFrame) -> DataFrame:
    """Normalise every line into ``source, region, line_no, url, name, address``.

    ``::`` and ``|`` both delimit; the name loses its linked-town prefix; every
    field loses its double quotes, has blank runs collapsed and is trimmed. No
    row is dropped. One narrow projection: no shuffle.
    """
    raw = split_records(lines)
    return raw.select(
        "source",
        "region",
        "line_no",
        clean_field(F.col("url")).alias("url"),
        clean_name(F.col("name")).alias("name"),
        clean_field(F.col("address")).alias("address"),
    )


def clean_record_fields(df: DataFrame) -> DataFrame:
    """Clean the ``url, name, address`` columns in place, without re-splitting."""
    return (
        df.withColumn("url", clean_field(F.col("url")))
        .withColumn("name", clean_name(F.col("name")))
        .withColumn("address", clean_field(F.col("address")))
    )


def parse_details(lines: DataFrame) -> DataFrame:
    """Read lines as quoted, pipe-delimited records.

    ``source, region, line_no, url, name, address, malformed``. A final CR is
    dropped; fields past the third are ignored; a blank line or one with fewer
    than three fields is malformed, with NULL fields, and is kept so it can be
    reported instead of failing the run.
    """
    body = drop_final_cr(F.col("line"))
    with_fields = lines.select("source", "region", "line_no", body.alias("body")).withColumn(
        "fields", pipe_fields(F.col("body"))
    )
    malformed = (F.col("body") == "") | (F.size("fields") < 3)

    def field(i: int):
        return F.when(~malformed, unquote_field(F.get(F.col("fields"), i)))

    return with_fields.select(
        "source",
        "region",
        "line_no",
        field(0).alias("url"),
        field(1).alias("name"),
        field(2).alias("address"),
        malformed.alias("malformed"),
    )


def dedupe_details(cleaned: DataFrame) -> DataFrame:
    """One row per source and distinct cleaned record.

    ``source, region, url, name, address, first_line_no, copies``. Records of
    different sources are never merged. A plain grouping: partial aggregation
    collapses repeats inside each map task before the shuffle.
    """
    return cleaned.groupBy("source", "region", "url", "name", "address").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )


def merge_details(detail_lines: DataFrame) -> DataFrame:
    """Each attraction of a region once, over all its details files: ``region, url, name, address, sources``.

    Name and address are each the newest that isn't empty, by ``ingested_at``, then source and
    line number, so they may come from different lines; '' if there is none. Lines
    without URL are left out. ``sources`` counts the files that hold the URL. Rows delivered
    twice change nothing.
    """
    lines = detail_lines.withColumn("line", drop_final_cr(F.col("line")))
    fields = {n: split_field(F.col("line"), i) for i, n in enumerate(("url", "name", "address"), 1)}
    cleaned = clean_record_fields(lines.withColumns(fields)).filter("url <> ''")

    def newest(name: str):
        known = F.when(F.col(name) != "", F.struct("ingested_at", "source", "line_no", name))
        return F.coalesce(F.max(known)[name], F.lit("")).alias(name)

    return cleaned.groupBy("region", "url").agg(newest("name"), newest("address"), F.count_distinct("source").alias("sources"))
