"""The stored tables of the catalogue: one Parquet dataset per table in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Region codes in processing order: the 50 states, DC, PR and VI.
REGION_CODES = (
    "AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT "
    "NE NV NH NJ NM NY NC ND OH OK OR PA PR RI SC SD TN TX UT VT VI VA WA WV WI WY"
).split()

# Columns each job reads; selecting them up front lets the Parquet scan prune.
COLUMNS = {
    "region_codes": ["region", "region_no"],
    "crawl_pages": ["capture_id", "crawl_id", "url", "fetched_at", "http_status", "html"],
    "saved_entries": ["crawl_id", "region", "line_no", "entry"],
    "detail_lines": ["source", "region", "line_no", "line", "ingested_at"],
    "geo_responses": ["response_id", "address", "fetched_at", "response"],
    "typed_lookups": ["response_id", "address", "fetched_at", "response"],
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def region_seed(spark: SparkSession, codes=REGION_CODES) -> DataFrame:
    """Ordered region dimension built from a code list: ``region, region_no`` from 1."""
    arr = F.array(*[F.lit(c) for c in codes])
    return spark.range(1).select(F.posexplode(arr).alias("pos", "region")).select(
        "region", (F.col("pos") + 1).cast("int").alias("region_no")
    )


def regions_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored region dimension, ``region, region_no``."""
    return read_table(spark, tables_dir, "region_codes")
