"""Carry-forward of the last non-NULL value, as a parallel prefix scan.

A plain ``last(v, ignorenulls) OVER (PARTITION BY part ORDER BY pos)`` puts each
partition key in one task; a file holding a third of all rows would then be one
straggler. Here each key is cut into buckets of ``bucket_rows`` consecutive
positions. The scan runs per ``(part, bucket)``; a small per-bucket summary (the
bucket's last non-NULL value) is scanned per ``part`` to give each bucket the
value carried in from the buckets before it, and the two are combined.
"""

from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(
    df: DataFrame, part: str, order: str, cols: Iterable[str], bucket_rows: int = 1 << 16
) -> DataFrame:
    """Replace each of ``cols`` by its last non-NULL value up to this row.

    Rows are ordered by ``order`` (a non-negative integer such as a line number)
    within ``part``; nothing carries across ``part`` values.
    """
    cols = list(cols)
    bucket = F.floor(F.col(order) / F.lit(bucket_rows)).cast("long")
    # The bucket key is one struct column. It is never NULL, so the join below needs no
    # null filter. The rows feed both of its sides: pass stored ones if they are costly.
    staged = df.withColumn("_bucket", bucket).withColumn("_ck", F.struct(F.col(part), F.col("_bucket")))

    within = Window.partitionBy("_ck").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.last(c, ignorenulls=True).over(within).alias(f"_local_{c}") for c in cols]
    )

    # One row for each bucket.
    summary = local.groupBy("_ck").agg(
        *[F.max_by(F.col(f"_local_{c}"), F.col(order)).alias(f"_last_{c}") for c in cols]
    )
    before = Window.partitionBy(F.col("_ck")[part]).orderBy(F.col("_ck._bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_in = summary.select(
        "_ck",
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in cols],
    )

    joined = local.join(carried_in, "_ck", "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_local_{c}"), F.col(f"_in_{c}")))
    return joined.drop("_bucket", "_ck", *[f"_local_{c}" for c in cols], *[f"_in_{c}" for c in cols])
