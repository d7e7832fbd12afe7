"""Running totals over groups of any size, without one task per group."""

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def running_total(
    df: DataFrame,
    groups: Sequence[str],
    key: Column,
    ties: Sequence[Column],
    value: Column,
    name: str,
    about: Optional[DataFrame] = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by ``key``, a 64-bit hash read as unsigned, then by
    ``ties``. The key's top bits cut every group into 4,096 ranges. Each range is
    summed by itself, and one row per range carries the totals of the ranges before
    it, so a group that holds most of the rows is spread over many tasks. The group
    columns may not be NULL. Rows that are equal in key and ties count in any order.
    ``about`` has one row per group; its columns reach the rows by way of the ranges.
    """
    place = [*groups, "_range"]
    keyed = df.withColumn("_key", key).withColumn("_value", value)
    keyed = keyed.withColumn("_range", F.shiftrightunsigned("_key", 64 - BUCKET_BITS))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*place)
        .agg(F.sum("_value").alias("_sum"))
        .select(*place, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    if about is not None:
        starts = starts.join(about, [*groups])
    inside = Window.partitionBy(*place).orderBy("_key", *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (
        summed.join(starts, place)
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_key", "_value", "_range", "_start", "_inside")
    )
