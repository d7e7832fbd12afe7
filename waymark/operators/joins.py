"""A lookup join that stays splittable when one key is very hot.

A lookup side produced by an aggregation is already partitioned by its key, so
Spark would join it without a shuffle of its own. Adaptive execution can only
split a skewed join partition when both sides are shuffled, so such a join
would leave a hot key to one task. Joining on a 64-bit hash of the keys, with
the exact keys compared as well, gives both sides their own shuffle and keeps
the skew split available.
"""

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    extra: Optional[Column] = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on equal keys; ``extra`` is a further condition.

    Key column names must differ between the sides; the right keys stay in the
    output (NULL for unmatched left rows).
    """
    on = F.xxhash64(*[left[k] for k in left_keys]) == F.xxhash64(*[right[k] for k in right_keys])
    for lk, rk in zip(left_keys, right_keys):
        on = on & (left[lk] == right[rk])
    if extra is not None:
        on = on & extra
    return left.join(right, on, how)


# Places in the bitmap of the keys of a table: 8 MB, however many rows it has.
MARKS = 1 << 26


def with_mark(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_marked``, true wherever ``key`` is in the one column of ``keys``, and for a few others."""
    place = lambda c: F.xxhash64(c).bitwiseAND(F.lit(MARKS - 1))
    block, bit = lambda at: F.shiftright(at, 15), lambda at: at.bitwiseAND(F.lit((1 << 15) - 1))
    marks = keys.select(place(keys[keys.columns[0]]).alias("_at")).groupBy(block(F.col("_at")).alias("_block"))
    marks = marks.agg(F.bitmap_construct_agg(bit(F.col("_at"))).alias("_bits"))
    found = rows.withColumn("_at", place(F.col(key))).withColumn("_own", block(F.col("_at")))
    found = found.join(F.broadcast(marks), F.col("_own") == F.col("_block"), "left")
    at = bit(F.col("_at"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return found.select(*[rows[c] for c in rows.columns], hit.alias("_marked"))


def rows_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``keys``.

    A bitmap of the keys goes to all tasks, so that of wide rows hardly any others are moved.
    The join names its method: the plan is the same for few keys and for many.
    """
    likely = with_mark(rows, key, keys).filter("_marked").drop("_marked")
    return likely.join(keys.toDF(key).hint("merge"), key, "left_semi").select(*rows.columns)


def rows_not_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in the one column of ``keys``, or NULL; hardly any of them are moved."""
    marked = with_mark(rows, key, keys)
    likely = marked.filter("_marked").drop("_marked")
    rest = likely.join(keys.toDF(key).hint("merge"), key, "left_anti").select(*rows.columns)
    return marked.filter("not _marked").drop("_marked").union(rest)
