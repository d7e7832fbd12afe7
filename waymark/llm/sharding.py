"""Placing records in weighted shards by rendezvous hashing."""

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.running import running_total


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``.

    Every shard draws a number from the hash of the key and its own index, scaled by
    its weight; the highest wins. A shard therefore gets records in proportion to
    its weight, and adding one moves only the records that the new one wins. NULL
    is a key like any other: all its records share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(weight, index):
        unit = (F.shiftrightunsigned(F.xxhash64(key, index), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-weight / F.log(unit)).alias("score"), (-index).alias("index"))

    shards = F.array(*[F.lit(float(w)) for w in weights])
    return (-F.array_max(F.transform(shards, draw))["index"]).cast("int")


def shard_records(docs: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Slots follow a hash of the record's key, so each shard is also shuffled. Rows
    with the same key share a shard, and their slots follow in any order. An empty
    table stays empty, and other columns pass through.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), weights))
    return running_total(
        placed, ["shard"], F.xxhash64(F.col(key), F.lit("slot")), [F.col(key)], F.lit(1).cast("long"), "slot"
    )


def write_shards(docs: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write the records to ``path`` as Parquet, one folder ``shard=N`` per shard."""
    placed = docs.withColumn("shard", shard_of(F.col(key), weights))
    placed.write.partitionBy("shard").parquet(path)
