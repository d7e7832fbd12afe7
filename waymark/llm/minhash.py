"""Near-duplicate documents by SuperMinHash signatures, confirmed on their full shingle sets."""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.components import connected_components, link_buckets
from waymark.llm.shingles import mix, shingle_sets
from waymark.llm.storage import pin, store
from waymark.llm.text import slices
from waymark.operators.joins import lookup_join, rows_among

SIMILARITY = 0.75
# A pair at the limit shares a band of 3 with chance 0.42; it misses all but one of 32
# bands about once in a million.
BAND, BANDS = 3, 32
SLOTS = BAND * BANDS
SLICES = 64
# Numbers of 64 bits in a sketch.
SKETCH = 16
SKETCHES = [f"sketch{k}" for k in range(SKETCH)]
# Texts are handled in slices of about so many characters.
SLICE_CHARS = 1_000_000


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, a row for each set; those of empty sets mean nothing.

    Every element has its own random order of the slots and offers its slot of rank j
    the number j plus a fraction. A slot keeps the least number offered. Ranks are
    gone through one by one for all elements together, and a set is done as soon as
    its slots are all taken, since later ranks offer only higher numbers.
    """
    out = np.full((len(sets), slots), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([*sets, np.empty(0, np.uint64)])
    order = None
    for rank in range(slots):
        if not len(owner):
            break
        drawn = mix(element + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        picked = rank + ((drawn >> np.uint64(32)) % np.uint64(slots - rank)).astype(np.int64)
        if order is None:
            slot = picked
        else:
            rows = np.arange(len(owner))
            slot = order[rows, picked].astype(np.int64)
            order[rows, picked] = order[rows, rank]
        offer = rank + (drawn & np.uint64(0xFFFFFFFF)) / 2.0**32
        np.minimum.at(out, (owner, slot), offer)
        going = np.isinf(out).any(1)[owner]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(going.sum()), 1))
            order[np.arange(len(order)), picked[going]] = 0
        else:
            order = order[going]
        owner, element = owner[going], element[going]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for every band of a signature."""
    bits = np.where(np.isinf(signatures), 0, signatures).view(np.uint64).reshape(len(signatures), BANDS, BAND)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(signatures), 1), np.uint64)
    for k in range(BAND):
        key = mix(key + bits[:, :, k])
    return key


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Whether an odd or even number of a set's elements falls into each of 1,024 cells, one bit a cell.

    An element that only one of two sets has changes one bit. So sketches never differ in more bits
    than the sets differ in elements.
    """
    out = np.zeros((len(sets), SKETCH), np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = mix(np.concatenate([*sets, np.empty(0, np.uint64)]) ^ np.uint64(0xAAAAAAAAAAAAAAAA))
    np.bitwise_xor.at(out, (owner, (cell >> np.uint64(6)) % np.uint64(SKETCH)), np.uint64(1) << (cell & np.uint64(63)))
    return out.view(np.int64)


def may_be_alike() -> Column:
    """Whether the sketches of ``a`` and ``b`` leave room for the similarity; no pair that reaches it fails.

    Sets of similarity s have (1 - s) / (1 + s) of their elements, counted in both, for themselves.
    """
    bits = [F.bit_count(F.col(f"sketch{k}_a").bitwiseXOR(F.col(f"sketch{k}_b"))) for k in range(SKETCH)]
    apart = F.greatest(sum(bits[1:], bits[0]), F.abs(F.col("n_shingles_a") - F.col("n_shingles_b")))
    return apart * (1 + SIMILARITY) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (1 - SIMILARITY)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of every shingle set, its band keys and its sketch."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_CHARS):
            sets = shingle_sets(part["text"])
            keys = band_keys(super_minhash(sets)).view(np.int64)
            whole = [mix(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets]
            other = [mix(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64) for s in sets]
            sketches = parity_sketches(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(whole, np.uint64).view(np.int64)),
                    pa.array(np.array(other, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel())),
                    *(pa.array(sketches[:, k]) for k in range(SKETCH)),
                ],
                ["id", "n_shingles", "set_hash", "set_check", "bands", *SKETCHES],
            )


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are alike enough.

    Rows come in runs: a text with ``b`` NULL, then the texts to compare it with.
    """
    current, base = None, None
    for part in (part for batch in batches for part in slices(batch, "text", SLICE_CHARS)):
        sets = shingle_sets(part["text"])
        kept = []
        for a, b, own in zip(part["a"].to_pylist(), part["b"].to_pylist(), sets):
            if b is None:
                current, base = a, own
            elif a == current:
                common = len(np.intersect1d(base, own, assume_unique=True))
                if common >= SIMILARITY * (len(base) + len(own) - common):
                    kept.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in kept], pa.int64()) for i in (0, 1)], ["a", "b"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets reach the similarity.

    Texts with very many partners are compared in up to 64 tasks, each with a copy of
    the text; a task holds one such text and one batch of partners at a time.
    """
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = store(rows_among(texts, "id", wanted))
    sliced = pairs.withColumn("slice", F.pmod(F.xxhash64("b"), F.lit(SLICES)))
    bases = sliced.select("a", "slice").distinct().join(texts, F.col("a") == F.col("id"))
    partners = sliced.join(texts, F.col("b") == F.col("id"))
    rows = bases.select("a", "slice", F.lit(None).cast("long").alias("b"), "text").union(
        partners.select("a", "slice", "b", "text")
    )
    runs = rows.repartition("a", "slice").sortWithinPartitions("a", "slice", F.col("b").asc_nulls_first())
    return runs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 0.75 or more, directly or in a chain.

    Returns ``key``, ``n_shingles``, ``component_id`` (the least key of the group) and
    ``kept``, true for that one document. Texts without words are linked with nothing,
    and so are NULL texts; rows without a key are left out.

    Documents with equal sets count as one from the start. Pairs of the others need two
    bands in common to be compared, and sketches that don't rule the similarity out.
    """
    given = docs.select(F.col(key).alias("id"), "text").filter(F.col("id").isNotNull())
    schema = "id bigint, n_shingles bigint, set_hash bigint, set_check bigint, bands array<bigint>"
    signed = store(given.mapInArrow(sign, ", ".join([schema, *(f"{c} bigint" for c in SKETCHES)])))
    same = ["set_hash", "set_check"]
    filled = signed.filter("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("id").alias("class_id"))
    firsts = classes.select(F.col("class_id").alias("id")).join(signed, "id")
    members = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1").toDF("_bucket", "size")
    members = pin(lookup_join(members, shared, ["bucket"], ["_bucket"], "inner").select("bucket", "id"))
    sketches = firsts.select("id", "n_shingles", *SKETCHES), may_be_alike()
    links = link_buckets(members, lambda pairs: confirmed(pairs, given), shared=2, sketches=sketches)
    groups = connected_components(links).toDF("class_id", "component")

    found = classes.join(groups, "class_id", "left").select(
        F.col("set_hash").alias("_hash"), F.col("set_check").alias("_check"), F.coalesce("component", "class_id").alias("c")
    )
    labelled = lookup_join(signed, found, same, ["_hash", "_check"])
    component = F.when(F.col("n_shingles") > 0, F.col("c")).otherwise(F.col("id"))
    return labelled.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
