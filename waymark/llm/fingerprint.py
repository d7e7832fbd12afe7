"""Document fingerprints that keep a fixed share of all shingle hashes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.storage import pin
from waymark.llm.text import words

SHINGLE = 5
# Hashes are 48 bits wide; those below 1/8 of that range are kept.
HASH_BITS = 48
KEPT_ONE_IN = 8


def add_sketch(docs: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """Add ``name``: the sorted hashes of the text's lower-cased five-word shingles below a fixed limit.

    The limit is the same for every document, so sketches grow with their texts, and
    overlaps measured on sketches hold for a short text inside a long one. A text's
    smallest hash is kept even above the limit: only texts without words have an empty
    sketch. Apart from such hashes, the sketch of two texts together is the union of theirs. Texts of
    under five words are one shingle. NULL counts as empty.
    """
    last = F.greatest(F.size("_words") - SHINGLE, F.lit(0))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)])
    hashes = F.when(F.size("_words") == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(shingle(i), 64 - HASH_BITS))
    )
    low = F.filter("_hashes", lambda h: h < F.lit((1 << HASH_BITS) // KEPT_ONE_IN))
    least = F.filter(F.array(F.array_min("_hashes")), lambda h: h.isNotNull())
    return (
        docs.withColumn("_words", words(F.lower(F.col(text))))
        .withColumn("_hashes", hashes)
        .withColumn(name, F.array_sort(F.array_union(low, least)))
        .drop("_words", "_hashes")
    )


def fingerprint(sketch: Column) -> Column:
    """The sketch as text, 12 hex digits a hash."""
    return F.concat_ws("", F.transform(sketch, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first is empty."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def next_lower(docs: DataFrame, key: str) -> DataFrame:
    """For every distinct ``key``, the next lower one as ``next_key``; the highest follows the lowest.

    Keys are range-sorted into partitions, which are then stored, so that each
    partition only needs the highest key of the one below it.
    """
    keys = docs.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    ranged = pin(keys.repartitionByRange("key").select("key", F.spark_partition_id().alias("part")))
    tops = ranged.groupBy("part").agg(F.max("key").alias("top"))
    below = F.lag("top").over(Window.orderBy("part"))
    tops = tops.select("part", F.coalesce(below, F.max("top").over(Window.partitionBy())).alias("below"))
    inside = F.lag("key").over(Window.partitionBy("part").orderBy("key"))
    return ranged.join(tops, "part").select("key", F.coalesce(inside, "below").alias("next_key"))


def compare_edits(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has its last half replaced by the opening of the document with
    the next lower key. Returns ``key``, ``n_chars``, ``edited_sha256``, the two
    fingerprints, and the likeness and containment of the text's fingerprint to those
    of the edited text and of the next document. NULL texts count as empty; rows
    without a key have no neighbour and are left out.
    """
    # Both joins read the same shuffle of the texts; sketches are made after it.
    base = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    own = add_sketch(next_lower(docs, key).join(base, "key")).select(
        "key",
        "next_key",
        F.length("text").cast("long").alias("n_chars"),
        half.alias("half"),
        F.substring("text", F.lit(1), F.length("text") - half).alias("head"),
        "sketch",
    )
    following = base.select(F.col("key").alias("next_key"), F.col("text").alias("next_text"))
    edited = F.concat("head", F.substring("next_text", F.lit(1), F.col("half")))
    joined = own.join(following, "next_key").withColumn("edited", edited)
    compared = add_sketch(add_sketch(joined, "edited", "edited_sketch"), "next_text", "next_sketch")
    return compared.select(
        F.col("key").alias(key),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("within_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("within_next"),
    )
