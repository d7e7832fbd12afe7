"""Fuzzy line deduplication: MinHash of byte n-grams to find similar lines, edit similarity to confirm them."""

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.components import connected_components, link_buckets
from waymark.llm.shingles import mix, word_hashes
from waymark.llm.storage import store
from waymark.llm.text import slices
from waymark.operators.joins import lookup_join

# Shorter lines say too little to be copies of each other.
MIN_WORDS = 5
EDIT_SIMILARITY = 0.9
# Lines share a bucket if all least hashes of a band agree.
BAND, BANDS = 3, 20
FACTORS = mix(np.arange(1, BAND * BANDS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
# Length of the n-grams, and the lines that have them, by their bytes. One edit changes
# most of a short line's long n-grams. The ranges overlap by more than a tenth, so that
# two similar lines always have one in common.
GRAMS = ((3, 0, 48), (6, 40, 1 << 62))
# A sketch has one bit of each least hash. Lines alike in 6 of 10 n-grams differ in 12 of
# 60 bits, give or take 3, and lines with nothing in common in 30.
SKETCH_DISTANCE = 20
SLICE_BYTES = 1 << 18
# Places in the bitmap that tells which lines' texts are wanted: 8 MB, however many there are.
MARKS = 1 << 26
# Texts are handled in slices of about so many characters.
SLICE_CHARS = 2_000_000


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, with the row and the line number, from 0, of each."""
    lists = pc.split_pattern(pa.concat_arrays([texts.fill_null("").cast(pa.large_string())]), "\n")
    offsets = lists.offsets.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return lists.flatten(), row, np.arange(len(row)) - offsets[row]


def band_keys(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of bucket keys and a sketch for each line ``raw[start:start + size]``, from its n-grams of ``length`` bytes."""
    sketches = np.zeros(len(starts), np.uint64)
    keys = np.zeros((len(starts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64) + np.uint64(length << 32)
    ends = np.cumsum(sizes)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(starts)]):
        if a == b:
            continue
        part = np.append(raw[starts[a] : starts[b - 1] + sizes[b - 1]], np.zeros(length, np.uint8)).astype(np.uint64)
        grams = np.zeros(len(part) - length + 1, np.uint64)
        for k in range(length):
            grams |= part[k : k + len(grams)] << np.uint64(8 * k)
        grams = (mix(grams) >> np.uint64(32)).astype(np.uint32)
        # Every second range holds the n-grams that reach over the end of a line.
        first = starts[a:b] - starts[a]
        ranges = np.stack((first, first + sizes[a:b] - length + 1), 1).ravel()
        for k, factor in enumerate(FACTORS):
            least = np.minimum.reduceat(grams * factor, ranges)[::2]
            keys[a:b, k // BAND] = mix(keys[a:b, k // BAND] + least)
            sketches[a:b] |= (least.astype(np.uint64) >> np.uint64(8) & np.uint64(1)) << np.uint64(k)
    return keys, sketches.view(np.int64)


def line_buckets(lines: pa.Array) -> tuple[pa.ListArray, list[pa.Array]]:
    """The buckets of every line, in 32 bits, band by band, so that the place in the list tells the band.

    With them come its sketches, one for each length of n-grams, or NULL where it has none.

    Lines that are alike in 6 of 10 of their n-grams nearly always share one. Lines need
    the bytes of one n-gram at least. Case of A-Z makes no difference.
    """
    lines = pc.ascii_lower(pa.concat_arrays([lines.cast(pa.large_string())]))
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[: len(lines) + 1] if len(lines) else np.zeros(1, np.int64)
    raw = np.frombuffer(lines.buffers()[2] or b"", np.uint8)
    sizes, owners, keys, sketches = np.diff(offsets), [], [], []
    for length, least, limit in GRAMS:
        chosen = np.flatnonzero((sizes >= least) & (sizes < limit))
        owners.append(np.repeat(chosen, BANDS))
        found, bits = band_keys(raw, offsets[chosen], sizes[chosen], length)
        keys.append(found.ravel())
        sketch, missing = np.zeros(len(lines), np.int64), np.ones(len(lines), bool)
        sketch[chosen], missing[chosen] = bits, False
        sketches.append(pa.array(sketch, mask=missing))
    owner = np.concatenate(owners)
    bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(lines)))))
    keys = np.concatenate(keys)[np.argsort(owner, kind="stable")].astype(np.uint32).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys)), sketches


def line_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the lines that are long enough, and a hash of their words in order.

    Case of A-Z and spacing make no difference.
    """
    words, starts = word_hashes(lines)
    counts = np.diff(starts)
    long_enough = np.flatnonzero(counts >= MIN_WORDS)
    words = words[np.repeat(counts >= MIN_WORDS, counts)]
    counts = counts[long_enough]
    if not len(counts):
        return long_enough, np.empty(0, np.int64)
    starts = np.cumsum(counts) - counts
    place = (np.arange(len(words)) - np.repeat(starts, counts)).astype(np.uint64)
    ident = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), starts))
    return long_enough, ident.view(np.int64)


def lower_length(lines: pa.Array) -> pa.Array:
    """Characters of each line in lower case, where only the dotted capital I takes two."""
    return pc.add(pc.utf8_length(lines), pc.count_substring(lines, "\u0130")).cast(pa.int32())


def find_lines(batches: Iterator[pa.RecordBatch], with_buckets: bool) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text", SLICE_CHARS)):
        lines, row, number = split_lines(part["text"])
        chosen, ident = line_hashes(lines)
        columns = {"doc": part["doc"].take(pa.array(row[chosen])), "line_no": pa.array(number[chosen]), "id": pa.array(ident)}
        if with_buckets:
            chosen_lines = lines.take(pa.array(chosen))
            columns["length"] = lower_length(chosen_lines)
            columns["buckets"], (columns["short"], columns["long"]) = line_buckets(chosen_lines)
        yield pa.RecordBatch.from_pydict(columns)


def line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and lower-cased ``text`` of the lines at the ``places`` ``id``, ``doc`` and ``line_no``.

    A bitmap of the places goes to all tasks, so that hardly any other line is moved. A few
    others may pass it; of lines with one id, that of the first place counts.
    """
    mark = F.col("id").bitwiseXOR(F.col("doc")).bitwiseXOR(F.shiftleft("line_no", 10)).bitwiseAND(F.lit(MARKS - 1))
    block, bit = F.shiftright("mark", 15).alias("block"), F.col("mark").bitwiseAND(F.lit((1 << 15) - 1))
    blocks = places.select(mark.alias("mark")).groupBy(block).agg(F.bitmap_construct_agg(bit).alias("bits")).toArrow()
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for number, bits in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        marks[number] = np.frombuffer(bits, np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(marks.ravel())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_CHARS)):
            lines, row, number = split_lines(part["text"])
            chosen, ident = line_hashes(lines)
            doc, line_no = part["doc"].to_numpy()[row[chosen]], number[chosen]
            at = (ident ^ doc ^ (line_no << 10)) & (MARKS - 1)
            hit = np.flatnonzero(known.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            columns = [ident[hit], doc[hit], line_no[hit], lines.take(pa.array(chosen[hit])).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "doc", "line_no", "text"])

    found = docs.mapInArrow(pick, "id bigint, doc bigint, line_no bigint, text string").withColumn("text", F.lower("text"))
    first = F.min(F.struct("doc", "line_no", F.length("text").alias("length"), "text"))
    return found.groupBy("id").agg(first["text"].alias("text"))


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` characters have to be inserted, removed or replaced to turn ``a`` into ``b``.

    Each number holds a whole column of the table of distances, a bit for every character of ``a`` (Myers, 1999).
    """
    if a == b or not a or not b:
        return max(len(a), len(b)) <= limit or a == b
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = every, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        level = ((same & up) + up ^ up | same | down) & every
        more, less = down | every & ~(level | up), level & up
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
        if distance - left > limit:
            return False
        more = more << 1 | 1
        up, down = (less << 1 | ~(level | more)) & every, more & level
    return distance <= limit


def confirm_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), batch["allowed"].to_pylist())
        near = pa.array([within_edits(a, b, allowed) for a, b, allowed in texts], pa.bool_())
        yield batch.select(["a", "b"]).filter(near)


def allowed_edits(longer: Column) -> Column:
    """How many edits may lie between two lines, by the length of the longer one."""
    return F.floor(longer * (1 - EDIT_SIMILARITY)).cast("int")


def alike(pairs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose lines differ in at most a tenth of the longer one's characters.

    The joins name their method, since Spark would gather a side that looks small in its packed files.
    """
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = store(line_texts(docs, lines.join(wanted.hint("merge"), "id").select("id", "first.doc", "first.line_no")))
    both = pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b")
    both = both.withColumn("allowed", allowed_edits(F.greatest(F.length("text_a"), F.length("text_b"))))
    return both.mapInArrow(confirm_edits, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The lines to remove, as ``doc`` and ``line_no`` from 0: all of a group of similar lines but one.

    Lines are alike if their texts differ in at most a tenth of their characters; groups
    are what such links connect. The line of the least key and line number stays. Lines
    under five words take no part, nor do rows without a key.

    Lines are compared if they share a bucket. Only pairs with edits strewn all over a
    line, close to the limit, can miss each other.
    """
    given = docs.select(F.col(key).cast("long").alias("doc"), "text").filter("doc is not null")
    places_of_lines = "doc bigint, line_no bigint, id bigint"
    traits = "length int, buckets array<int>, short bigint, long bigint"
    lines = given.mapInArrow(lambda batches: find_lines(batches, True), f"{places_of_lines}, {traits}")
    first = F.min(F.struct("doc", "line_no", "length", "buckets", "short", "long")).alias("first")
    distinct = store(lines.groupBy("id").agg(first, F.count("*").alias("n")))
    members = distinct.select("id", "first.length", F.posexplode("first.buckets").alias("place", "key"))
    bucket = F.shiftleft((F.col("place") % BANDS).cast("long"), 32) + F.col("key")
    members = members.select(bucket.alias("bucket"), "id", "length")
    # The buckets are by far the most rows, so they are dealt out only once. Lines alike differ
    # little in length: a bucket is cut wherever the next longer line is too long for that.
    beside = Window.partitionBy("bucket").orderBy("length", "id")
    cut = lambda shorter, longer: F.coalesce(longer - shorter > allowed_edits(longer), F.lit(True))
    members = members.select(
        "bucket",
        "id",
        "length",
        cut(F.lag("length").over(beside), F.col("length")).alias("starts"),
        cut(F.col("length"), F.lead("length").over(beside)).alias("ends"),
    )
    run = F.sum(F.col("starts").cast("long")).over(beside.rowsBetween(Window.unboundedPreceding, 0))
    members = members.withColumn("bucket", F.col("bucket") + F.shiftleft(run, 40)).filter("not (starts and ends)")
    members = store(members.select("bucket", "id", "length"))
    close = lambda a, b: F.abs(a - b) <= allowed_edits(F.greatest(a, b))
    # Most lines that share a bucket by chance have very different sketches.
    apart = F.least(*[F.bit_count(F.col(f"{n}_a").bitwiseXOR(F.col(f"{n}_b"))) for n in ("short", "long")])
    sketches = distinct.select("id", "first.short", "first.long"), apart <= SKETCH_DISTANCE
    links = link_buckets(members, lambda pairs: alike(pairs, distinct, given), close=("length", close), sketches=sketches)
    groups = connected_components(links)

    firsts = distinct.select("id", F.struct("first.doc", "first.line_no").alias("first"), "n")
    grouped = firsts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("lines")).filter("lines > 1")
    copies = grouped.join(kept, "component").select(F.col("id").alias("_id"), "kept")
    # Naming all lines again costs less than keeping them.
    lines = given.mapInArrow(lambda batches: find_lines(batches, False), places_of_lines)
    found = lookup_join(lines, copies, ["id"], ["_id"], "inner")
    return found.filter(F.struct("doc", "line_no") != F.col("kept")).select("doc", "line_no")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; ``n_chars``, if there, fits the new text.

    Every document stays, also when no line is left of it. NULL texts stay NULL.
    """
    removed = repeated_lines(docs, key).groupBy("doc").agg(F.collect_set("line_no").alias("removed"))
    gone = removed["removed"]
    rows = docs.join(removed, docs[key] == removed["doc"], "left")
    kept = F.filter(F.split(docs["text"], "\n"), lambda _, number: ~F.array_contains(gone, number.cast("long")))
    text = F.when(gone.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    fitted = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[fitted[c].alias(c) if c in fitted else docs[c] for c in docs.columns])
