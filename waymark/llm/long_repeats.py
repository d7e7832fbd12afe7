"""Removing long passages that occur more than once, with a family of suffix arrays.

Every 400-byte string belongs to its anchor, the 32 bytes in it with the lowest hash,
so equal strings meet under equal anchors wherever they stand. Neighbouring strings
mostly share their anchor and travel as one stretch of text. Stretches that occur
whole in several places are settled by their hash. Only where different stretches
have the same anchor are their suffixes indexed and compared. Suffixes of an anchor
with very many stretches are dealt out by their hash, which equal ones share.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.shingles import mix
from waymark.llm.storage import store
from waymark.operators.joins import lookup_join

LENGTH = 400
ANCHOR = 32
# Stretches of one anchor for each slice that its suffixes are dealt out to.
SLICE_STRETCHES = 1000
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
STRETCH = "anchor bigint, content bigint, starts int"


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2**64."""
    factors = np.full(count, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def substring_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``raw[start:end]``, equal for equal strings."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[raw] * powers(BASE, len(raw)), dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * powers(UNBASE, len(raw) + 1)[starts])


def stretches(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first start and number of starts of every stretch of one text."""
    if len(raw) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    places = np.arange(len(raw) - ANCHOR + 1)
    grams = substring_hashes(raw, places, places + ANCHOR)
    # The low bits hold the place, so that of equal hashes the first counts.
    least = (grams >> np.uint64(30) << np.uint64(30)) | places.astype(np.uint64)
    window, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = len(raw) - LENGTH + 1
    anchors = (np.minimum(least[:count], least[window - width :][:count]) & np.uint64((1 << 30) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    sizes = np.diff(np.append(first, count))
    content = substring_hashes(raw, first, first + sizes + LENGTH - 1)
    return grams[anchors[first]].view(np.int64), content.view(np.int64), first, sizes


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            docs, found = [], []
            for doc, text in zip(batch["doc"][at : at + 1000].to_pylist(), batch["text"][at : at + 1000].to_pylist()):
                part = stretches(np.frombuffer((text or "").encode(), np.uint8))
                found.append(part)
                docs.append(np.full(len(part[0]), doc, np.int64))
            anchor, content, first, sizes = (np.concatenate(x) for x in zip(*found))
            columns = [anchor, content, sizes.astype(np.int32), np.concatenate(docs), first.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "content", "starts", "doc", "at"])


def hash_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all 400-byte strings of the stretches listed with each text, a row for each stretch and slice.

    Their places in the stretch come along only if it is cut into slices; else they count up from 0.
    """
    names = ["anchor", "content", "starts", "slice", "keys", "places"]
    for batch in batches:
        for at in range(0, len(batch), 1000):
            found = []
            for text, wanted in zip(batch["text"][at : at + 1000].to_pylist(), batch["wanted"][at : at + 1000].to_pylist()):
                about = np.array([[w[n] for n in ("anchor", "content", "starts", "at", "slices")] for w in wanted], np.int64)
                sizes = about[:, 2]
                stretch = np.repeat(np.arange(len(about)), sizes)
                places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                starts = about[stretch, 3] + places
                keys = substring_hashes(np.frombuffer(text.encode(), np.uint8), starts, starts + LENGTH)
                dealt = (keys % about[stretch, 4].astype(np.uint64)).astype(np.int64)
                order = np.lexsort((places, dealt, stretch))
                stretch, dealt = stretch[order], dealt[order]
                new = np.append(True, (stretch[1:] != stretch[:-1]) | (dealt[1:] != dealt[:-1]))
                first = np.flatnonzero(new)
                rows = about[stretch[first], :3]
                counts, cut = np.diff(np.append(first, len(new))), about[stretch, 4] > 1
                values = keys[order].view(np.int64), places[order][cut]
                found.append((*rows.T, dealt[first], counts, np.where(cut[first], counts, 0), *values))
            anchor, content, size, part, *counts, keys, places = (np.concatenate(x) for x in zip(*found))
            bounds = [pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32()) for n in counts]
            lists = [pa.ListArray.from_arrays(b, pa.array(x)) for b, x in zip(bounds, (keys, places.astype(np.int32)))]
            columns = [pa.array(anchor), pa.array(content), pa.array(size.astype(np.int32)), pa.array(part), *lists]
            yield pa.RecordBatch.from_arrays(columns, names)


class SuffixLevels:
    """Suffix arrays of growing size: a new one is scanned against all others, then merged with its equals.

    An array holds the places of suffixes in the order of a hash of their first 400
    bytes, since only whole matches of that length count.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Index the suffixes and return the places of all, old or new, that have a match."""
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        same = np.zeros(len(keys), bool)
        same[1:] = keys[1:] == keys[:-1]
        matched = [places[same | np.append(same[1:], False)]]
        keys, places = keys[~same], places[~same]
        fresh = np.ones(len(keys), bool)
        for known, owners in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            matched += [places[hit], owners[at[hit]]]
            fresh &= ~hit
        keys, places = keys[fresh], places[fresh]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            known, owners = self.levels.pop()
            keys, places = np.concatenate((known, keys)), np.concatenate((owners, places))
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
        if len(keys):
            self.levels.append((keys, places))
        return np.unique(np.concatenate(matched))


def match_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of starts in a stretch whose 400 bytes occur in another stretch with the same anchor.

    Rows come sorted by anchor and slice. Only the index of a batch's last slice is kept
    for the next batch, so it never holds more than one batch and one slice.
    """
    levels, last, rows = SuffixLevels(), None, []
    for batch in batches:
        if not len(batch):
            continue
        anchors, slices = batch["anchor"].to_numpy(), batch["slice"].to_numpy()
        final_slice = int(np.argmax((anchors == anchors[-1]) & (slices == slices[-1])))
        for start, end in ((0, final_slice), (final_slice, len(batch))):
            if start == end:
                continue
            if last != (anchors[start], slices[start]):
                levels, rows = SuffixLevels(), []
            last = anchors[end - 1], slices[end - 1]
            part = batch.slice(start, end - start)
            counts = pc.list_value_length(part["keys"]).to_numpy()
            row = np.repeat(np.arange(len(rows), len(rows) + len(part)), counts)
            rows += list(zip(*(part[name].to_pylist() for name in ("anchor", "content", "starts"))))
            keys = part["keys"].flatten().to_numpy().view(np.uint64)
            keys = mix(keys ^ np.repeat(anchors[start:end], counts).view(np.uint64))
            places = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
            places[np.repeat(pc.list_value_length(part["places"]).to_numpy() > 0, counts)] = part["places"].flatten().to_numpy()
            found = levels.add(keys, (row << 32) | places)
            if len(found):
                edge = np.flatnonzero(np.diff(found) != 1) + 1
                first, final = found[np.append(0, edge)], found[np.append(edge - 1, len(found) - 1)]
                owner = [rows[i] for i in (first >> 32).tolist()]
                columns = [pa.array([o[k] for o in owner], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32()))]
                low = (1 << 32) - 1
                columns += [pa.array((first & low).astype(np.int32)), pa.array((final & low).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "starts", "first", "final"])


def drop_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the given ranges out of every text."""
    for batch in batches:
        rows = []
        for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
            raw, kept, spans, end = (text or "").encode(), [], 0, 0
            for r in sorted(ranges or [], key=lambda r: r["first"]):
                if r["first"] > end or not spans:
                    kept.append(raw[end : r["first"]])
                    spans += 1
                end = max(end, r["end"])
            kept.append(raw[end:])
            rows.append((len(raw), spans, b"".join(kept)))
        columns = [batch["doc"], *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary())))]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "n_bytes", "n_spans", "kept"])


def remove_long_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts anywhere else.

    Returns ``key``, ``n_bytes``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.
    All copies of a passage go, within a document and across documents; matches
    never cross the end of a document. NULL texts count as empty; rows without a key
    are left out. Keys must be unique.
    """
    given = docs.select(F.col(key).alias("doc"), "text").filter("doc is not null")
    found = store(given.mapInArrow(find_stretches, f"{STRETCH}, doc bigint, at int"))
    which = ["anchor", "content", "starts"]
    contents = found.groupBy(*which).agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("n")).filter("n > 1")
    shared = store(contents.join(anchors.select("anchor", "contents"), "anchor"))

    slices = F.ceil(F.col("contents") / SLICE_STRETCHES).alias("slices")
    open_ones = shared.filter("contents > 1").select("one.doc", F.struct("one.at", *which, slices).alias("wanted"))
    wanted = open_ones.groupBy("doc").agg(F.collect_list("wanted").alias("wanted"))
    hashed = given.join(wanted, "doc").select("text", "wanted")
    hashed = hashed.mapInArrow(hash_suffixes, f"{STRETCH}, slice bigint, keys array<bigint>, places array<int>")
    sorted_ones = hashed.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
    matched = sorted_ones.mapInArrow(match_stretches, f"{STRETCH}, first int, final int")
    whole = shared.filter("n > 1").select(*which, F.lit(0).alias("first"), (F.col("starts") - 1).alias("final"))
    repeated = matched.union(whole).groupBy(*which).agg(F.collect_list(F.struct("first", "final")).alias("parts"))
    repeated = repeated.toDF("_anchor", "_content", "_starts", "parts")

    places = lookup_join(found, repeated, which, ["_anchor", "_content", "_starts"], "inner")
    in_text = lambda part: F.struct(
        (F.col("at") + part["first"]).alias("first"), (F.col("at") + part["final"] + LENGTH).alias("end")
    )
    ranges = places.select("doc", F.transform("parts", in_text).alias("ranges"))
    ranges = ranges.groupBy("doc").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    joined = given.join(ranges, "doc", "left").select("doc", "text", "ranges")
    kept = joined.mapInArrow(drop_ranges, "doc bigint, n_bytes bigint, n_spans bigint, kept binary")
    return kept.withColumnRenamed("doc", key)
