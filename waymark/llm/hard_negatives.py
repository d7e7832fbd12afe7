"""Hard negatives for contrastive training, by an inverted multi-index over two half-space codebooks."""

import heapq
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.storage import pin
from waymark.llm.vector_search import is_usable, padded, quantised

# The codebooks are fitted to so many vectors at most, those with the lowest hashes. Every
# vector is indexed; the sample decides only how fast the search is.
SAMPLE, CENTRES, STEPS = 20_000, 16, 8
ANCHOR_BLOCK, VECTOR_BLOCK = 4096, 16384
# Cells are scored together until they hold so many vectors.
TOGETHER = 512
NOTHING = np.iinfo(np.int64).min


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)


def fit_codebooks(sample: np.ndarray) -> list[np.ndarray]:
    """The centres of each half, by k-means from evenly spread rows of the sample."""
    books = []
    for points in halves(sample.astype(float)):
        centres = points[np.linspace(0, len(points) - 1, min(CENTRES, len(points))).astype(int)]
        for _ in range(STEPS):
            owner = nearest(points, centres)
            size = np.bincount(owner, minlength=len(centres))
            total = np.stack([np.bincount(owner, column, len(centres)) for column in points.T], 1) if points.shape[1] else centres
            centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
        books.append(centres)
    return books


class MultiIndex:
    """The vectors of one block by cell: the pair of centres that their two halves are nearest to."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.radii = books, []
        owners = []
        for points, centres in zip(halves(vectors.astype(float)), books):
            owner = nearest(points, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, owner, np.linalg.norm(points - centres[owner], axis=1))
            owners.append(owner)
            self.radii.append(radius)
        cell = owners[0] * len(books[1]) + owners[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, float, np.ndarray]]:
        """All cells with vectors, by descending bound: highest and lowest score possible, and the rows.

        A half's score is that of its centre, give or take the half anchor's length times
        the centre's radius. A heap walks the two sorted lists of half scores.
        """
        high, low, turn = [], [], []
        for part, centres, radius in zip(halves(anchor[None, :].astype(float)), self.books, self.radii):
            middle, reach = centres @ part[0], np.linalg.norm(part[0]) * radius
            slack = 1e-6 * (1 + np.abs(middle) + reach)
            by_bound = np.argsort(-(middle + reach + slack), kind="stable")
            high.append((middle + reach + slack)[by_bound].tolist())
            low.append((middle - reach - slack)[by_bound].tolist())
            turn.append(by_bound.tolist())
        heap = [(-high[0][0] - high[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(high[1]):
                heapq.heappush(heap, (-high[0][i] - high[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high[0]):
                heapq.heappush(heap, (-high[0][i + 1] - high[1][0], i + 1, 0))
            cell = turn[0][i] * len(high[1]) + turn[1][j]
            rows = self.order[self.starts[cell] : self.starts[cell + 1]]
            if len(rows):
                yield -bound, low[0][i] + low[1][j], rows


def first_in_windows(
    anchor: np.ndarray, index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, fits: np.ndarray, windows: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, least and greatest, the ``k`` highest scores of rows that ``fits``, and their ids.

    Equal scores go by id. Cells that lie above all windows aren't scored. The search ends
    once no cell left can add to any window.
    """
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    # The least score that can still get into each window.
    needed, waiting, size = windows[:, 0].astype(float), [], 0

    def score() -> None:
        rows = np.concatenate(waiting)
        rows = rows[fits[rows]]
        scores = vectors[rows] @ anchor
        for n, (least, most) in enumerate(windows):
            inside = (scores >= max(least, needed[n])) & (scores <= most)
            found, names = np.concatenate((best[n][0], scores[inside])), np.concatenate((best[n][1], ids[rows[inside]]))
            first = np.lexsort((names, -found))[:k]
            best[n] = found[first], names[first]
            if len(first) == k:
                needed[n] = found[first[-1]]

    for bound, lowest, rows in index.cells(anchor):
        if size >= TOGETHER or bound < needed.min():
            if waiting:
                score()
            waiting, size = [], 0
            if bound < needed.min():
                return best
        if lowest <= windows[:, 1].max():
            waiting.append(rows)
            size += len(rows)
    if waiting:
        score()
    return best


def search(anchors: DataFrame, vectors: DataFrame, books: list[np.ndarray], width: int, same: bool, k: int, blocks: tuple[int, int]) -> DataFrame:
    """The first ``k`` rows of the anchor's own label, or of others, in each of its ``windows``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, a list of ``name``, ``least``
    and ``most``. Returns ``anchor``, ``window``, ``other`` and ``score``. Anchors and vectors are
    dealt by hash into blocks of bounded size, and every pair of blocks is one task's work.
    """
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", block(blocks[0]).alias("a"), every(blocks[1]).alias("v"))
    right = vectors.select("id", "label", "vector", block(blocks[1]).alias("v"), every(blocks[0]).alias("a"))
    right = right.toDF(*right.columns)  # new columns, as both sides may come from the same ones
    names = ["anchor", "window", "other", "score"]

    def run(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 4), np.int64)]
        if len(asked) and len(given):
            whole, ids, labels = padded(given["vector"], width), given["id"].to_numpy(), given["label"].to_numpy()
            index = MultiIndex(whole, books)
            anchors = padded(asked["vector"], width)
            for anchor, name, label, windows in zip(anchors, asked["id"], asked["label"], asked["windows"]):
                limits = np.array([(w["least"], w["most"]) for w in windows], np.int64)
                fits = (labels == label) & (ids != name) if same else labels != label
                for window, (scores, others) in zip(windows, first_in_windows(anchor, index, whole, ids, fits, limits, k)):
                    part = np.empty((len(scores), 4), np.int64)
                    part[:, 0], part[:, 1], part[:, 2], part[:, 3] = name, window["name"], others, scores
                    found.append(part)
        return pd.DataFrame(np.concatenate(found), columns=names)

    schema = ", ".join(f"{name} bigint" for name in names)
    found = left.groupBy("a", "v").cogroup(right.groupBy("a", "v")).applyInPandas(run, schema)
    first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    ident: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The hardest rows of other labels for every anchor and each of its best matches of its own label.

    Scores are integer inner products with the anchor, each component taken as
    floor(256 * x); equal scores go by id. An anchor's positives are the first
    ``positives`` other rows of its label. The negatives of each are the first ``negatives``
    rows of other labels that score within ``window``, in percent of the positive's score: rows that
    score higher are likely to be positives without the label. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL id or label, or an unusable vector, take no part. Ids must be unique.
    Shorter vectors count as ending in zeros. The result is exact: the codebooks decide
    only the order in which vectors are looked at.
    """
    usable = vectors.filter(is_usable(F.col(vector)) & F.col(ident).isNotNull() & F.col(label).isNotNull())
    usable = usable.select(
        F.col(ident).cast("long").alias("id"), F.col(label).cast("long").alias("label"), quantised(F.col(vector)).alias("vector"), is_anchor.alias("asked")
    )
    rows, asked, width = usable.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector"))).first()
    blocks = max(-(-asked // ANCHOR_BLOCK), 1), max(-(-rows // VECTOR_BLOCK), 1)
    sample = usable.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    books = fit_codebooks(padded(sample, width or 1)) if rows else []

    anywhere = F.array(F.struct(F.lit(0).alias("name"), F.lit(NOTHING).alias("least"), F.lit(-NOTHING - 1).alias("most")))
    anchors = usable.filter("asked").select("id", "label", "vector")
    matches = pin(search(anchors.withColumn("windows", anywhere), usable, books, width, True, positives, blocks))
    low, high = (F.col("score") * percent for percent in window)
    limits = F.struct(F.col("other").alias("name"), F.ceil(low / 100).alias("least"), F.floor(high / 100).alias("most"))
    windows = matches.groupBy("anchor").agg(F.collect_list(limits).alias("windows"))
    again = anchors.join(windows, F.col("id") == F.col("anchor")).select("id", "label", "vector", "windows")
    found = search(again, usable, books, width, False, negatives, blocks)
    scores = matches.select("anchor", F.col("other").alias("window"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("window").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
