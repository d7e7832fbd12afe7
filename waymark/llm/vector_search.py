"""Exact top-k search by inner product, longest vectors first."""

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
VECTOR_BLOCK = 16384
STEP = 1024


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_usable(vector: Column) -> Column:
    """False for NULL vectors and for those that hold NULL, NaN or infinite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def second_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum of the outer products of all vectors, added up in Spark; ``width`` squared numbers in all."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                block = padded(batch["vector"], width).astype(float)
                total += block.T @ block
        yield pd.DataFrame({"place": np.arange(width * width), "value": total.ravel()})

    summed = vectors.select("vector").mapInPandas(partial, "place int, value double").groupBy("place").sum("value")
    out = np.zeros(width * width)
    for place, value in summed.toLocalIterator():
        out[place] = value
    return out.reshape(width, width)


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as integer rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def merge_best(best: tuple, found: tuple, k: int) -> tuple:
    """The ``k`` best of two lists of (query row, score, id), sorted by query, score downwards and id."""
    query, score, ident = (np.concatenate(pair) for pair in zip(best, found))
    order = np.lexsort((ident, -score, query))
    query, score, ident = query[order], score[order], ident[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], ident[keep]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, rotation: np.ndarray, head: int, k: int) -> tuple:
    """Best ``k`` vectors of one block for each query of one block, as (query row, score, id).

    Vectors are taken by descending length. Once the longest one left can't reach a
    query's k-th best score, that query is done. For the others the first ``head``
    rotated components are multiplied out, and the lengths of what remains bound the
    rest (Cauchy-Schwarz). Only vectors that may still get in are scored in full.
    """
    width = len(rotation)
    q, v = padded(queries["vector"], width), padded(vectors["vector"], width)
    q_id, v_id = queries["id"].to_numpy(), vectors["id"].to_numpy()
    length = np.sqrt((v.astype(float) ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    v, v_id, length = v[order], v_id[order], length[order]
    q_turned, v_turned = q @ rotation, v @ rotation
    q_length = np.linalg.norm(q_turned, axis=1)
    q_rest, v_rest = (np.linalg.norm(x[:, head:], axis=1) for x in (q_turned, v_turned))
    limit = np.full(len(q), -np.inf)
    best = (np.empty(0, np.int64),) * 3
    for start in range(0, len(v), STEP):
        slack = 1e-6 * (1 + q_length * length[start])
        open_rows = np.flatnonzero(q_length * length[start] + slack >= limit)
        if not len(open_rows):
            break
        part = slice(start, start + STEP)
        bound = q_turned[open_rows, :head] @ v_turned[part, :head].T
        bound += q_rest[open_rows, None] * v_rest[None, part] + slack[open_rows, None]
        row, column = np.nonzero(bound >= limit[open_rows, None])
        row, column = open_rows[row], column + start
        other = q_id[row] != v_id[column]
        row, column = row[other], column[other]
        for at in range(0, len(row), 1 << 18):
            r, c = row[at : at + (1 << 18)], column[at : at + (1 << 18)]
            best = merge_best(best, (r, (q[r] * v[c]).sum(1), v_id[c]), k)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(q)) == k)
        limit[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, ident: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    Returns ``query_id``, ``rank`` from 1, the found ``ident`` and ``score``; ties go to the
    smaller id. Unusable vectors and rows without id take no part, and vectors of
    different width meet in their common components. Queries and vectors are dealt
    by hash into blocks of bounded size; every pair of blocks is one task's work, and
    only its best ``k`` per query leave it. Rows with a query's own id are not found.
    """
    usable = vectors.filter(is_usable(F.col(vector)) & F.col(ident).isNotNull())
    usable = usable.select(F.col(ident).alias("id"), quantised(F.col(vector)).alias("vector"), is_query.alias("query"))
    schema = f"query_id bigint, {ident} bigint, score bigint"
    rows, asked, width = usable.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector"))).first()
    if not asked or not width:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {ident} bigint, score bigint")
    energy, axes = np.linalg.eigh(second_moments(usable, width))
    rotation = axes[:, ::-1]
    covered = np.cumsum(energy[::-1]) / max(energy.sum(), 1e-9)
    head = int(min(width, np.searchsorted(covered, 0.8) + 1))

    query_blocks, vector_blocks = -(-asked // QUERY_BLOCK), -(-rows // VECTOR_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = usable.filter("query").select("id", "vector", block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    right = usable.select("id", "vector", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query_id": [], ident: [], "score": []}).astype("int64")
        row, score, other = search_block(queries, found, rotation, head, k)
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[row], ident: other, "score": score})

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), ident)
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", ident, "score")
