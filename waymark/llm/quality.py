"""Quality classifier: perplexity under an n-gram model of trusted text."""

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.storage import pin
from waymark.llm.text import slices
from waymark.operators.joins import rows_among

# The model reads bytes, so one table serves every language and a gram fits a number.
ORDER = 5
QUANTILE = 0.99
# Few trusted documents may stand for a language, so its limit gets some room.
MARGIN = 1.08
# Short texts are judged as if so many bytes of typical trusted text came with them.
PRIOR_BYTES = 100
# Texts are handled in slices of about so many characters.
SLICE_CHARS = 1_000_000


class Model(NamedTuple):
    """Per order: known grams with their log probability, and contexts with their log weight of the order below."""

    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each byte of each text, and where each text's grams start.

    Line feeds stand for what comes before a text.
    """
    lead = b"\n" * (ORDER - 1)
    raw = np.frombuffer(b"".join(lead + t for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.zeros(max(len(raw) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        codes = (codes << 8) | raw[k : k + len(codes)]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    inside = np.arange(starts[-1]) + np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes)
    return codes[inside], starts


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text", SLICE_CHARS)):
        codes, _ = grams_of([(t or "").encode() for t in part["text"].to_pylist()])
        found, counts = np.unique(codes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["gram", "n"])


def estimate(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney estimates from the counts of the longest grams.

    Lower orders count the different bytes seen before a gram. Every order has three
    discounts, for grams counted once, twice and more often; what they free in a
    context weighs the estimate of the order below. Counts are joined with the
    totals of their context and with the shorter gram's estimate, so they are spread
    by gram. Returns ``size``, ``gram``, ``p``, and ``weight``, that of the gram's context.
    """
    orders = {ORDER: pin(counts)}
    for size in range(ORDER - 1, 0, -1):
        shorter = (F.col("gram") % F.lit(1 << 8 * size)).alias("gram")
        orders[size] = pin(orders[size + 1].select(shorter).groupBy("gram").agg(F.count("*").alias("n")))
    below, found = None, None
    for size in range(1, ORDER + 1):
        often = dict(orders[size].filter("n <= 4").groupBy("n").count().collect())
        n1, n2, n3, n4 = (often.get(n, 0) + 1 for n in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = [max(0.1, min(k, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        cut = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        rows = orders[size].withColumn("context", F.shiftright("gram", 8)).withColumn("cut", F.least(cut, F.col("n") * 0.9))
        totals = rows.groupBy("context").agg(F.sum("n").alias("all"), F.sum("cut").alias("free"))
        rows = rows.join(totals, "context").withColumn("weight", F.col("free") / F.col("all"))
        if below is None:
            lower = F.lit(1 / 256)
        else:
            rows = rows.withColumn("suffix", F.col("gram") % F.lit(1 << 8 * (size - 1))).join(below, "suffix")
            lower = F.col("lower")
        p = (F.col("n") - F.col("cut")) / F.col("all") + F.col("weight") * lower
        rows = pin(rows.select(F.lit(size).alias("size"), "gram", p.alias("p"), "weight"))
        below = rows.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
        found = rows if found is None else found.union(rows)
    return found


def as_model(estimates: pd.DataFrame) -> Model:
    model = Model([], [], [], [])
    for size in range(1, ORDER + 1):
        rows = estimates[estimates["size"] == size].sort_values("gram")
        contexts, first = np.unique(rows["gram"].to_numpy() >> 8, return_index=True)
        model.grams.append(rows["gram"].to_numpy())
        model.scores.append(np.log(rows["p"].to_numpy()))
        model.contexts.append(contexts)
        model.weights.append(np.log(rows["weight"].to_numpy()[first]))
    return model


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return at, (known[at] == keys if len(known) else np.zeros(len(keys), bool))


def log_probabilities(codes: np.ndarray, model: Model) -> np.ndarray:
    """Natural log probability of the last byte of each gram."""
    out = np.zeros(len(codes))
    open_rows = np.arange(len(codes))
    for size in range(ORDER, 0, -1):
        grams = codes[open_rows] & ((1 << 8 * size) - 1)
        at, known = look_up(grams, model.grams[size - 1])
        out[open_rows[known]] += model.scores[size - 1][at[known]]
        open_rows, grams = open_rows[~known], grams[~known]
        at, known = look_up(grams >> 8, model.contexts[size - 1])
        out[open_rows[known]] += model.weights[size - 1][at[known]]
    out[open_rows] -= np.log(256)
    return out


def fit(docs: DataFrame, trusted_ids: DataFrame) -> Model:
    """Fit the model to all texts of the documents ``trusted_ids``."""
    trusted = rows_among(docs.select("_id", "text"), "_id", trusted_ids).select("text")
    counts = trusted.mapInArrow(count_grams, "gram bigint, n bigint")
    return as_model(estimate(counts.groupBy("gram").agg(F.sum("n").alias("n"))).toArrow().to_pandas())


def add_surprise(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``_bytes`` and ``_surprise``, the negative log probability of the whole text."""
    schema = docs.select("*", F.lit(0).cast("long").alias("_bytes"), F.lit(0.0).alias("_surprise")).schema
    known = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*known.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_CHARS):
                codes, starts = grams_of([(t or "").encode() for t in part["text"].to_pylist()])
                total = np.concatenate(([0.0], np.cumsum(log_probabilities(codes, fitted))))
                columns = [*part.columns, pa.array(np.diff(starts)), pa.array(-np.diff(total[starts]))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(score, schema)


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Judge every document by how well a model of trusted text predicts it.

    Trusted are the documents that ``labels`` marks with quality 1 and not as toxic.
    Returns ``key``, ``perplexity`` per byte, the ``threshold`` of the document's language
    and ``keep``. All texts are halved by their hash, and each half is judged by a model of
    the other half's trusted documents, so no text is judged by a model that has read it.
    The threshold is 8 % above the perplexity that 99 % of all trusted documents stay below
    in that language; languages without any use that of all. Without trusted
    documents everything is kept. NULL and empty texts count as typical.
    """
    trusted_ids = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.select(F.col(key).alias("_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    odd = F.xxhash64("text") % 2 != 0
    halves = [rows.filter(~odd), rows.filter(odd)]
    models = [fit(half, trusted_ids) for half in halves]
    scored = pin(add_surprise(halves[0], models[1]).union(add_surprise(halves[1], models[0])).drop("text"))
    trusted = scored.join(trusted_ids, "_id", "left_semi")
    typical = trusted.agg(F.sum("_surprise") / F.sum("_bytes")).first()[0] or 0.0
    rate = (F.col("_surprise") + PRIOR_BYTES * typical) / (F.col("_bytes") + PRIOR_BYTES)
    limit = F.percentile_approx(F.exp(rate), F.lit(QUANTILE), F.lit(10000)) * MARGIN
    overall = trusted.agg(limit).first()[0]
    limits = trusted.groupBy("lang").agg(limit.alias("threshold"))
    judged = scored.join(limits, "lang", "left").withColumn("perplexity", F.exp(rate))
    judged = judged.withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select(F.col("_id").alias(key), "perplexity", "threshold", keep.alias("keep"))
