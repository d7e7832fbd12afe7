"""Mixing sources to target weights by exact word budgets."""

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.running import running_total
from waymark.llm.storage import pin, store
from waymark.llm.text import WORD, first_words, word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source (``_none``, ``_source``, ``source_size``). Sources
    in code-point order, NULL last, take ``weights`` in turn and share ``share`` times
    all words by them. No target exceeds ``max_epochs`` times its source; the excess
    goes to the others by weight. Once the sources are ordered by limit over weight,
    those up to some point stand at their limit and one rate serves all others.
    """
    turn = F.row_number().over(Window.orderBy("_none", "_source")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, turn % len(weights))).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_epochs))
    )
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "_none", "_source")
    before = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rated = weighed.withColumn("rate", (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / rest)
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate"))
    rate = F.min(fits).over(everything)["rate"]
    return rated.withColumn("target", F.least("limit", F.coalesce(rate * F.col("weight"), F.col("limit")))).select(
        "_none", "_source", "source_size", "target"
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    key: str = "doc_id",
    size: Column = None,
    seed: int = 0,
) -> DataFrame:
    """Say how much of every document goes into the mix.

    Returns ``document`` (the whole row as a struct), ``size``, ``source_size``,
    ``target``, ``taken``, and its two parts ``epochs`` and ``cut``. ``size`` is the
    number of words unless another expression is given.

    Documents get hash-random keys and stand in key order within their source. A
    source repeats as a whole while its target allows; the rest is taken from the
    front of that order up to the exact word, so the document at the end gives only
    its first ``cut`` words. ``taken`` counts a document's words with repeats. The same
    rows give the same mix each time. Documents without text have size 0 and give
    nothing; rows without a source are a source of their own.
    """
    sized = docs.select(
        F.struct("*").alias("document"),
        (word_count(F.col("text")) if size is None else size).alias("size"),
        F.col("source").isNull().alias("_none"),
        F.coalesce("source", F.lit("")).alias("_source"),
        F.xxhash64(F.col(key), F.lit(seed)).alias("_order"),
        F.col(key).alias("_tie"),
    )
    totals = sized.groupBy("_none", "_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs)
    group = ["_none", "_source"]
    ties = [F.col("_tie"), F.col("size")]
    placed = running_total(sized, group, F.col("_order"), ties, F.col("size"), "_at", about=targets)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.floor(F.col("target") - F.col("epochs") * F.col("source_size")) - F.col("_at")
    return (
        placed.withColumn("epochs", epochs)
        .withColumn("cut", F.greatest(F.lit(0), F.least("size", left)))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("cut"))
        .select("document", "size", "source_size", "target", "taken", "epochs", "cut")
    )


def mix_documents(docs: DataFrame, key: str = "doc_id", size: Column = None, seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: a row for every time that a document is taken.

    Columns are those of ``docs``. The document at the end of a source's budget keeps
    only the words that the budget still covers, and ``n_chars``, if there, fits them.

    The mix is planned without texts. Where a source's budget ends is one place in the
    order of its documents, so each document's share follows from its own place, and
    texts stay where they are.
    """
    words = word_count(F.col("text")) if size is None else size
    sizes = pin(docs.select(F.col(key).alias("_key"), "source", words.alias("_words")))
    planned = plan_mix(sizes, key="_key", size=F.col("_words"), seed=seed, **options)
    # The hash that documents are ordered by, so that signed numbers compare as unsigned ones do.
    place = lambda c: F.xxhash64(c, F.lit(seed)).bitwiseXOR(F.lit(-(1 << 63)))
    source = F.col("document.source").alias("_source")
    shares = planned.groupBy(source, place(F.col("document._key")).alias("_end"))
    shares = shares.agg(F.max("epochs").alias("_epochs"), F.sum("size").alias("_size"), F.sum("cut").alias("_left"))
    end = F.min(F.when(F.col("_left") < F.col("_size"), F.struct("_end", "_left"))).alias("_last")
    # Stored, so that Spark knows how few rows these are before it moves a text.
    ends = store(shares.groupBy("_source").agg(F.max("_epochs").cast("int").alias("_epochs"), end))

    placed = docs.withColumn("_place", place(F.col(key))).join(ends, F.col("source").eqNullSafe(F.col("_source")))
    at_end = F.coalesce(F.col("_place") == F.col("_last._end"), F.lit(False))
    again = F.coalesce(F.col("_place") < F.col("_last._end"), F.lit(True)).cast("int")
    filled = F.col("text").rlike(WORD) if size is None else size > 0
    whole = placed.filter(~at_end & filled).withColumn("_copy", F.explode(F.array_repeat(F.col("text"), F.col("_epochs") + again)))
    # Hardly ever more than one document of a source, unless keys repeat.
    last = placed.filter(at_end).withColumn("_size", words)
    before = Window.partitionBy("_source").orderBy(key, "_size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_last._left") - F.coalesce(F.sum("_size").over(before), F.lit(0))
    last = last.withColumn("_cut", F.greatest(F.lit(0), F.least("_size", left)))
    part = F.when(F.col("_cut") == F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), F.col("_cut")))
    copies = F.concat(F.array_repeat("text", F.col("_epochs")), F.when(F.col("_cut") > 0, F.array(part)).otherwise(F.array()))
    last = last.filter("_size > 0").withColumn("_copy", F.explode(copies))

    fitted = {"text": F.col("_copy"), "n_chars": F.length("_copy").cast("long")}
    columns = [fitted[c].alias(c) if c in fitted else F.col(f"`{c}`") for c in docs.columns]
    return whole.select(*columns).union(last.select(*columns))
