"""Connected components of a graph given as a table of links."""

from typing import Callable, Iterator, Optional

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.storage import pin, store
from waymark.operators.joins import lookup_join


def local_forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of each batch: every vertex is linked to the least of its tree."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(root(x), x) for x in parent]
        yield pd.DataFrame([link for link in links if link[0] != link[1]], columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, for every vertex of the links ``a``, ``b``.

    Each task first joins its own links by union-find. Then vertices take the least
    label among their neighbours and jump to that label's own label, until none
    changes. Labels are combined before they are shuffled, so a vertex with very many
    links costs one row a task. Vertices without links to others don't appear.
    """
    links = pin(links.select("a", "b").filter("a <> b").mapInPandas(local_forests, "a bigint, b bigint").distinct())
    both = links.union(links.select("b", "a")).toDF("id", "other")
    labels = pin(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").select("id", "component")
        least = near.union(labels).groupBy("id").agg(F.min("component").alias("mid"))
        ends = labels.select(F.col("id").alias("mid"), F.col("component").alias("end"))
        jumped = least.join(ends, "mid").select("id", F.least("mid", "end").alias("component"))
        jumped = pin(jumped.join(labels.withColumnRenamed("component", "old"), "id"))
        labels = jumped.select("id", "component")
        if jumped.filter("component <> old").isEmpty():
            return labels


def link_buckets(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    shared: int = 1,
    close: Optional[tuple[str, Callable[[Column, Column], Column]]] = None,
    sketches: Optional[tuple[DataFrame, Column]] = None,
) -> DataFrame:
    """Links ``a``, ``b`` that join everything alike among the candidates in common buckets.

    ``members`` has ``bucket`` and ``id``; ``confirm`` keeps the true links of a table of pairs.
    Each member is first compared with the least one of its bucket only. Pairs that
    this leaves in different components, and that share at least ``shared`` buckets,
    are then compared one by one. So a large group of copies doesn't meet in all
    pairs, and no link between two components is missed.

    ``close`` names a further column of ``members`` and a condition on two of its values
    that holds for everything alike. Other pairs are never formed.

    ``sketches`` is a table with ``id`` and further columns, and a condition on these that holds
    for nearly everything alike. Their names end in ``_a`` and ``_b`` there. It is checked while
    members of a bucket meet, so pairs that fail it are neither kept nor moved. Joins with the
    table name their method, since Spark would gather a side that looks small in its packed files.
    """
    trait, fits = close or (None, None)
    traits = [trait] if close else []
    least = members.groupBy("bucket").agg(F.min("id").alias("a"), *[F.min_by(t, "id").alias("_trait") for t in traits])
    first = lookup_join(members, least.withColumnRenamed("bucket", "_bucket"), ["bucket"], ["_bucket"], "inner").filter("a <> id")
    if close:
        first = first.filter(fits(F.col("_trait"), F.col(trait)))
    first = first.select("a", F.col("id").alias("b")).distinct()
    known, near = sketches or (None, F.lit(True))
    names = [c for c in known.columns if c != "id"] if sketches else []
    if sketches:
        for n in "ab":
            first = first.join(known.select(F.col("id").alias(n), *[F.col(c).alias(f"{c}_{n}") for c in names]).hint("merge"), n)
        first = first.filter(near).select("a", "b")
    first = store(first)
    links = pin(confirm(first))
    groups = connected_components(links).toDF("_id", "component")
    placed = members.join(groups, F.col("id") == F.col("_id"), "left")
    placed = placed.select("bucket", "id", F.coalesce("component", "id").alias("component"), *traits)
    split = placed.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("open")).filter("open")
    if sketches:
        placed = placed.join(known.hint("merge"), "id")
    placed = store(placed.join(split, "bucket").select("bucket", "id", "component", *traits, *names))
    left, right = (
        placed.toDF("bucket", n, f"group_{n}", *[f"trait_{n}" for _ in traits], *[f"{c}_{n}" for c in names]) for n in "ab"
    )
    apart = (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & near
    if close:
        apart &= fits(F.col("trait_a"), F.col("trait_b"))
    apart = left.join(right.hint("merge"), "bucket").filter(apart).groupBy("a", "b").count()
    rest = store(apart.filter(F.col("count") >= shared).select("a", "b").join(first.hint("merge"), ["a", "b"], "left_anti"))
    # Stored, so that no task needs one Python worker to confirm links and another to follow them.
    return links.union(pin(confirm(rest)))
