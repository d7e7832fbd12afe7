"""URL filter: site rules first, then trust and distrust along the links between hosts."""

import string
from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.storage import pin
from waymark.operators.joins import lookup_join


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of ``url``, A-Z lower-cased; empty without ``://`` or for NULL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of ``url`` without query and fragment; empty without ``://`` or for NULL."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``; NULL if none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of linking pages."""
    targets = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), 1))
    linked = pages.select(url_host(F.col("url")).alias("source"), F.explode(targets).alias("target"))
    linked = linked.select("source", F.lower("target").alias("target"))
    linked = linked.filter((F.col("source") != "") & (F.col("source") != F.col("target")))
    return linked.groupBy("source", "target").agg(F.count("*").alias("pages"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust along ``links`` and of distrust against them.

    ``seeds`` has ``host``, ``kind`` (``trust`` or ``distrust``) and ``seed``, its share of all
    seeds of that kind. Each round a host passes on its score by the number of linking
    pages and gets its seed share anew. Returns ``host``, ``kind`` and ``score``.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "pages")
    ways = ways.union(links.select(F.lit("distrust"), F.col("target"), F.col("source"), F.col("pages")))
    out = ways.groupBy("kind", "host").agg(F.sum("pages").alias("all_pages"))
    ways = pin(ways.join(out, ["kind", "host"]).withColumn("part", F.col("pages") / F.col("all_pages")))
    score = seeds.select("host", "kind", F.col("seed").alias("score"))
    if ways.isEmpty():
        return score
    restart = seeds.select("host", "kind", (F.col("seed") * (1 - damping)).alias("score"))
    for turn in range(1, rounds + 1):
        moved = score.join(ways, ["kind", "host"]).select(
            F.col("to").alias("host"), "kind", (F.col("score") * F.col("part") * damping).alias("score")
        )
        score = moved.union(restart).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if turn % 4 == 0:
            score = pin(score)
    return score


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every page by its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. The longest fitting rule
    decides. Where none fits, the host does: it is blocked if more distrust than trust
    reaches it. A host with most of its pages blocked by rules is a seed of distrust,
    one with most of them allowed a seed of trust. Hosts that no seed reaches, and
    URLs without a host, are allowed.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("_match.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = judged.filter(F.col("host") != "").groupBy("host").agg(share("allow").alias("ok"), share("block").alias("bad"))
    kind = F.when(F.col("ok") > 0.5, "trust").when(F.col("bad") > 0.5, "distrust")
    seeds = pin(hosts.select("host", kind.alias("kind")).filter(F.col("kind").isNotNull()))
    number = seeds.groupBy("kind").agg(F.count("*").alias("number"))
    seeds = seeds.join(number, "kind").select("host", "kind", (1 / F.col("number")).alias("seed"))
    score = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    scores = propagate(host_links(pages), seeds).groupBy(F.col("host").alias("_host"))
    blocked = scores.agg(score("trust").alias("trust"), score("distrust").alias("distrust"))
    blocked = blocked.filter(F.col("distrust") > F.col("trust"))
    found = F.when(F.col("_host").isNotNull(), "block").otherwise("allow")
    return lookup_join(judged, blocked, ["host"], ["_host"]).select(
        "page_id", "host", "path", F.col("_match.rule").alias("rule"), F.coalesce("_match.verdict", found).alias("verdict")
    )
