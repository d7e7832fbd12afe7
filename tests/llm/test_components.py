"""Links within buckets, also of members that the least one of their bucket doesn't resemble."""

from pyspark.sql import functions as F

from waymark.llm import components


def test_members_out_of_reach_of_the_least_one_are_joined(spark):
    # Members are alike if their ids are less than 40 apart, so the least one reaches only a third.
    members = spark.range(120).union(spark.range(500, 2500, 500)).select(F.lit(1).cast("long").alias("bucket"), "id")
    links = components.link_buckets(members, lambda pairs: pairs.filter("b - a < 40"))
    groups = components.connected_components(links)
    assert [(r.component, r["count"]) for r in groups.groupBy("component").count().collect()] == [(0, 120)]


def test_a_single_link_far_from_the_least_member_is_found(spark):
    members = spark.range(60).select(F.lit(1).cast("long").alias("bucket"), "id")
    links = components.link_buckets(members, lambda pairs: pairs.filter("a = 41 and b = 57"))
    assert [(r.a, r.b) for r in links.distinct().collect()] == [(41, 57)]


def test_members_that_cannot_be_alike_are_never_paired(spark):
    members = spark.range(40).selectExpr("1L as bucket", "id", "cast(id % 4 * 100 as int) as length")
    seen = []

    def confirm(pairs):
        seen.extend((r.a % 4, r.b % 4) for r in pairs.collect())
        return pairs

    links = components.link_buckets(members, confirm, close=("length", lambda a, b: F.abs(a - b) <= 10))
    groups = components.connected_components(links)
    assert seen and all(a == b for a, b in seen)
    assert sorted((r.component, r["count"]) for r in groups.groupBy("component").count().collect()) == [(i, 10) for i in range(4)]


def test_members_with_different_sketches_are_never_paired(spark):
    members = spark.range(40).selectExpr("1L as bucket", "id")
    sketches = spark.range(40).selectExpr("id", "id % 4 as sketch"), F.col("sketch_a") == F.col("sketch_b")
    seen = []

    def confirm(pairs):
        seen.extend((r.a % 4, r.b % 4) for r in pairs.collect())
        return pairs

    groups = components.connected_components(components.link_buckets(members, confirm, sketches=sketches))
    assert seen and all(a == b for a, b in seen)
    assert sorted((r.component, r["count"]) for r in groups.groupBy("component").count().collect()) == [(i, 10) for i in range(4)]
