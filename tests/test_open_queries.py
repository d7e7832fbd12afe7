"""Queries without an exact twin: the call estimate and the spelling-tolerant match."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from waymark.functions.replies import normalised_address
from waymark.operators import details as D
from waymark.operators import geocode as G
from waymark.operators.fuzzy import fuzzy_address_match
from waymark.plans import queries as Q


def test_call_estimate_is_within_tolerance(spark):
    for folder in ("sf0.001", "sf0.01", "odd"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        parsed = Q.details_parse(spark, tables)
        work = Q.geocode_worklist(spark, tables).select("address")
        lookup = parsed.filter(~F.col("malformed") & (F.col("address") != ""))
        exact = {
            r.region: r.n
            for r in lookup.join(work, "address").groupBy("region").agg(F.countDistinct("address").alias("n")).collect()
        }
        est = {r.region: r.calls_estimate for r in Q.geocode_call_estimate(spark, tables).collect()}
        assert set(est) == {r.region for r in parsed.select("region").distinct().collect()}
        for region, e in est.items():
            x = exact.get(region, 0)
            tol = 2 if x < 40 else 0.05 * x
            assert abs(e - x) <= tol, (folder, region, e, x)


def _norm(s):
    import re

    return re.sub(r"[^0-9A-Za-zÀ-ÿ]+", " ", s.upper()).strip()


def test_fuzzy_match_agrees_with_brute_force(spark):
    ts = dt.datetime(2026, 2, 1)
    ok = json.dumps([{"formatted_address": "F", "types": ["t"], "geometry": {"location": {"lat": 1.0, "lng": 2.0}},
                      "address_components": []}])
    # Invented addresses and replies.
    replies = [
        (1, "12 Main St, Town, AL", ts, ok),
        (2, "12 MAIN ST, TOWN, AL,", dt.datetime(2026, 3, 1), ok),
        (3, "7 Elm Rd", ts, "[]"),
        (4, "7 ELM RD", ts, ok),
        (5, "9 Oak Ave", ts, None),
    ]
    lines = [
        '"u1"|"a"|"12 Main St, Town, AL"',
        '"u2"|"b"|"12  main st town al"',
        '"u3"|"c"|"7 Elm Rd"',
        '"u4"|"d"|"9 Oak Ave"',
        '"u5"|"e"|"nowhere"',
        '"u6"|"f"|""',
        '"u7"|"g"',
    ]
    rdf = spark.createDataFrame(replies, "response_id long, address string, fetched_at timestamp, response string")
    ldf = spark.createDataFrame(
        [("s", "AL", i + 1, l) for i, l in enumerate(lines)], "source string, region string, line_no int, line string"
    )
    resolved = G.resolve_replies(rdf)
    got = {r.line_no: (r.matched_address, r.match, r.status) for r in fuzzy_address_match(D.parse_details(ldf), resolved).collect()}

    res = {r.address: r for r in resolved.collect()}
    want = {}
    for i, l in enumerate(lines):
        parts = l.split("|")
        if len(parts) < 3 or parts[2] == '""':
            continue
        addr = parts[2].strip('"')
        if addr in res and res[addr].status == "ok":
            want[i + 1] = (addr, "exact", "ok")
            continue
        same_key = [r for r in res.values() if r.status == "ok" and _norm(r.address) == _norm(addr)]
        if same_key:
            best = max(same_key, key=lambda r: (r.fetched_at, r.response_id))
            want[i + 1] = (best.address, "normalised", "ok")
        else:
            want[i + 1] = (None, None, res[addr].status if addr in res else "no_response")
    assert got == want
    assert got[2] == ("12 MAIN ST, TOWN, AL,", "normalised", "ok")


def test_normalised_key(spark):
    df = spark.createDataFrame([("12  Main St., Town,",), ("ÉCOLE rd",)], "a string")
    got = [r.k for r in df.select(normalised_address(F.col("a")).alias("k")).collect()]
    assert got == ["12 MAIN ST TOWN", "ÉCOLE RD"]


def test_harvest_changes_agree_with_brute_force(spark):
    from waymark.operators.changes import harvest_changes

    # Invented harvest rows over four crawls; AK is not harvested in crawl 3.
    rows = [
        (1, "AL", 1, "a", "A", "1"), (1, "AL", 2, "b", "B", "2"), (1, "AL", 3, "b", "B", "2"),
        (2, "AL", 1, "a", "A2", "1"), (2, "AL", 2, "c", "C", "3"),
        (3, "AL", 1, "a", "A2", "1"), (3, "AL", 2, "b", "B", "2"),
        (4, "AL", 1, "b", "B", "x"),
        (1, "AK", 1, "k", "K", "9"), (2, "AK", 1, "k", "K", "9"), (4, "AK", 1, "m", "M", "8"),
    ]
    df = spark.createDataFrame(rows, "crawl_id long, region string, line_no int, url string, name string, address string")
    got = sorted(map(tuple, harvest_changes(df).collect()), key=repr)

    entries = {}
    for c, r, _, u, n, a in rows:
        entries.setdefault((r, c), {}).setdefault(u, (n, a))
    want = []
    for region in {r for r, _ in entries}:
        runs = sorted(c for r, c in entries if r == region)
        for prev, cur in zip(runs, runs[1:]):
            p, q = entries[(region, prev)], entries[(region, cur)]
            for u in q.keys() - p.keys():
                want.append((cur, prev, region, u, "added", q[u][0], q[u][1], None, None))
            for u in p.keys() - q.keys():
                want.append((cur, prev, region, u, "removed", None, None, p[u][0], p[u][1]))
            for u in p.keys() & q.keys():
                if p[u] != q[u]:
                    want.append((cur, prev, region, u, "changed", q[u][0], q[u][1], p[u][0], p[u][1]))
    assert got == sorted(want, key=repr)


def test_an_empty_listing_removes_all_its_entries(spark):
    from waymark.operators.changes import harvest_changes

    harvest = spark.createDataFrame([(1, "AL", "a", "A", "1"), (3, "AL", "b", "B", "2")], "crawl_id long, region string, url string, name string, address string")
    listed = spark.createDataFrame([(1, "AL"), (2, "AL"), (3, "AL")], "crawl_id long, region string")
    got = sorted((r.crawl_id, r.previous_crawl_id, r.url, r.change) for r in harvest_changes(harvest, listed).collect())
    assert got == [(2, 1, "a", "removed"), (3, 2, "b", "added")]


def test_a_reply_with_a_repeated_key_is_valid(spark):
    reply = '[{"formatted_address": "F", "note": 1, "note": 2, "types": [], "geometry": {"location": {"lat": 1, "lng": 2}}, "address_components": []}]'
    replies = spark.createDataFrame([(1, "x", None, reply)], "response_id long, address string, fetched_at timestamp, response string")
    assert G.resolved_addresses(replies).first().status == "ok"


def test_a_later_crawl_extends_the_stored_history(spark):
    from waymark.operators.history import attraction_history, extend_history

    page = lambda name: f"<h1>{name}</h1>"
    rows = [(n, 1, "http://a/story/1", dt.datetime(2026, 1, n), 200, page(name)) for n, name in enumerate("AABBACCA", 1)]
    rows.append((9, 1, "http://a/story/1", dt.datetime(2026, 1, 9), 500, None))
    pages = spark.createDataFrame(rows, "capture_id long, crawl_id long, url string, fetched_at timestamp, http_status int, html string")
    whole = sorted(map(tuple, attraction_history(pages).collect()))
    assert [(r[2], r[6]) for r in whole] == [("A", 2), ("B", 2), ("A", 1), ("C", 2), ("A", 1)]
    for cut in (3, 5):
        first = attraction_history(pages.filter(f"capture_id <= {cut}"))
        assert sorted(map(tuple, extend_history(first, pages.filter(f"capture_id > {cut}")).collect())) == whole
