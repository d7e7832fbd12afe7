"""Streaming jobs: late and twice-delivered input, restarts, and the final result."""

import datetime as dt
import glob
import json
import os

from waymark.operators import details as D
from waymark.operators import geocode as G
from waymark.operators import harvest as H
from waymark.operators import pages as P
from waymark.plans.queries import DETAILS_KEY
from waymark.streaming import jobs as ST

LINE_SCHEMA = "source string, region string, line_no int, line string, ingested_at timestamp"
PAGE_SCHEMA = "capture_id long, crawl_id long, url string, fetched_at timestamp, http_status int, html string"
T0 = dt.datetime(2026, 4, 1, 8)


def hours(h):
    return T0 + dt.timedelta(hours=h)


def drop_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def as_set(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


# Invented details lines: a rerun-appended copy, a twice-delivered row and a late row.
ARRIVALS = [
    [
        ("/d/r1/AL_details.txt", "AL", 1, '"u1"|"One"|"1 A St"', hours(0)),
        ("/d/r1/AL_details.txt", "AL", 2, '"u2" :: "<a href="/t">T</a>: Two" :: " 2  B St "', hours(0)),
        ("/d/r1/AL_details.txt", "AL", 2, '"u2" :: "<a href="/t">T</a>: Two" :: " 2  B St "', hours(0)),
        ("/d/r1/AK_details.txt", "AK", 1, "", hours(1)),
    ],
    [
        ("/d/r1/AK_details.txt", "AK", 2, '"u3"|"Three"|"3 C St"\r', hours(2)),
        ("/d/r1/AL_details.txt", "AL", 3, '"u1"|"One"|"1 A St"', hours(2)),
    ],
    [
        ("/d/r1/AL_details.txt", "AL", 4, '"u4"|"Four"|"9 Z St"', hours(80)),
        ("/d/r1/AK_details.txt", "AK", 2, '"u3"|"Three"|"3 C St"\r', hours(2)),
    ],
]


def test_clean_stream_emits_each_line_once_across_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    drop_file(spark, src, "0", ARRIVALS[0], LINE_SCHEMA)
    drop_file(spark, src, "1", ARRIVALS[1], LINE_SCHEMA)
    ST.start_clean(stream_of(spark, src, LINE_SCHEMA), out, ckpt)
    assert spark.read.parquet(out).count() == 5
    drop_file(spark, src, "2", ARRIVALS[2], LINE_SCHEMA)
    ST.start_clean(stream_of(spark, src, LINE_SCHEMA), out, ckpt)
    ST.start_clean(stream_of(spark, src, LINE_SCHEMA), out, ckpt)
    all_rows = spark.createDataFrame([r for batch in ARRIVALS for r in batch], LINE_SCHEMA)
    want = as_set(D.clean_details(D.distinct_lines(all_rows)))
    got = as_set(spark.read.parquet(out), ["source", "region", "line_no", "url", "name", "address"])
    assert got == want and len(got) == 6


def test_geocode_stream_writes_places_and_rejects(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    ok = json.dumps([{"formatted_address": "F", "types": ["t"], "geometry": {"location": {"lat": 1.5, "lng": 2.5}},
                      "address_components": [{"long_name": "C", "types": ["administrative_area_level_2"]}]}])
    replies = spark.createDataFrame(
        [(1, "1 A St", T0, ok), (2, "3 C St", T0, "[]")],
        "response_id long, address string, fetched_at timestamp, response string",
    )
    resolved = G.resolve_replies(replies)
    for i, batch in enumerate(ARRIVALS[:2]):
        drop_file(spark, src, str(i), batch, LINE_SCHEMA)
    ST.start_geocode(stream_of(spark, src, LINE_SCHEMA), resolved, out, ckpt)
    drop_file(spark, src, "2", ARRIVALS[2], LINE_SCHEMA)
    ST.start_geocode(stream_of(spark, src, LINE_SCHEMA), resolved, out, ckpt)
    all_rows = spark.createDataFrame([r for batch in ARRIVALS for r in batch], LINE_SCHEMA)
    rows = G.resolve_rows(D.parse_details(D.distinct_lines(all_rows)), resolved)
    places = spark.read.parquet(os.path.join(out, "places")).drop("batch")
    rejects = spark.read.parquet(os.path.join(out, "rejects")).drop("batch")
    assert as_set(places) == as_set(G.places(rows, DETAILS_KEY))
    assert as_set(rejects) == as_set(G.rejects(rows, DETAILS_KEY))
    assert places.count() + rejects.count() == 6


BASE = "https://s.example/"
LISTING = BASE + "/location/al/all"


def listing(*stories):
    lines = [f'<li><span> <a href="/map/{s}">map</a></span> <strong>Town:</strong> <a href="/story/{s}">S{s}</a></li>' for s in stories]
    return "<ul>\n" + "\n".join(lines) + "\n</ul>"


def detail(name, addr):
    return f"<h1>{name}</h1>\n<dl><dt>Address:</dt><dd><a href=\"/m\">{addr}</a></dd><dt>Hours</dt></dl>"


# Invented captures of one crawl, arriving out of fetched_at order.
CAPTURES = [
    [
        (1, 7, LISTING, hours(1), 200, listing(1, 2)),
        (2, 7, BASE + "/story/1", hours(2), 200, detail("Old One", "1 A St")),
    ],
    [
        (3, 7, BASE + "/story/2", hours(3), 200, detail("Two", "2 B St")),
        (4, 7, LISTING, hours(5), 200, listing(1, 2, 3)),
        (5, 7, BASE + "/story/3", hours(6), 503, None),
    ],
    [
        (6, 7, BASE + "/story/1", hours(7), 200, detail("New One", "1 A St")),
        (7, 7, BASE + "/story/1", hours(4), 200, detail("Stale One", "x")),
        (8, 7, LISTING, hours(0), 200, listing(9)),
    ],
]


def test_harvest_stream_updates_rows_as_captures_arrive(spark, scratch):
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    regions = spark.createDataFrame([("AL", 1)], "region string, region_no int")
    drop_file(spark, src, "0", CAPTURES[0], PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)
    first = {r.line_no: (r.name, r.address) for r in ST.current_harvest(spark, root, BASE).collect()}
    assert first == {1: ("Old One", "1 A St"), 2: ("", "")}
    for i in (1, 2):
        drop_file(spark, src, str(i), CAPTURES[i], PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)
    every = spark.createDataFrame([c for batch in CAPTURES for c in batch], PAGE_SCHEMA)
    got = as_set(ST.current_harvest(spark, root, BASE))
    assert got == as_set(H.harvest(every, regions, BASE))
    names = {r[2]: r[4] for r in got}
    assert names == {1: "New One", 2: "Two", 3: ""}


def test_detail_capture_stream_appends_each_capture_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    drop_file(spark, src, "0", CAPTURES[0] + CAPTURES[1], PAGE_SCHEMA)
    ST.start_detail_captures(stream_of(spark, src, PAGE_SCHEMA), out, ckpt)
    drop_file(spark, src, "1", CAPTURES[2], PAGE_SCHEMA)
    ST.start_detail_captures(stream_of(spark, src, PAGE_SCHEMA), out, ckpt)
    every = spark.createDataFrame([c for batch in CAPTURES for c in batch], PAGE_SCHEMA)
    assert as_set(spark.read.parquet(out)) == as_set(P.detail_page_fields(every))


def test_harvest_stream_rewrites_only_touched_crawls(spark, scratch):
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    regions = spark.createDataFrame([("AL", 1)], "region string, region_no int")
    other = [(100 + c[0], 8, c[2], c[3], c[4], c[5]) for c in CAPTURES[0]]
    drop_file(spark, src, "0", CAPTURES[0] + other, PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)
    crawl8 = os.path.join(root, "harvest", "crawl_id=8")
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(crawl8, "*", "*.parquet"))}
    drop_file(spark, src, "1", CAPTURES[1], PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)
    after = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(crawl8, "*", "*.parquet"))}
    assert before and before == after
    every = spark.createDataFrame(CAPTURES[0] + other + CAPTURES[1], PAGE_SCHEMA)
    assert as_set(ST.current_harvest(spark, root, BASE)) == as_set(H.harvest(every, regions, BASE))


def test_a_detail_capture_rewrites_only_the_part_of_its_url(spark, scratch):
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    regions = spark.createDataFrame([("AL", 1)], "region string, region_no int")
    links = "\n".join(f'<li><span> <a href="/map/{i}">map</a></span> <strong>Town:</strong> <a href="/story/{i}">S{i}</a></li>' for i in range(40))
    pages = [(i, 7, f"{BASE}/story/{i}", hours(1), 200, f"<h1>Stop {i}</h1>") for i in range(40)]
    pages.append((90, 7, f"{BASE}/location/al/all", hours(1), 200, links))
    drop_file(spark, src, "0", pages, PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)

    def files(table):
        return set(glob.glob(os.path.join(root, table, "crawl_id=7", "*", "*.parquet")))

    before = {table: files(table) for table in ("digest", "harvest")}
    newer = [(91, 7, f"{BASE}/story/3", hours(2), 200, "<h1>Renamed</h1>")]
    drop_file(spark, src, "1", newer, PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, root, BASE)
    for table, old in before.items():
        assert len(old) > 5 and len({os.path.dirname(f) for f in old ^ files(table)}) == 1
    got = as_set(ST.current_harvest(spark, root, BASE))
    assert got == as_set(H.harvest(spark.createDataFrame(pages + newer, PAGE_SCHEMA), regions, BASE))
    assert "Renamed" in {row[4] for row in got} and len(got) == 40


def test_reply_cache_follows_a_stream_of_replies(spark, scratch):
    from waymark.plans.stateful import current_snapshot, upsert_replies

    schema = "response_id long, address string, fetched_at timestamp, response string"
    ok = json.dumps([{"formatted_address": "F", "types": [], "geometry": {"location": {"lat": 1, "lng": 2}},
                      "address_components": []}])
    batches = [
        [(1, "a", hours(1), ok), (2, "b", hours(1), None)],
        [(3, "a", hours(2), None), (4, "b", hours(3), "[]")],
        [(5, "c", hours(4), "{}"), (6, "a", hours(5), "[]")],
    ]
    src, root, ckpt = (os.path.join(scratch, p) for p in ("in", "cache", "ckpt"))
    for i, b in enumerate(batches[:2]):
        drop_file(spark, src, str(i), b, schema)
    ST.start_table_merge(stream_of(spark, src, schema), root, ckpt, upsert_replies)
    drop_file(spark, src, "2", batches[2], schema)
    ST.start_table_merge(stream_of(spark, src, schema), root, ckpt, upsert_replies)
    got = current_snapshot(spark, root).select(*G.RESOLVED_COLUMNS)
    want = G.resolved_addresses(spark.createDataFrame([r for b in batches for r in b], schema))
    assert as_set(got) == as_set(want)


def test_page_lookup_follows_a_stream_of_captures(spark, scratch):
    from waymark.plans.stateful import current_snapshot, page_lookup_table, upsert_captures

    src, root, ckpt = (os.path.join(scratch, p) for p in ("in", "lookup", "ckpt"))
    for i, batch in enumerate(CAPTURES[:2]):
        drop_file(spark, src, str(i), batch, PAGE_SCHEMA)
    ST.start_table_merge(stream_of(spark, src, PAGE_SCHEMA), root, ckpt, upsert_captures)
    drop_file(spark, src, "2", CAPTURES[2], PAGE_SCHEMA)
    ST.start_table_merge(stream_of(spark, src, PAGE_SCHEMA), root, ckpt, upsert_captures)
    got = page_lookup_table(current_snapshot(spark, root))
    every = spark.createDataFrame([c for batch in CAPTURES for c in batch], PAGE_SCHEMA)
    assert as_set(got) == as_set(P.page_lookup(every))


def test_a_line_is_kept_however_late_its_file_comes(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    rows = [("/d/r1/AL_details.txt", "AL", n, f'"u{n}"|"N"|"{n} A St"', hours(100 * (5 - n))) for n in range(5)]
    for n, row in enumerate(rows):
        drop_file(spark, src, str(n), [row], LINE_SCHEMA)
    ST.start_clean(stream_of(spark, src, LINE_SCHEMA), out, ckpt)
    assert [r.line_no for r in spark.read.parquet(out).orderBy("line_no").collect()] == [0, 1, 2, 3, 4]


def test_a_listing_recaptured_without_entries_leaves_no_rows(spark, scratch):
    base = "https://site.example/"
    regions = spark.createDataFrame([("AL", 1)], "region string, region_no int")
    url = P.listing_requests(regions, base).first().url
    # Invented listing pages: one with an entry, then one without.
    full = '<li><span> <a href="/story/1">One</a></span></li>'
    src = os.path.join(scratch, "in")
    drop_file(spark, src, "0", [(1, 7, url, hours(0), 200, full)], PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, scratch, base)
    before = ST.current_harvest(spark, scratch, base)
    assert before.count() == 1 and before.schema["crawl_id"].dataType.simpleString() == "bigint"
    drop_file(spark, src, "1", [(2, 7, url, hours(1), 200, "<p>nothing here</p>")], PAGE_SCHEMA)
    ST.start_harvest(spark, stream_of(spark, src, PAGE_SCHEMA), regions, scratch, base)
    assert ST.current_harvest(spark, scratch, base).count() == 0
