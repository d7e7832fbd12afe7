"""File outputs read back, text scans, and tables merged batch by batch.

The records, replies and captures here are made up for the test.
"""

import datetime as dt
import glob
import json
import os

import pytest

from waymark.operators import geocode as G
from waymark.operators import pages as P
from waymark.plans import stateful as S
from waymark.sources import sinks
from waymark.sources.text_files import line_scan


def read_folder(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, "rb") as fh:
            out.append(fh.read())
    return b"".join(out)


def test_line_scan_keeps_blank_and_unterminated_lines(spark, scratch):
    lines = ['"u1"|"A ""q"" b"|"x"', '"u2"|"n"|""', "", '"u4"|"n"', 'crlf\r', '"u6"|"a|b"|" "']
    path = os.path.join(scratch, "AL_details.txt")
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines))
    with open(os.path.join(scratch, "AK_details.txt"), "w", newline="") as f:
        f.write("one\ntwo\n")
    got = {(r.region, r.line_no): r.line for r in line_scan(spark, os.path.join(scratch, "*_details.txt")).collect()}
    assert got == {**{("AL", i + 1): l for i, l in enumerate(lines)}, ("AK", 1): "one", ("AK", 2): "two"}


def test_entries_files_are_overwritten_per_crawl_and_region(spark, scratch):
    schema = "crawl_id long, region string, line_no int, entry string"
    first = spark.createDataFrame([(1, "AL", 2, "b"), (1, "AL", 1, "a"), (1, "AK", 1, "k")], schema)
    sinks.write_entries_files(first, scratch)
    sinks.write_entries_files(spark.createDataFrame([(1, "AL", 1, "z")], schema), scratch)
    assert read_folder(os.path.join(scratch, "crawl_id=1", "region=AL")) == b"z\n"
    assert read_folder(os.path.join(scratch, "crawl_id=1", "region=AK")) == b"k\n"


def test_details_append_twice_doubles_and_is_not_escaped(spark, scratch):
    df = spark.createDataFrame(
        [(1, "AL", 1, "u1", 'The "Big" One', "1 A St"), (1, "AL", 2, "u2", "n", "")],
        "crawl_id long, region string, line_no int, url string, name string, address string",
    )
    sinks.append_details_files(df, scratch)
    sinks.append_details_files(df, scratch)
    text = spark.read.text(os.path.join(scratch, "region=AL")).collect()
    assert sorted(r.value for r in text) == sorted(['"u1"|"The "Big" One"|"1 A St"', '"u2"|"n"|""'] * 2)


def label(source):
    import hashlib

    return f"{source}-{hashlib.sha256(source.encode()).hexdigest()}"


def test_replace_details_leaves_other_files(spark, scratch):
    schema = "source string, region string, line_no int, url string, name string, address string"
    sinks.replace_details_files(
        spark.createDataFrame([("a", "AL", 1, "u", "n", "x"), ("b", "AK", 1, "v", "m", "y")], schema), scratch
    )
    sinks.replace_details_files(spark.createDataFrame([("a", "AL", 1, "u", "n", "new")], schema), scratch)
    assert read_folder(os.path.join(scratch, "region=AL", f"file={label('a')}")) == b'"u"|"n"|"new"\n'
    assert read_folder(os.path.join(scratch, "region=AK", f"file={label('b')}")) == b'"v"|"m"|"y"\n'


def test_rerun_empties_processed_files_only(spark, scratch):
    schema = "crawl_id long, region string, line_no int, entry string"
    sinks.write_entries_files(spark.createDataFrame([(1, "AL", 1, "x"), (1, "AK", 1, "y")], schema), scratch)
    nothing = spark.createDataFrame([], schema)
    processed = spark.createDataFrame([(1, "AL"), (1, "AZ")], "crawl_id long, region string")
    sinks.write_entries_files(nothing, scratch, processed)
    assert read_folder(os.path.join(scratch, "crawl_id=1", "region=AL")) == b""
    assert read_folder(os.path.join(scratch, "crawl_id=1", "region=AK")) == b"y\n"


def test_places_csv_is_exact_and_refuses_its_input(spark, scratch):
    df = spark.createDataFrame(
        [("s", "IL", 2, "Big Ball", "1 Main St, Springfield, IL, USA", 39.75, -89.625,
          ["establishment", "point_of_interest"], "Sangamon County", "Illinois", "u1"),
         ("s", "IL", 1, 'Q "x"', "F", 1.0, 2.0, [], None, "", "u0")],
        "source string, region string, line_no int, name string, formatted_address string, lat double, lng double, "
        "types array<string>, county string, state string, url string",
    )
    out = os.path.join(scratch, "places")
    sinks.write_places_csv(df, out, ["/data/in"])
    assert read_folder(os.path.join(out, "region=IL", f"file={label('s')}")) == (
        b'"Q ""x""",F,1.0,2.0,[],,,u0\r\n'
        b"Big Ball,\"1 Main St, Springfield, IL, USA\",39.75,-89.625,\"['establishment', 'point_of_interest']\","
        b"Sangamon County,Illinois,u1\r\n"
    )
    with pytest.raises(ValueError):
        sinks.write_places_csv(df, "/data/in/", ["/data/in"])


def test_line_scan_numbers_across_part_files(spark, scratch):
    folder = os.path.join(scratch, "region=AL")
    os.makedirs(folder)
    parts = [["a", "b", "c"], ["d"], ["", "f"]]
    for i, p in enumerate(parts):
        with open(os.path.join(folder, f"part-{i:05d}.txt"), "w") as f:
            f.write("\n".join(p) + "\n")
    got = sorted((r.line_no, r.line, r.region) for r in line_scan(spark, os.path.join(folder, "part-*")).collect())
    assert got == [(i + 1, l, "AL") for i, l in enumerate(sum(parts, []))]


def _replies(spark, rows):
    return spark.createDataFrame(rows, "response_id long, address string, fetched_at timestamp, response string")


def test_reply_cache_merges_batches_once(spark, scratch):
    t = [dt.datetime(2026, m, 1) for m in (1, 2, 3)]
    ok = json.dumps([{"formatted_address": "F", "types": [], "geometry": {"location": {"lat": 1, "lng": 2}},
                      "address_components": []}])
    batches = [
        [(1, "a", t[0], ok), (2, "b", t[0], "[]")],
        [(3, "a", t[1], None), (4, "b", t[1], ok), (5, "c", t[1], None)],
        [(6, "c", t[2], "[]"), (7, "a", t[2], "[]")],
    ]
    for i, b in enumerate(batches):
        S.upsert_replies(spark, scratch, i, _replies(spark, b))
    table = S.upsert_replies(spark, scratch, 1, _replies(spark, batches[1]))
    assert S.applied_batches(spark, scratch) == [0, 1, 2]
    want = G.resolved_addresses(_replies(spark, [r for b in batches for r in b]))
    cols = G.RESOLVED_COLUMNS
    assert sorted(map(tuple, table.select(*cols).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    with pytest.raises(ValueError):
        S.upsert_replies(spark, scratch, 0 - 1, _replies(spark, batches[0]))


def test_page_lookup_merges_captures(spark, scratch):
    schema = "capture_id long, crawl_id long, url string, fetched_at timestamp, http_status int, html string"
    t = dt.datetime(2026, 1, 1)
    b0 = [(1, 1, "u", t, 200, "old"), (2, 1, "v", t, 500, None)]
    b1 = [(3, 1, "u", t + dt.timedelta(hours=1), 200, "new"), (4, 1, "v", t, 200, "v1"), (5, 1, "u", t, 404, "nf")]
    for i, b in enumerate((b0, b1)):
        table = S.upsert_captures(spark, scratch, i, spark.createDataFrame(b, schema))
    want = P.page_lookup(spark.createDataFrame(b0 + b1, schema))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, want.collect()))
    dup = spark.createDataFrame([(1, "u"), (1, "u")], "crawl_id long, url string")
    with pytest.raises(ValueError):
        P.assert_unique_key(dup, ["crawl_id", "url"])


def test_details_files_round_trip_through_line_scan(spark, scratch):
    from waymark.operators import details as D

    rows = [
        (1, "AL", 1, "u1", "Big Ball", "1 A St"),
        (1, "AL", 2, "u2", "", ""),
        (1, "AK", 1, "u3", "Ñandú & Co", " 3  B St"),
        (2, "AK", 1, "u4", "n", "x"),
    ]
    df = spark.createDataFrame(rows, "crawl_id long, region string, line_no int, url string, name string, address string")
    sinks.append_details_files(df, scratch)
    lines = line_scan(spark, os.path.join(scratch, "region=*", "part-*"))
    assert {r.region for r in lines.collect()} == {"AL", "AK"}
    parsed = D.parse_details(lines)
    got = sorted((r.region, r.url, r.name, r.address) for r in parsed.collect())
    assert got == sorted((r[1], r[3], r[4], r[5]) for r in rows)
    assert parsed.filter("malformed").count() == 0


def test_line_scan_keeps_append_order(spark, scratch):
    import time

    schema = "crawl_id long, region string, line_no int, url string, name string, address string"
    for run in range(3):
        df = spark.createDataFrame([(run, "AL", i + 1, f"r{run}-{i}", "n", "a") for i in range(4)], schema)
        sinks.append_details_files(df, scratch)
        time.sleep(1.1)
    lines = line_scan(spark, os.path.join(scratch, "region=AL", "part-*"))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == [f'"r{run}-{i}"|"n"|"a"' for run in range(3) for i in range(4)]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 13))
