"""Text files read in ranges, cleaned where they lie, and written one for each source.

All records are made up for the tests.
"""

import csv
import io
import json
import os
import random
import threading

import pytest

from waymark.plans import jobs as J
from waymark.plans import queries as Q
from waymark.sources import whole_files as W
from waymark.sources.tables import read_table
from waymark.sources.text_files import csv_records, file_lines, line_scan


@pytest.fixture
def small_ranges(spark):
    """Files are cut into ranges of 2,000 bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def content(path):
    with open(path, "rb") as file:
        return file.read()


def write(path, raw):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(raw)


def test_many_tasks_number_the_lines_of_one_file(spark, scratch, small_ranges):
    rng = random.Random(2)
    texts = {f"{scratch}/AL a+b%20é.txt": 400, f"{scratch}/AK.txt": 3, f"{scratch}/empty.txt": 0}
    for path, count in texts.items():
        texts[path] = ["é" * rng.choice([0, 1, 20, 300]) + rng.choice(["", "\r", "x"]) for _ in range(count)]
        write(path, "\n".join(texts[path]).encode() + b"\n" * bool(count))
    want = {(f"file:{path}", n): line for path, lines in texts.items() for n, line in enumerate(lines, 1)}
    rows = file_lines(spark, scratch)
    assert {(r.file, r.line_no): r.line for r in rows.collect()} == want and rows.count() == len(want)
    rows = line_scan(spark, f"{scratch}/A*.txt")
    assert {(r.source, r.line_no): r.line for r in rows.collect()} == want and rows.count() == len(want)


def test_records_go_on_over_lines(spark, scratch, small_ranges):
    rng = random.Random(3)
    fields = ["a", 'say "x"', "two\r\nlines", "\r\n\r\n", "c,d", "long " * 60, '"', ""]
    for name in ("a", "b"):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([rng.choices(fields, k=3) for _ in range(150)])
        write(f"{scratch}/{name}.csv", buffer.getvalue().encode())
    found = csv_records(spark, scratch).orderBy("file", "line_no").collect()
    for name in ("a", "b"):
        rows = [r for r in found if r.file.endswith(f"/{name}.csv")]
        assert [r.line_no for r in rows] == list(range(1, 151))
        assert "".join(r.text for r in rows).encode() == content(f"{scratch}/{name}.csv")


RAW = b'"u1" :: "<a href="/t">Town</a>: Big  "Ball"" :: " 1 A St "\n\n"u2"|"n"|"x"\r\n'
CLEAN = b'"u1"|"Big Ball"|"1 A St"\n""|""|""\n"u2"|"n"|"x\r"\n'


def test_files_are_cleaned_where_they_lie(spark, scratch):
    paths = [f"{scratch}/in/run 1/AL_details.txt", f"{scratch}/in/AK_details.txt", f"{scratch}/in/other.txt"]
    for path in paths:
        write(path, RAW)
    for _ in range(2):
        shown = J.clean_files_job(spark, paths[:2], f"{scratch}/work")
        assert [content(path) for path in paths] == [CLEAN, CLEAN, RAW]
        held = {(r.file, r.line_no): r.text for r in shown.collect()}
        assert held == {(f"file:{p}", n): line for p in paths[:2] for n, line in enumerate(CLEAN.decode().split("\n")[:3], 1)}


@pytest.mark.parametrize("moved", [0, 2])
def test_a_stopped_run_loses_nothing_and_is_finished_by_the_next(spark, scratch, monkeypatch, moved):
    paths = [f"{scratch}/in/{name}.txt" for name in ("AL", "AK", "AZ")]
    for path in paths:
        write(path, RAW)
    move, calls = W.Storage.move_over, []

    def stops(*args):
        if len(calls) == moved:
            raise OSError("stopped for the test")
        calls.append(args)
        move(*args)

    monkeypatch.setattr(W.Storage, "move_over", stops)
    with pytest.raises(OSError):
        J.clean_files_job(spark, paths, f"{scratch}/work")
    assert sorted(content(path) for path in paths) == sorted([CLEAN] * moved + [RAW] * (3 - moved))
    monkeypatch.setattr(W.Storage, "move_over", move)
    assert W.finish_moves(spark, f"{scratch}/work") == 1
    assert [content(path) for path in paths] == [CLEAN] * 3
    assert W.finish_moves(spark, f"{scratch}/work") == 0


def test_every_source_gets_one_csv_file(spark, tables_small, scratch):
    lines, replies = (read_table(spark, tables_small, name) for name in ("detail_lines", "geo_responses"))
    out = f"{scratch}/places"
    write(f"{out}/kept.csv", b"a,b\r\n")
    for _ in range(2):
        shown = J.places_csv_job(spark, lines, replies, out, [tables_small], f"{scratch}/work")
        texts = {}
        for row in shown.orderBy("file", "line_no").collect():
            texts[row.file] = texts.get(row.file, "") + row.text
        files = [content(f"{out}/{name}").decode() for name in os.listdir(out) if name.endswith(".csv") and name != "kept.csv"]
        assert len(files) == lines.select("source").distinct().count()
        assert sorted(text for text in files if text) == sorted(texts.values())
    assert content(f"{out}/kept.csv") == b"a,b\r\n"
    want = {}
    for r in sorted(Q.geocode_places(spark, tables_small).collect(), key=lambda r: (r.source, r.line_no)):
        row = [r.name, r.formatted_address, r.lat, r.lng, str(list(r.types)), r.county, r.state, r.url]
        want.setdefault(r.source, []).append(["" if value is None else str(value) for value in row])
    assert {source: list(csv.reader(io.StringIO(text, newline=""))) for source, text in texts.items()} == want
    with pytest.raises(ValueError):
        J.places_csv_job(spark, lines, replies, out, [out])


def test_a_source_without_places_gets_an_empty_file(spark, scratch):
    lines = spark.createDataFrame([("/a/AL.txt", "AL", 1, '"u"|"n"|"x"', None), ("/a/AK.txt", "AK", 1, '"v"|"m"|"y"', None)],
                                  "source string, region string, line_no int, line string, ingested_at timestamp")
    candidate = {"formatted_address": "F", "types": ["it's"], "geometry": {"location": {"lat": -0.0, "lng": 5e-05}}, "address_components": []}
    replies = spark.createDataFrame([(1, "x", None, json.dumps([candidate]))], "response_id long, address string, fetched_at timestamp, response string")
    shown = J.places_csv_job(spark, lines, replies, f"{scratch}/out", work=f"{scratch}/work").collect()
    assert [tuple(row) for row in shown] == [("/a/AL.txt", 1, "n,F,0.0,5e-05,['it's'],,,u\r\n")]
    assert sorted(len(content(f"{scratch}/out/{name}")) for name in os.listdir(f"{scratch}/out") if name.endswith(".csv")) == [0, 28]


def test_details_of_all_runs_are_merged_by_region(spark, tables_small, scratch):
    lines = read_table(spark, tables_small, "detail_lines")
    J.merge_details_job(spark, lines, f"{scratch}/master", f"{scratch}/work")
    again = line_scan(spark, f"{scratch}/master/*.txt").selectExpr("*", "timestamp'2026-01-01' AS ingested_at")
    merged = Q.merged_details(spark, tables_small).drop("sources")
    assert sorted(J.D.merge_details(again).drop("sources").collect()) == sorted(merged.collect())


def test_the_command_line_cleans_given_files(spark, scratch):
    from waymark.__main__ import main

    write(f"{scratch}/AL.txt", RAW)
    assert main(["clean", "--files", f"{scratch}/*.txt"]) == 0
    assert content(f"{scratch}/AL.txt") == CLEAN
    with pytest.raises(SystemExit):
        main(["geocode", "--files", f"{scratch}/*.txt"])


def test_files_are_moved_side_by_side(spark, tmp_path, monkeypatch):
    both, move = threading.Barrier(2, timeout=20), W.Storage.move_over

    def meet(storage, new, old):
        both.wait()
        move(storage, new, old)

    monkeypatch.setattr(W.Storage, "move_over", meet)
    rows = spark.createDataFrame([(f"{tmp_path}/out/{name}", 1, name) for name in "ab"], "file string, line_no int, value string")
    W.write_whole_files(rows, rows, f"{tmp_path}/work")
    assert [(tmp_path / "out" / name).read_text() for name in "ab"] == ["a\n", "b\n"]
