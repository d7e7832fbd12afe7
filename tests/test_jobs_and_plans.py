"""Jobs write what their queries return; plans stay in the JVM and avoid cartesian joins."""

import contextlib
import glob
import io
import os

import pytest

from waymark.plans import jobs as J
from waymark.plans import queries as Q
from waymark.sources.tables import read_table, regions_from_table


def count_lines(folder, pattern="**/part-*"):
    n = 0
    for f in glob.glob(os.path.join(folder, pattern), recursive=True):
        with open(f, "rb") as fh:
            n += fh.read().count(b"\n")
    return n


@pytest.mark.parametrize("mode", ["none", "carry"])
def test_geocode_job_writes_csv_and_rejects(spark, tables_small, scratch, mode):
    lines = read_table(spark, tables_small, "detail_lines")
    replies = read_table(spark, tables_small, "geo_responses")
    places_path, rejects_path = os.path.join(scratch, "places"), os.path.join(scratch, "rejects")
    J.geocode_job(spark, lines, replies, places_path, rejects_path, [tables_small], admin_fill=mode)
    want_places = (Q.geocode_places if mode == "none" else Q.geocode_places_carry)(spark, tables_small)
    want_rejects = (Q.geocode_rejects if mode == "none" else Q.geocode_rejects_carry)(spark, tables_small)
    assert count_lines(places_path) == want_places.count()
    assert spark.read.parquet(rejects_path).count() == want_rejects.count()
    sources = set(glob.glob(os.path.join(places_path, "region=*", "file=*")))
    assert len(sources) == want_places.select("source").distinct().count()
    with pytest.raises(ValueError):
        J.geocode_job(spark, lines, replies, tables_small, rejects_path, [tables_small])


def test_clean_and_harvest_jobs_write_files(spark, tables_small, scratch):
    cleaned = J.clean_job(spark, read_table(spark, tables_small, "detail_lines"), os.path.join(scratch, "clean"))
    assert count_lines(os.path.join(scratch, "clean")) == cleaned.count()
    details = J.harvest_job(
        spark,
        read_table(spark, tables_small, "crawl_pages"),
        regions_from_table(spark, tables_small),
        os.path.join(scratch, "entries"),
        os.path.join(scratch, "details"),
        saved_entries=read_table(spark, tables_small, "saved_entries"),
    )
    assert details.count() == Q.harvest_resume(spark, tables_small).count()
    assert count_lines(os.path.join(scratch, "details")) == details.count()
    pending = Q.harvest_resume(spark, tables_small).filter("not from_saved").count()
    assert count_lines(os.path.join(scratch, "entries")) == pending


def test_end_to_end_jobs(spark, tables_small, scratch):
    p1 = J.crawl_to_places_job(spark, tables_small, os.path.join(scratch, "crawl"))
    assert p1.count() == Q.crawl_to_places(spark, tables_small).count()
    assert count_lines(os.path.join(scratch, "crawl", "places")) == p1.count()
    J.crawl_to_places_job(spark, tables_small, os.path.join(scratch, "crawl"))
    assert count_lines(os.path.join(scratch, "crawl", "details")) == Q.harvest_details(spark, tables_small).count()
    p2 = J.files_to_places_job(spark, tables_small, os.path.join(scratch, "files"))
    assert p2.count() == Q.files_to_places(spark, tables_small).count()
    assert count_lines(os.path.join(scratch, "files", "details")) == Q.clean_details(spark, tables_small).count()


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


BATCH_QUERIES = [
    n for n in dir(Q) if not n.startswith("_") and callable(getattr(Q, n)) and getattr(Q, n).__module__ == Q.__name__
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_stay_in_the_jvm(spark, tables_small, name):
    text = plan_text(getattr(Q, name)(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_carry_window_is_partitioned_by_file_and_bucket(spark, tables_small):
    text = plan_text(Q.geocode_places_carry(spark, tables_small), "simple")
    row_windows = [l for l in text.splitlines() if "Window [" in l and "currentrow" in l]
    assert row_windows and all("windowspecdefinition(_ck" in l for l in row_windows)
    assert "hashpartitioning(_ck" in text


def test_carry_mode_joins_the_replies_once(spark, tables_small):
    text = plan_text(Q.geocode_places_carry(spark, tables_small))
    assert "geo_responses" not in text  # the joined rows are stored, and only these are read twice


def test_pages_are_cut_before_any_shuffle(spark, tables_small):
    from waymark.operators.pages import capture_digest
    from waymark.plans.queries import SITE_BASE

    digest = capture_digest(
        read_table(spark, tables_small, "crawl_pages"), regions_from_table(spark, tables_small), SITE_BASE
    )
    lines = plan_text(digest, "simple").splitlines()
    at = [i for i, l in enumerate(lines) if "Exchange hashpartitioning(crawl_id" in l and "url" in l]
    assert len(at) == 1
    # Below the shuffle: the partial reduction, its sort, and under the sort the
    # projection that cuts the pages. Sort and shuffle carry only the cut fields.
    below = [l.strip(" :+-") for l in lines[at[0] + 1 : at[0] + 4]]
    assert below[0].startswith("SortAggregate") and "partial_max(cut" in below[0]
    assert below[1].startswith("Sort [crawl_id")
    assert below[2].startswith("Project") and "regexp_extract_all" in below[2]


def test_harvest_reads_the_crawl_log_once(spark, tables_small):
    text = plan_text(Q.harvest_details(spark, tables_small))
    assert "crawl_pages" not in text  # both sides read the stored digest


def test_stages_run_in_turn_over_files(spark, tables_small, scratch):
    from waymark.sources.text_files import line_scan

    harvested = J.harvest_job(
        spark,
        read_table(spark, tables_small, "crawl_pages"),
        regions_from_table(spark, tables_small),
        os.path.join(scratch, "entries"),
        os.path.join(scratch, "raw"),
    )
    raw = line_scan(spark, os.path.join(scratch, "raw", "region=*", "part-*"))
    assert raw.count() == harvested.count()
    cleaned = J.clean_job(spark, raw, os.path.join(scratch, "clean"), [os.path.join(scratch, "raw")])
    assert cleaned.count() == raw.count()
    lines = line_scan(spark, os.path.join(scratch, "clean", "region=*", "file=*", "part-*"))
    assert lines.select("source").distinct().count() == cleaned.select("region").distinct().count()
    places = J.geocode_job(
        spark,
        lines,
        read_table(spark, tables_small, "geo_responses"),
        os.path.join(scratch, "places"),
        os.path.join(scratch, "rejects"),
        [os.path.join(scratch, "clean")],
    )
    n_places = places.count()
    assert n_places > 0
    assert count_lines(os.path.join(scratch, "places")) == n_places
    assert n_places + spark.read.parquet(os.path.join(scratch, "rejects")).count() == lines.count()


def test_page_lookup_job_writes_a_keyed_table(spark, tables_small, scratch):
    out = os.path.join(scratch, "lookup")
    table = J.page_lookup_job(spark, read_table(spark, tables_small, "crawl_pages"), out)
    want = Q.page_lookup(spark, tables_small)
    cols = ["crawl_id", "url", "capture_id", "n_captures", "html"]
    assert sorted(map(tuple, table.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert table.groupBy("crawl_id", "url").count().filter("count > 1").count() == 0


def test_command_line_runs_a_job(spark, tables_small, scratch):
    from waymark.__main__ import main

    assert main(["geocode", "--tables", tables_small, "--out", scratch, "--carry"]) == 0
    assert count_lines(os.path.join(scratch, "places")) == Q.geocode_places_carry(spark, tables_small).count()
    with pytest.raises(SystemExit):
        main(["clean", "--tables", tables_small, "--out", tables_small])
