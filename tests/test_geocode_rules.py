"""Geocoding one details file in order, in both admin-area modes, and its invariants.

The details lines and geocoder replies built here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from waymark.operators import details as D
from waymark.operators import geocode as G
from waymark.operators.carry import carry_forward

KEY = ["source", "region", "line_no"]


def component(name, tag):
    return {"long_name": name, "short_name": "", "types": [tag, "political"]}


def county(n):
    return component(n, "administrative_area_level_2")


def state(n):
    return component(n, "administrative_area_level_1")


def candidate(comps, fa=True, geo=True):
    c = {"types": ["establishment"], "address_components": comps, "place_id": "p"}
    if fa:
        c["formatted_address"] = "FA"
    if geo:
        c["geometry"] = {"location": {"lat": 39.75, "lng": -89.625}}
    return c


# Stored replies per address, invented for the test.
REPLIES = {
    "a1": [candidate([state("S1")])],
    "a2": [candidate([county("C2")])],
    "a3": [candidate([county("C3"), state("S3")]), candidate([county("X"), state("Y")])],
    "a5": [],
    "a6": [candidate([state("S6")])],
    "a7": [candidate([county("C7a"), county("C7b"), state("S7")])],
    "a8": [candidate([county("C8"), state("S8")], fa=False)],
    "a9": [candidate([])],
    "a10": [candidate([county("C10"), state("S10")], geo=False)],
}

ADDRESSES = ["a1", "a2", "a3", "", "a5", "a6", "a7", "a8", "a9", "a10", "a9", "a12"]

NONE_MODE = {
    1: ("NULL", "S1"), 2: ("C2", "NULL"), 3: ("C3", "S3"), 4: "invalid_address", 5: "no_result",
    6: ("NULL", "S6"), 7: ("C7b", "S7"), 8: "incomplete_result", 9: ("NULL", "NULL"),
    10: "incomplete_result", 11: ("NULL", "NULL"), 12: "no_response",
}
CARRY_MODE = {
    1: "no_admin_area", 2: ("C2", "S1"), 3: ("C3", "S3"), 4: "invalid_address", 5: "no_result",
    6: ("C3", "S6"), 7: ("C7b", "S7"), 8: "incomplete_result", 9: ("C8", "S8"),
    10: "incomplete_result", 11: ("C8", "S8"), 12: "no_response",
}


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame(
        [("f1", "AL", i + 1, f'"u{i + 1}"|"n{i + 1}"|"{a}"') for i, a in enumerate(ADDRESSES)]
        + [("f2", "AL", 1, '"v1"|"m"|"a2"')],
        "source string, region string, line_no int, line string",
    )
    ts = dt.datetime(2026, 3, 1)
    replies = spark.createDataFrame(
        [(i + 1, a, ts, json.dumps(r)) for i, (a, r) in enumerate(REPLIES.items())],
        "response_id long, address string, fetched_at timestamp, response string",
    )
    rows = G.resolve_rows(D.parse_details(lines), G.resolve_replies(replies))
    return rows


def outcomes(rows, source="f1"):
    out = {}
    for r in rows.filter(F.col("source") == source).collect():
        if r.reason is None:
            out[r.line_no] = (r.county or "NULL", r.state or "NULL")
        else:
            out[r.line_no] = r.reason
    return out


def test_none_mode_keeps_missing_admin_areas(golden):
    assert outcomes(golden) == NONE_MODE


def test_carry_mode_inherits_within_a_file_only(golden):
    carried = G.carry_admin_areas(golden)
    assert outcomes(carried) == CARRY_MODE
    # The second file starts with nothing carried in: a2 has no state of its own.
    assert outcomes(carried, "f2") == {1: "no_admin_area"}


def test_carry_is_the_same_across_bucket_sizes(golden):
    a = sorted(map(tuple, G.carry_admin_areas(golden, bucket_rows=1 << 16).select(*KEY, "county", "state", "reason").collect()))
    for b in (1, 2, 3, 5):
        got = sorted(map(tuple, G.carry_admin_areas(golden, bucket_rows=b).select(*KEY, "county", "state", "reason").collect()))
        assert got == a


def test_places_and_rejects_split_the_rows(golden):
    n = golden.count()
    assert G.places(golden, KEY).count() + G.rejects(golden, KEY).count() == n
    carried = G.carry_admin_areas(golden)
    assert G.places(carried, KEY).count() + G.rejects(carried, KEY).count() == n


def test_carry_forward_matches_a_plain_window(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for s in range(4):
        for i in range(rnd.randint(1, 60)):
            v = rnd.choice([None, None, "x", "y", "z"])
            rows.append((f"s{s}", i * rnd.randint(1, 3), v))
    df = spark.createDataFrame(rows, "p string, o int, v string")
    w = Window.partitionBy("p").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = sorted(map(tuple, df.select("p", "o", F.last("v", True).over(w).alias("v")).collect()), key=repr)
    for b in (1, 4, 7, 1000):
        got = sorted(map(tuple, carry_forward(df, "p", "o", ["v"], b).select("p", "o", "v").collect()), key=repr)
        assert got == want


def test_results_do_not_depend_on_partition_count(spark, tables_small):
    from waymark.plans import queries as Q

    base = sorted(map(tuple, Q.geocode_places_carry(spark, tables_small).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, Q.geocode_places_carry(spark, tables_small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_reply_states(spark):
    ts = dt.datetime(2026, 5, 1)
    later = dt.datetime(2026, 6, 1)
    rows = [
        (1, "ok", ts, json.dumps([candidate([county("C"), state("S")])])),
        (2, "ok", later, None),  # a failed call never wins over a reply
        (3, "cut", ts, '[{"formatted_address": "x", "types": ["a"'),
        (4, "obj", ts, '{"error_message": "denied", "status": "REQUEST_DENIED"}'),
        (5, "empty", ts, "[]"),
        (6, "pretty", ts, json.dumps([candidate([county("PC")])], indent=2)),
        (7, "failed", ts, None),
        (8, "newer", ts, "[]"),
        (9, "newer", later, json.dumps([candidate([state("NS")])])),
        (10, "tie", ts, "[]"),
        (11, "tie", ts, json.dumps([candidate([])])),
        (12, "numbers", ts, "[1, 2]"),
        (13, "padded", ts, " \n [ ] \n"),
        (14, "text", ts, '"just text"'),
    ]
    replies = spark.createDataFrame(rows, "response_id long, address string, fetched_at timestamp, response string")
    got = {r.address: r for r in G.resolved_addresses(replies).collect()}
    assert (got["ok"].response_id, got["ok"].status, got["ok"].county, got["ok"].state) == (1, "ok", "C", "S")
    assert (got["cut"].status, got["cut"].n_candidates) == ("incomplete_result", None)
    assert (got["obj"].status, got["obj"].n_candidates) == ("incomplete_result", None)
    assert (got["empty"].status, got["empty"].n_candidates) == ("no_result", 0)
    assert (got["pretty"].status, got["pretty"].county, got["pretty"].lat) == ("ok", "PC", 39.75)
    assert (got["failed"].status, got["failed"].response_id) == ("no_response", None)
    assert (got["newer"].response_id, got["newer"].state) == (9, "NS")
    assert got["tie"].response_id == 11
    assert got["ok"].types == ["establishment"]
    assert (got["numbers"].status, got["numbers"].n_candidates) == ("incomplete_result", 2)
    assert (got["padded"].status, got["padded"].n_candidates) == ("no_result", 0)
    assert (got["text"].status, got["text"].n_candidates) == ("incomplete_result", None)


def test_route_addresses_splits_rows(golden):
    valid, invalid = G.route_addresses(golden)
    assert valid.count() + invalid.count() == golden.count()
    assert {r.address for r in invalid.collect()} == {""}


def test_cleaning_keeps_every_input_row(spark, tables_small):
    from waymark.plans import queries as Q
    from waymark.sources.tables import read_table

    lines = read_table(spark, tables_small, "detail_lines")
    distinct_keys = lines.select("source", "line_no").distinct().count()
    assert Q.clean_details(spark, tables_small).count() == distinct_keys
    assert Q.details_parse(spark, tables_small).count() == distinct_keys
    report = Q.geocode_run_report(spark, tables_small)
    bad = report.filter(
        "places + malformed_row + invalid_address + no_response + no_result + incomplete_result <> input_rows"
    )
    assert bad.count() == 0
    assert report.agg(F.sum("input_rows")).first()[0] == distinct_keys


def test_replies_are_read_strictly_and_the_first_candidate_by_itself(spark):
    # Invented replies: text after the list, single quotes, and something else than an object in second place.
    good = (
        '{"formatted_address": "1 A St", "types": ["t"], "geometry": {"location": {"lat": 1.5, "lng": -2}},'
        ' "address_components": []}'
    )
    replies = {f"[{good}] x": "incomplete_result", f"[{good}]".replace('"', "'"): "incomplete_result"}
    replies |= {f"[{good}, 3]": "ok", f'[{good}, "x"]': "ok", f"[{good}], []": "incomplete_result", " [ ] ": "no_result"}
    rows = [(str(i), i, None, text) for i, text in enumerate(replies)]
    calls = spark.createDataFrame(rows, "address string, response_id long, fetched_at timestamp, response string")
    found = G.reply_outcome(calls).orderBy("response_id").collect()
    assert [r.status for r in found] == list(replies.values())
    assert found[2].lat == 1.5 and found[2].lng == -2.0 and found[2].n_candidates == 2
