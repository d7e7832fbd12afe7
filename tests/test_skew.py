"""Hot keys: one address and one file holding a third of all rows.

The rows are invented for the test. Broadcasts are disabled and the skew
thresholds lowered so that the joins really shuffle and AQE splits the hot
partition; results must not change.
"""

import contextlib
import datetime as dt
import io
import json

import pytest

from waymark.operators import details as D
from waymark.operators import geocode as G

HOT = "1 Hot St"


@pytest.fixture(scope="module")
def skewed(spark):
    n = 3000
    rows = []
    for i in range(n):
        source = "/d/hot_details.txt" if i % 3 == 0 else f"/d/f{i % 50}_details.txt"
        address = HOT if i % 3 == 1 else ("" if i % 17 == 0 else f"{i % 400} Elm St")
        rows.append((source, "CA" if i % 3 == 0 else "AL", i + 1, f'"u{i}"|"n{i}"|"{address}"'))
    lines = spark.createDataFrame(rows, "source string, region string, line_no int, line string")
    ok = lambda c: json.dumps([{"formatted_address": "F", "types": ["t"], "geometry": {"location": {"lat": 1.0, "lng": 2.0}},
                                "address_components": [{"long_name": c, "types": ["administrative_area_level_2"]},
                                                       {"long_name": "S", "types": ["administrative_area_level_1"]}]}])
    ts = dt.datetime(2026, 1, 1)
    replies = [(1, HOT, ts, ok("Hot County"))] + [(10 + a, f"{a} Elm St", ts, ok(f"C{a}") if a % 5 else "[]") for a in range(400)]
    return lines, spark.createDataFrame(replies, "response_id long, address string, fetched_at timestamp, response string")


def outputs(lines, replies):
    rows = G.resolve_rows(D.parse_details(lines), G.resolve_replies(replies))
    carried = G.carry_admin_areas(rows, bucket_rows=64)
    key = ["source", "region", "line_no"]
    return (
        sorted(map(tuple, G.places(rows, key).collect()), key=repr),
        sorted(map(tuple, G.rejects(carried, key).collect()), key=repr),
        rows,
    )


def test_hot_keys_give_the_same_results_when_split(spark, skewed):
    lines, replies = skewed
    base_places, base_rejects, _ = outputs(lines, replies)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        places, rejects, rows = outputs(lines, replies)
        rows.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            rows.explain()
        plan = buf.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert places == base_places and rejects == base_rejects
    assert len([p for p in places if p[8] == "Hot County"]) == 1000
    assert "SortMergeJoin" in plan and "skew=true" in plan
