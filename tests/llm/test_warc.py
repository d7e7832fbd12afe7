"""Archives of invented pages, whole and with damage made for the tests."""

import base64
import gzip
import hashlib
import os
import random
import tempfile

import pytest

from waymark.llm import warc
from waymark.llm.storage import prepare_storage

PAGES = "page_id long, url string, html string, record_id string"


@pytest.fixture
def path(spark):
    return f"{tempfile.mkdtemp(dir=prepare_storage(spark).removeprefix('file:'))}/archives"


def pages_of(spark):
    rng = random.Random(3)
    texts = ["", None, "same", "same", "é日本\x00\r\n\r\nWARC/1.0"] + [rng.randbytes(rng.randrange(3000)).decode("latin-1") for _ in range(60)]
    texts.append(texts[10])
    rows = [(i, None if i % 9 == 0 else f"http://a.org/{i} é\r\n", text, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, PAGES), {i: (text or "").encode() for i, text in enumerate(texts)}


def found(records):
    rows = records.select("*", warc.page_key(records.record_id).alias("id"), warc.page_key(records.refers_to).alias("first")).collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row for row in rows}


def test_pages_come_back_from_their_archives(spark, path):
    pages, payloads = pages_of(spark)
    warc.write_archives(pages.repartition(3), path)
    records, gaps = warc.read_archives(spark, path)
    rows = found(records)
    assert gaps.count() == 0 and set(rows) == set(payloads)
    for i, payload in payloads.items():
        first = min(j for j, other in payloads.items() if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), digest)
        assert (rows[i].record_type, rows[i].first) == (("response", None) if first == i else ("revisit", first))
        assert rows[i].payload == (payload if first == i else None)
    warc.write_archives(pages.limit(0), f"{path}-empty")
    records, gaps = warc.read_archives(spark, f"{path}-empty")
    assert records.count() == gaps.count() == 0


def test_many_tasks_read_one_archive(spark, path):
    rng = random.Random(4)
    # The payloads are random, and stored as they are with the start of a member in them.
    texts = [(i, None, (rng.randbytes(2000) + warc.MAGIC * (i % 3)).decode("latin-1") * 2, None) for i in range(80)]
    os.makedirs(path)
    with open(f"{path}/archive.gz.txt", "wb") as file:
        for i, _, text, _ in texts:
            raw = gzip.decompress(warc.member(i, None, None, text.encode("latin-1"), "2026-01-01T00:00:00Z"))
            file.write(gzip.compress(raw, 0))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        records, gaps = warc.read_archives(spark, path)
        rows = found(records)
        assert warc.scan(spark, path).select("block").distinct().count() > 20
        assert {i: bytes(row.payload).decode("latin-1") for i, row in rows.items()} == {i: text for i, _, text, _ in texts}
        assert gaps.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("block", [2500, 1 << 27])
def test_damage_costs_only_the_records_it_hits(spark, path, block):
    members = [warc.member(i, None, None, random.Random(i).randbytes(1500), "2026-01-01T00:00:00Z") for i in range(30)]
    members[4] = members[4][:700]
    members[9] = members[9][:800] + b"?" + members[9][801:]
    members[10] = b"lost" + members[10][4:]
    members[20] = b""
    members[21] = b"between" + members[21]
    members[29] = members[29][:-3]
    starts = [sum(map(len, members[:i])) for i in range(31)]
    os.makedirs(path)
    with open(f"{path}/damaged.txt", "wb") as file:
        file.write(b"".join(members))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        records, gaps = warc.read_archives(spark, path)
        assert set(found(records)) == set(range(30)) - {4, 9, 10, 20, 29}
        lost = sorted((row.start, row.size) for row in gaps.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    wanted = [(starts[4], 700), (starts[9], starts[11] - starts[9]), (starts[21], 7), (starts[29], len(members[29]))]
    assert lost == wanted
    os.rename(f"{path}/damaged.txt", f"{path}/damaged.warc.gz")
    records, gaps = warc.read_archives(spark, f"{path}/*.gz")
    assert records.count() == 25 and sorted((row.start, row.size) for row in gaps.collect()) == wanted
