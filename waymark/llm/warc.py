"""WARC archives with a gzip member for every record, and a reader that saves what is left of damaged ones.

Spark's text source moves the bytes: archives are written as lines that end in an empty
member, and read as lines that end where the next member may begin. So they may lie in
any storage that Spark reaches, and one archive is read by many tasks.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections import deque
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import Iterator, NamedTuple, Optional
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.storage import pin
from waymark.operators.joins import lookup_join

# Every member starts so. The same bytes may also stand inside one, by chance.
MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%d>"
HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
BYTES_AS_CHARACTERS = "ISO-8859-1"


class Record(NamedTuple):
    record_id: str
    record_type: str
    target_uri: Optional[str]
    refers_to: Optional[str]
    payload_digest: str
    payload_bytes: int
    payload: Optional[bytes]


RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
RECORD_TYPES = [pa.string()] * 5 + [pa.int64(), pa.binary()]
REST = ["file", "block", "start", "raw"]


# --- writing -------------------------------------------------------------------


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(number: int, url: Optional[str], refers_to: Optional[int], payload: bytes, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with the headers alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    name = RECORD_ID % number
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~-._") if url else name[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": RECORD_ID % refers_to, "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items()).encode()
    return gzip.compress(b"%s\r\n%s\r\n%s\r\n\r\n" % (VERSION, lines, block), 4, mtime=0)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a record for every page into archives at ``path``, one for each partition of ``pages``.

    Of pages with equal payloads, the one with the least key is a response. The others are
    revisits that refer to it and hold no payload. A NULL payload is an empty one; a NULL
    or empty URL is replaced by the name of the record. Rows without a key are left out.
    Keys must be unique. Payloads aren't shuffled, only their digests, unless there are too many
    revisits to send to every executor.
    """
    text = F.coalesce(payload, F.lit(""))
    given = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), text.alias("payload")).filter("id is not null")
    digests = given.select("id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "_digest")
    revisits = lookup_join(digests, firsts, ["digest"], ["_digest"], "inner").filter("id <> first")
    revisits = revisits.select(F.col("id").alias("_id"), "first")
    rows = given.join(revisits, F.col("id") == F.col("_id"), "left").select("id", "url", "first", "payload")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = zip(*(column.to_pylist() for column in batch.slice(start, 500).columns))
                members = [member(i, u, first, p.encode(), date) for i, u, first, p in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    members = rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    end = EMPTY_MEMBER.decode(BYTES_AS_CHARACTERS)
    members.write.option("lineSep", end).option("encoding", BYTES_AS_CHARACTERS).text(path)


# --- reading -------------------------------------------------------------------


def headers_of(raw: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """First line, fields and what follows the empty line."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    first, _, lines = head.partition(b"\r\n")
    return first, {k.decode().lower(): v.decode() for k, v in HEADER.findall(lines)}, rest


def as_record(raw: bytes) -> Record:
    """Read one unpacked record; ValueError or KeyError if any check fails."""
    version, fields, rest = headers_of(raw)
    size = int(fields["content-length"])
    if not version.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("not one whole record")
    block, digest = rest[:size], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        _, http, payload = headers_of(block)
        length = int(http.get("content-length", len(payload)))
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        length, found = len(payload), digest_of(payload)
        if digest not in ("", found):
            raise ValueError("the payload doesn't match its digest")
        digest = found
    names = [fields.get(name) for name in ("warc-target-uri", "warc-refers-to")]
    return Record(fields["warc-record-id"], fields["warc-type"], *names, digest, length, payload)


class Part(NamedTuple):
    """Bytes of an archive from ``start`` on: a record, or ``raw`` bytes that hold none."""

    start: int
    size: int
    record: Optional[Record]
    raw: Optional[bytes]


def salvage(pieces: Iterator[bytes]) -> Iterator[Part]:
    """Cut the pieces of an archive, each from where a member may begin to where the next may, into parts.

    A member that isn't over with its piece takes in the next ones. If it fails a check,
    its first piece is damaged, and the search goes on with the one after it. Empty
    members are parts without record or bytes.
    """
    waiting: deque[bytes] = deque()
    at = 0

    def fetch() -> bool:
        piece = next(pieces, None)
        if piece is not None:
            waiting.append(piece)
        return piece is not None

    while waiting or fetch():
        raw, used, record, size = waiting[0], 1, None, 0
        while True:
            member = zlib.decompressobj(31)
            try:
                content = member.decompress(raw)
                if member.eof:
                    record = as_record(content) if content else None
                    size = len(raw) - len(member.unused_data)
                    break
            except (zlib.error, ValueError, KeyError):
                break
            # Twice as much each time, so that a long member isn't unpacked too often.
            more, wanted = [], len(raw)
            while wanted > 0 and (used < len(waiting) or fetch()):
                more.append(waiting[used])
                wanted -= len(waiting[used])
                used += 1
            if not more:
                break
            raw += b"".join(more)
        if not size:
            yield Part(at, len(waiting[0]), None, waiting[0])
            at += len(waiting.popleft())
            continue
        yield Part(at, size, record, None)
        at += size
        while size:
            piece = waiting.popleft()
            if len(piece) > size:
                waiting.appendleft(piece[size:])
            size -= min(size, len(piece))


def scan(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``block`` and ``piece``: the bytes between places where a member may begin, in order.

    Spark would unpack files named ``.gz`` by itself, so these are taken as they are, each as one piece.
    """
    if path.endswith(".gz"):
        whole = spark.read.format("binaryFile").load(path)
        return whole.select(F.col("path").alias("file"), F.lit(0).cast("long").alias("block"), F.col("content").alias("piece"))
    lines = spark.read.option("lineSep", MAGIC.decode(BYTES_AS_CHARACTERS)).option("encoding", BYTES_AS_CHARACTERS).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"),
    )


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """The pieces of each block of a file, with the mark that the scan took away; only a file's first piece had none."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, 500).columns))

    for (file, block), group in groupby(rows(), lambda row: row[:2]):
        parts = (part for _, _, piece in group for part in piece.split(MAGIC))
        marked = (part if number == 0 and block == 0 else MAGIC + part for number, part in enumerate(parts))
        yield (file, block), (piece for piece in marked if piece)


def as_batch(records: list[Record]) -> pa.RecordBatch:
    columns = zip(*records) if records else [[]] * len(RECORD_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, RECORD_TYPES)], list(Record._fields))


def find_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[Record] = []
    for _, pieces in blocks(batches):
        for part in salvage(pieces):
            if part.record:
                held.append(part.record)
            if len(held) == 500:
                yield as_batch(held)
                held = []
    yield as_batch(held)


def find_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is no record, and for every block a row without bytes that starts at its end."""
    types = (pa.string(), pa.int64(), pa.int64(), pa.binary())
    for (file, block), pieces in blocks(batches):
        end = 0
        for part in salvage(pieces):
            end = part.start + part.size
            if part.raw:
                yield row_batch((file, block, part.start, part.raw), types, REST)
        yield row_batch((file, block, end, None), types, REST)


def row_batch(values: tuple, types: tuple, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


def in_runs(rows: Iterator[tuple]) -> Iterator[tuple[int, int, bytes]]:
    """The rest of one file: bytes that follow each other share a run; each with its start in the file."""
    before = run = 0
    end = None
    for _, _, start, raw in rows:
        if raw is None:
            before += start
            continue
        run += before + start != end
        end = before + start + len(raw)
        yield run, before + start, raw


def join_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that went on from one block to another, and the gaps that stay; rows come file by file, in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    types, names = (pa.string(), pa.int64(), pa.int64(), *RECORD_TYPES), ["file", "start", "size", *Record._fields]
    for file, group in groupby(rows, lambda row: row[0]):
        for _, run in groupby(in_runs(group), lambda row: row[0]):
            _, start, first = next(run)
            parts = salvage(chain([first], (raw for _, _, raw in run)))
            for damaged, some in groupby(parts, lambda part: part.raw is not None):
                if damaged:
                    sizes = [(part.start, part.size) for part in some]
                    size = sizes[-1][0] + sizes[-1][1] - sizes[0][0]
                    yield row_batch((file, start + sizes[0][0], size, *[None] * len(RECORD_TYPES)), types, names)
                else:
                    for part in some:
                        if part.record:
                            yield row_batch((file, start + part.start, part.size, *part.record), types, names)


def read_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All records that can be read from the gzipped archives at ``path``, and the gaps between them.

    Records have ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (base32 SHA-1), ``payload_bytes`` and ``payload``. Revisits have no
    payload; size and digest are those of the one they refer to. A record counts if its
    member unpacks and its length and digest fit. After one that doesn't, reading goes on
    where the next good member begins. Gaps are the bytes passed over: ``file``, ``start`` and ``size``.
    If ``path`` ends in ``.gz``, one task reads each archive and holds it in memory.

    The archives are read twice. First the bytes that hold no record are gathered, since a
    record may go on where another task reads. An archive without damage has few of them.
    """
    pieces = scan(spark, path)
    rest = pin(pieces.mapInArrow(find_rest, "file string, block bigint, start bigint, raw binary"))
    ordered = rest.repartition("file").sortWithinPartitions("file", "block", "start")
    joined = pin(ordered.mapInArrow(join_rest, f"file string, start bigint, size bigint, {RECORD_SCHEMA}"))
    records = pieces.mapInArrow(find_records, RECORD_SCHEMA)
    found = joined.filter("record_id is not null").select(*records.columns)
    return records.union(found), joined.filter("record_id is null").select("file", "start", "size")


def page_key(record_id: Column) -> Column:
    """The page's key in the name that ``write_archives`` gave its record."""
    return F.regexp_extract(record_id, r"(-?\d+)>$", 1).cast("long")
