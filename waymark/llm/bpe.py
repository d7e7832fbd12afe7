"""Byte-level BPE encoding and decoding, as recursive queries over tables of tokens.

The ranks of a vocabulary become two DuckDB tables in every task: the piece of
bytes behind each id, and the pairs of ids that merge into another one. Bytes stand
in strings as the characters of the same number, 0 as number 256.
"""

import base64
import hashlib
import re
from itertools import chain
from typing import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from waymark.llm.text import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are handled in slices of about so many characters, and distinct words in such groups.
SLICE_CHARS = 1_000_000
WORD_GROUP = 10_000
KEPT_CHUNKS = 250_000
LONG_WORD = 64
WIDE_SPACE = re.compile(r"\s\s")
DIGESTS = ("n_tokens", "ids_sha256", "decoded_sha256")
CUT = "\ud800"  # stands in no valid text

MERGES = """
CREATE TABLE merges AS
SELECT l.id AS left_id, r.id AS right_id, v.id AS merged
FROM (SELECT id, piece, unnest(range(1, length(piece))) AS cut FROM vocab) v
JOIN vocab l ON l.piece = v.piece[:v.cut]
JOIN vocab r ON r.piece = v.piece[v.cut + 1:]
"""

# A row is a word with its tokens so far. One step looks up all neighbouring pairs
# and merges the pair of lowest rank, the leftmost of them, in every word. Words
# without a pair left drop out; their tokens are those of their last step.
ENCODE = """
WITH RECURSIVE tokens AS (
    SELECT word, list(id ORDER BY pos) AS ids, 0 AS step
    FROM (SELECT word, unnest(string_split(piece, '')) AS piece, generate_subscripts(string_split(piece, ''), 1) AS pos
          FROM words) JOIN vocab USING (piece)
    GROUP BY word
  UNION ALL
    SELECT word, ids[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER] || ids[(best & 4294967295) + 2:], step + 1
    FROM tokens JOIN (
        SELECT word, min((merged::BIGINT << 32) | pos) AS best
        FROM (SELECT word, unnest(ids[:-2]) AS left_id, unnest(ids[2:]) AS right_id,
                  generate_subscripts(ids[2:], 1) AS pos
              FROM tokens) JOIN merges USING (left_id, right_id)
        GROUP BY word
    ) USING (word)
)
SELECT word, arg_max(ids, step) AS ids FROM tokens GROUP BY word
"""

# The same for long words, which would take a step for every merge. A step merges the
# lowest pair wherever it stands, from the left and without overlap: in a trained
# vocabulary, no pair that such a merge opens could have come in between.
ENCODE_LONG = """
WITH RECURSIVE tokens AS (
    SELECT w.word, w.pos, v.id, 0 AS step
    FROM (SELECT word, unnest(string_split(piece, '')) AS piece, generate_subscripts(string_split(piece, ''), 1) AS pos
          FROM words) w
    JOIN vocab v USING (piece)
  UNION ALL
    SELECT word, pos, CASE WHEN merge_here THEN merged ELSE id END, step + 1
    FROM (
        SELECT *, lag(merge_here, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
        FROM (
            SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, run ORDER BY pos) % 2 = 1 AS merge_here
            FROM (
                SELECT *, place - row_number() OVER (PARTITION BY word, hit ORDER BY pos) AS run
                FROM (
                    SELECT *, coalesce(merged = min(merged) OVER (PARTITION BY word), false) AS hit,
                        min(merged) OVER (PARTITION BY word) IS NOT NULL AS going
                    FROM (
                        SELECT *, lead(id) OVER (PARTITION BY word ORDER BY pos) AS next_id,
                            row_number() OVER (PARTITION BY word ORDER BY pos) AS place
                        FROM tokens
                    ) LEFT JOIN merges ON left_id = id AND right_id = next_id
                ) WHERE going
            )
        )
    ) WHERE NOT gone
)
SELECT word, list(id ORDER BY pos) AS ids
FROM (SELECT *, max(step) OVER (PARTITION BY word) AS last_step FROM tokens)
WHERE step = last_step GROUP BY word
"""

# All pieces by id. Each text's pieces are picked from that list and put together in order.
PIECES = """
CREATE TABLE pieces AS
SELECT list(piece ORDER BY place) AS piece
FROM range((SELECT max(id) + 1 FROM vocab)) p(place) LEFT JOIN vocab ON id = place
"""
DECODE = """
SELECT row, array_to_string(list_select(piece, list_transform(ids, lambda i: greatest(i + 1, 0))), '')
FROM encoded, pieces WHERE len(ids) > 0
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ids of a vocabulary file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def as_text(piece: bytes) -> str:
    return piece.decode("latin-1").replace("\0", "Ā")


def as_bytes(piece: str) -> bytes:
    return piece.replace("Ā", "\0").encode("latin-1")


def connect(ranks: dict[bytes, int], with_merges: bool) -> duckdb.DuckDBPyConnection:
    """A small in-memory database that holds the vocabulary."""
    con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
    vocab = pa.table({"id": list(ranks.values()), "piece": [as_text(p) for p in ranks]})
    con.register("given", vocab)
    con.execute("CREATE TABLE vocab AS SELECT id::INTEGER AS id, piece FROM given")
    con.execute(MERGES if with_merges else PIECES)
    return con


class IdLists:
    """The token ids of many strings, in flat arrays."""

    def __init__(self):
        self.index: dict[str, int] = {}
        self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int32)

    def add(self, names: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        self.index.update(zip(names, range(len(self.index), len(self.index) + len(names))))
        self.sizes, self.ids = np.concatenate((self.sizes, sizes)), np.concatenate((self.ids, ids))

    def get(self, names: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each name, and all their ids in a row."""
        used = np.fromiter(map(self.index.__getitem__, names), np.int64)
        sizes = self.sizes[used]
        starts = (np.cumsum(self.sizes) - self.sizes)[used]
        return sizes, self.ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def sums_of(values: np.ndarray, counts: Iterable[int]) -> np.ndarray:
    """The sum of each run of ``values``; ``counts`` are the lengths of the runs."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.cumsum([0, *counts])])


class ChunkIds:
    """Token ids of texts, with every distinct chunk and word of them encoded once while it is kept."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.con = ranks, connect(ranks, with_merges=True)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.words, self.known = IdLists(), IdLists()

    def chunks(self, text: str) -> list[str]:
        """Parts of ``text`` that the split pattern treats by themselves.

        No match goes on from a character into a space after it. Where every space
        stands alone, the text is cut before each; otherwise into the matches.
        """
        if WIDE_SPACE.search(text):
            return self.pattern.findall(text)
        return text.replace(" ", CUT + " ").split(CUT)

    def learn_words(self, words: set[str]) -> None:
        new = [word for word in words if word not in self.words.index]
        ranks = [self.ranks.get(word.encode(), -1) for word in new]
        whole = np.array([rank for rank in ranks if rank >= 0], np.int32)
        self.words.add([w for w, rank in zip(new, ranks) if rank >= 0], np.ones(len(whole), np.int64), whole)
        new = sorted((w for w, rank in zip(new, ranks) if rank < 0), key=len)
        for start in range(0, len(new), WORD_GROUP):
            group = new[start : start + WORD_GROUP]
            pieces = [as_text(word.encode()) for word in group]
            for query, part in (
                (ENCODE, [i for i, piece in enumerate(pieces) if len(piece) <= LONG_WORD]),
                (ENCODE_LONG, [i for i, piece in enumerate(pieces) if len(piece) > LONG_WORD]),
            ):
                if part:
                    self.con.register("words", pa.table({"word": part, "piece": [pieces[i] for i in part]}))
                    found = self.con.sql(query).to_arrow_table().combine_chunks()
                    ids = pa.concat_arrays(found["ids"].chunks)
                    sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
                    self.words.add([group[i] for i in found["word"].to_pylist()], sizes, ids.flatten().to_numpy())

    def learn(self, chunks: set[str]) -> None:
        if len(self.known.index) > KEPT_CHUNKS:
            self.words, self.known = IdLists(), IdLists()
        new = [chunk for chunk in chunks if chunk not in self.known.index]
        split = list(map(self.pattern.findall, new))
        self.learn_words(set(chain.from_iterable(split)))
        sizes, ids = self.words.get(chain.from_iterable(split))
        self.known.add(new, sums_of(sizes, map(len, split)), ids)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text."""
        cut = list(map(self.chunks, texts))
        self.learn(set(chain.from_iterable(cut)))
        sizes, ids = self.known.get(chain.from_iterable(cut))
        bounds = np.cumsum([0, *sums_of(sizes, map(len, cut))])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], text: str, name: str) -> Iterator[pa.RecordBatch]:
    known = ChunkIds(ranks)
    for batch in batches:
        for part in slices(batch, text, SLICE_CHARS):
            ids = known.encode([t or "" for t in part[text].to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, name])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], ids: str, name: str) -> Iterator[pa.RecordBatch]:
    con = connect(ranks, with_merges=False)
    for batch in batches:
        for part in slices(batch, ids, SLICE_CHARS // 2):
            con.register("encoded", pa.table({"row": np.arange(len(part)), "ids": part[ids]}))
            out = [b""] * len(part)
            for row, piece in con.execute(DECODE).fetchall():
                out[row] = as_bytes(piece)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*part.schema.names, name])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add ``name``: the token ids of ``text``, without special tokens; NULL is encoded as empty text.

    A column ``name`` that exists already is replaced. Each match of the split
    pattern is a word of its own, and every distinct word of a task is merged once.
    """
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema, T.StructField(name, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(lambda batches: encode_batches(batches, ranks, text, name), schema)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes that the token ids stand for, empty for NULL or no ids; ids outside the vocabulary give none."""
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema, T.StructField(name, T.BinaryType())])
    return docs.mapInArrow(lambda batches: decode_batches(batches, ranks, ids, name), schema)


def digest_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in decode_batches(encode_batches(batches, ranks, "text", "_ids"), ranks, "_ids", "_decoded"):
        written = pc.binary_join(batch["_ids"].cast(pa.list_(pa.string())), " ")
        ids = [hashlib.sha256(row.as_buffer()).hexdigest() for row in written]
        decoded = [hashlib.sha256(row).hexdigest() for row in batch["_decoded"].to_pylist()]
        others = [name for name in batch.schema.names if name not in ("text", "_ids", "_decoded")]
        columns = [*map(batch.column, others), pc.list_value_length(batch["_ids"]).cast(pa.int64()), pa.array(ids), pa.array(decoded)]
        yield pa.RecordBatch.from_arrays(columns, [*others, *DIGESTS])


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode ``text``, decode the ids, and describe both: the other columns with ``n_tokens``,
    ``ids_sha256`` (of the decimal ids, joined by spaces) and ``decoded_sha256``.

    Both steps share a worker, and only the digests leave it.
    """
    kept = [field for field in docs.schema if field.name not in ("text", *DIGESTS)]
    types = (T.LongType(), T.StringType(), T.StringType())
    schema = T.StructType([*kept, *map(T.StructField, DIGESTS, types)])
    given = docs.select(*[field.name for field in kept], "text")
    return given.mapInArrow(lambda batches: digest_batches(batches, ranks), schema)
