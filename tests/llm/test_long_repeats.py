"""Long repeats where very many texts share one passage."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from waymark.llm import long_repeats


def test_a_passage_in_many_texts_is_dealt_out_and_goes_everywhere(spark, monkeypatch):
    monkeypatch.setattr(long_repeats, "SLICE_STRETCHES", 3)
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, edges = letters(700), [letters(90) for _ in range(4)]
    texts = [letters(300) + rng.choice(edges) + passage + rng.choice(edges) + letters(300) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in long_repeats.remove_long_repeats(docs).collect()}
    size = long_repeats.LENGTH
    seen = Counter(text[i : i + size] for text in texts for i in range(len(text) - size + 1))
    for i, text in enumerate(texts):
        gone = {k for at in range(len(text) - size + 1) if seen[text[at : at + size]] > 1 for k in range(at, at + size)}
        assert bytes(found[i].kept).decode() == "".join(c for k, c in enumerate(text) if k not in gone)


def test_places_are_sent_only_for_stretches_cut_into_slices():
    text = "".join(random.Random(6).choices("abcdefgh ", k=900))
    wanted = [{"anchor": n, "content": n, "starts": 50, "at": 100 * n, "slices": n} for n in (1, 3)]
    batch = pa.RecordBatch.from_pylist([{"text": text, "wanted": wanted}])
    rows = [row for out in long_repeats.hash_suffixes(iter([batch])) for row in out.to_pylist()]
    assert [(len(r["keys"]), r["places"]) for r in rows if r["anchor"] == 1] == [(50, [])]
    assert sorted(p for r in rows if r["anchor"] == 3 for p in r["places"]) == list(range(50))


def test_the_index_holds_one_batch_and_one_slice(monkeypatch):
    held = []

    class Watched(long_repeats.SuffixLevels):
        def add(self, keys, places):
            found = super().add(keys, places)
            held.append(sum(len(known) for known, _ in self.levels))
            return found

    monkeypatch.setattr(long_repeats, "SuffixLevels", Watched)
    # Each batch ends inside an anchor that the next one goes on with.
    batches = []
    for n in range(20):
        anchors = pa.array(np.repeat([n, n + 1], 5))
        keys = pa.array([[n * 1000 + row * 10 + k for k in range(10)] for row in range(10)], pa.list_(pa.int64()))
        places = pa.array([list(range(10))] * 10, pa.list_(pa.int32()))
        columns = [anchors, pa.array(range(10)), pa.array([10] * 10, pa.int32()), pa.array([0] * 10), keys, places]
        batches.append(pa.RecordBatch.from_arrays(columns, ["anchor", "content", "starts", "slice", "keys", "places"]))
    assert list(long_repeats.match_stretches(iter(batches))) == []
    assert max(held) <= 150
