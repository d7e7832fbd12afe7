"""Mined negatives against all scores, on invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from waymark.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def by_brute_force(rows, anchors):
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows}
    found = []
    for a in anchors:
        vector, label = whole[a]
        scores = sorted((-int(vector @ v), i, other) for i, (v, other) in whole.items() if i != a)
        for score, positive, _ in [row for row in scores if row[2] == label][:5]:
            fits = [(-s, i) for s, i, other in scores if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            found += [(a, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("together, block", [(1, 100), (512, 16384)])
def test_negatives_equal_brute_force(spark, monkeypatch, together, block):
    monkeypatch.setattr(hard_negatives, "TOGETHER", together)
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 9))
    rows = [(i, (centres[i % 6] * 0.5 + rng.normal(size=9) * 0.4).tolist(), int(rng.integers(4))) for i in range(500)]
    rows += [(500 + i, rows[20][1], i % 4) for i in range(60)] + [(600, [0.0] * 9, 9)]
    odd = [(700, None, 1), (710, [float("nan")] * 9, 1), (720, [None] * 9, 1), (730, rows[0][1], None), (None, rows[0][1], 1)]
    df = spark.createDataFrame([(*row, "extra") for row in rows + odd], VECTORS)
    found = hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, [i for i, *_ in rows if i % 10 == 0])
    assert hard_negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_cells_come_by_their_bounds():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-200, 200, (400, 7))
    index = hard_negatives.MultiIndex(vectors, hard_negatives.fit_codebooks(vectors[:50]))
    anchor, last, seen = vectors[3], np.inf, []
    for most, least, rows in index.cells(anchor):
        assert most <= last and (least <= vectors[rows] @ anchor).all() and (vectors[rows] @ anchor <= most).all()
        last, seen = most, seen + rows.tolist()
    assert sorted(seen) == list(range(400))
