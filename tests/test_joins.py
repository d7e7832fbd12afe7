"""Rows chosen by the keys of another table, without moving the others."""

from waymark.operators import joins


def test_rows_are_split_exactly_by_key(spark):
    rows = spark.range(20000).selectExpr("if(id % 1000 = 7, null, id * 7) as k", "id as v")
    # Keys may repeat or be missing.
    keys = spark.range(0, 20000, 3).selectExpr("id * 7 as x").union(spark.range(50).selectExpr("if(id = 9, null, id * 7)"))
    chosen = {v for v in range(20000) if v % 1000 != 7 and (v % 3 == 0 or v < 50)}
    assert sorted(r.v for r in joins.rows_among(rows, "k", keys).collect()) == sorted(chosen)
    rest = joins.rows_not_among(rows, "k", keys)
    assert rest.columns == ["k", "v"] and sorted(r.v for r in rest.collect()) == sorted(set(range(20000)) - chosen)


def test_hardly_any_other_rows_are_moved(spark):
    marked = joins.with_mark(spark.range(100000), "id", spark.range(0, 100000, 100)).filter("_marked").count()
    assert 1000 <= marked < 1100
