"""The corpus operators against brute force on small invented texts, odd rows included."""

import hashlib
import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from waymark.llm import bpe, fingerprint, line_dedup, long_repeats, minhash, mixing, quality, sharding, url_filter, vector_search
from waymark.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, source string, kept string"


def invented(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("ash birch cedar elm fir holly larch maple oak pine".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = invented(1, 200)
    near = base.replace(base.split()[100], "other", 1)
    texts = [base, near, base, None, "", " \t ", "two words", "TWO  words", invented(2, 900), "x" * 3000 + " é日本\x00", "  \n\n a  b"]
    texts += [invented(3, 30) + "\n" + base[:600], invented(4, 5)]
    rows = [(i, t, [None, "b", "a"][i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_tokens_equal_those_of_the_tokeniser_library(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, ranks)
    found = by_id(bpe.decode_ids(encoded, ranks))
    for i, text in texts_of(docs).items():
        assert list(found[i].token_ids) == known.encode_ordinary(text)
        assert bytes(found[i].decoded) == text.encode()
    assert bpe.token_digests(docs.limit(0), ranks).count() == 0


def test_mix_meets_every_target_and_repeats_itself(docs):
    found = by_id(mixing.plan_mix(docs).select("document.doc_id", "document.source", "size", "source_size", "target", "taken"))
    again = by_id(mixing.plan_mix(docs.repartition(5)).select("document.doc_id", "taken"))
    assert all(found[i].taken == again[i].taken <= 2 * found[i].size for i in found)
    total = sum(r.size for r in found.values())
    assert abs(sum({r.source: r.target for r in found.values()}.values()) - 1.5 * total) < 1e-6
    for source in ("a", "b", None):
        rows = [r for r in found.values() if r.source == source]
        assert sum(r.taken for r in rows) == int(rows[0].target + 1e-9)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == sum(r.taken for r in found.values())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixing_takes_what_is_planned_of_documents_with_equal_or_no_keys(spark):
    rows = [(None if i % 4 == 0 else i // 6, f"{i} " * (i % 7), "ab"[i % 2], "extra") for i in range(90)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    planned = mixing.plan_mix(docs).groupBy("document.source", "document.doc_id").agg(F.sum("taken").alias("n")).filter("n > 0")
    words = F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    mixed = mixing.mix_documents(docs).groupBy("source", "doc_id").agg(words)
    assert sorted(map(repr, map(tuple, mixed.collect()))) == sorted(map(repr, map(tuple, planned.collect())))


def test_mixing_moves_no_texts(docs):
    plan = mixing.mix_documents(docs)._jdf.queryExecution().executedPlan().toString()
    # Only documents at the end of a source's budget are dealt out by a key.
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_texts_under_the_limit_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng, texts = random.Random(5), []
    for i in range(40):
        words = invented(7, 200).split()
        for k, place in enumerate(rng.sample(range(200), 6)):
            words[place] = f"own{i}x{k}"
        texts.append(" ".join(words))
    texts.append(texts[20].replace("own20x0", "other"))
    docs = spark.createDataFrame([(i, t, "a", "extra") for i, t in enumerate(texts)], DOCS)
    seen, confirmed = [], minhash.confirmed

    def count(pairs, given):
        seen.append(pairs.count())
        return confirmed(pairs, given)

    monkeypatch.setattr(minhash, "confirmed", count)
    found = by_id(minhash.near_duplicates(docs))
    sets = shingle_sets(pa.array(texts))
    like = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    linked = [(a, b) for b in range(len(texts)) for a in range(b) if like(sets[a], sets[b]) >= 0.75]
    assert (20, 40) in linked and sum(seen) <= 4 * len(linked)
    assert all(found[a].component_id == found[b].component_id for a, b in linked)
    assert found[40].component_id == 20 or len(linked) > 1


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 900, n).astype(np.uint64)) for n in (0, 1, 5, 80, 400, 3000)]
    sketches = minhash.parity_sketches(sets)
    for a, x in zip(sets, sketches):
        for b, y in zip(sets, sketches):
            assert sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) <= len(np.setxor1d(a, b))


def test_near_copies_are_found_by_their_full_sets(docs):
    found = by_id(minhash.near_duplicates(docs))
    assert [found[i].component_id for i in range(13)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10, 11, 12]
    assert [found[i].n_shingles for i in (3, 4, 5, 6, 10)] == [0, 0, 0, 1, 1]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_the_overlap():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.concatenate((common, rng.integers(0, 2**63, 50).astype(np.uint64))) for _ in range(40)]
    signed = minhash.super_minhash(sets)
    assert np.isfinite(signed).all()
    equal = np.mean([(signed[i] == signed[j]).mean() for i in range(40) for j in range(i)])
    assert abs(equal - 300 / 400) < 0.03


def test_similar_lines_stay_once(spark):
    line = "The old mill by the river opens at 9 in the summer months of every single year"
    rows = [(1, f"{line}\nshort"), (2, f"first\n{line.replace('9', '10')}\nshort"), (3, line.upper()), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(line_dedup.remove_repeated_lines(docs))
    assert [found[i].text for i in range(1, 6)] == [f"{line}\nshort", "first\nshort", "", None, ""]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_small_edit_distance_meet():
    rng = random.Random(7)
    lines = []
    for size in list(range(5, 45, 2)) * 5:
        words = invented(rng.random(), size).split()
        lines.append(" ".join(words))
        words[rng.randrange(size)] = "other"
        lines.append(" ".join(words))
        typos = list(lines[-2])
        for at in rng.sample(range(len(typos)), max(len(typos) // 25, 1)):
            typos[at] = "#"
        lines.append("".join(typos))
    pairs = duckdb.sql(
        """WITH l AS (SELECT unnest($lines) AS t, generate_subscripts($lines, 1) - 1 AS i)
        SELECT a.i, b.i FROM l a JOIN l b ON a.i < b.i AND abs(length(a.t) - length(b.t)) <= 0.1 * length(a.t) + 1
        WHERE levenshtein(a.t, b.t) <= floor(greatest(length(a.t), length(b.t)) * 0.1)""",
        params={"lines": lines},
    ).fetchall()
    found, sketches = line_dedup.line_buckets(pa.array(lines))
    buckets = list(map(set, found.to_pylist()))
    found = sum(not buckets[a].isdisjoint(buckets[b]) for a, b in pairs)
    assert len(pairs) > 200 and found >= 0.98 * len(pairs)
    bits = [[s[i].as_py() for i in range(len(lines))] for s in sketches]
    apart = [min(((s[a] ^ s[b]) & ((1 << 64) - 1)).bit_count() for s in bits if None not in (s[a], s[b])) for a, b in pairs]
    assert sum(d <= line_dedup.SKETCH_DISTANCE for d in apart) >= 0.98 * len(pairs)


def test_a_changed_word_leaves_a_line_a_copy(spark):
    lines = [invented(seed, 20) for seed in range(20, 60)]
    changed = [" ".join([*line.split()[:9], "other", *line.split()[10:]]) for line in lines]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    found = by_id(line_dedup.remove_repeated_lines(docs))
    assert found[1].text == "\n".join(lines) and found[2].text == ""


def test_pairs_of_lines_and_their_texts_are_not_gathered_in_one_place(spark):
    line = invented(3, 20)
    docs = spark.createDataFrame([(1, line), (2, line + " again"), (3, invented(4, 20))], "doc long, text string")
    schema = "doc long, line_no long, id long, length int, buckets array<int>, short long, long long"
    lines = docs.mapInArrow(lambda batches: line_dedup.find_lines(batches, True), schema)
    lines = lines.selectExpr("id", "struct(doc, line_no, length, buckets, short, long) as first")
    a, b, c = [r.id for r in lines.orderBy("first.doc").collect()]
    found = line_dedup.alike(spark.createDataFrame([(a, b), (a, c)], "a long, b long"), lines, docs)
    assert [(r.a, r.b) for r in found.collect()] == [(a, b)]
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_edits_are_counted_exactly():
    made = random.Random(5)
    for _ in range(300):
        a, b = ("".join(made.choices("abé", k=made.randrange(12))) for _ in "ab")
        edits = duckdb.execute("SELECT levenshtein(translate($1, 'é', 'e'), translate($2, 'é', 'e'))", [a, b]).fetchone()[0]
        assert [line_dedup.within_edits(a, b, k) for k in range(13)] == [k >= edits for k in range(13)]


def test_lines_that_differ_in_their_numbers_stay(spark):
    table = "12 845 7 903 41\n88 16 204 5 9377\n6 731 59 120 2"
    bills = "Bill of 3 May 2019 over 1250 euros\nBill of 28 May 2024 over 97 euros"
    docs = spark.createDataFrame([(1, table), (2, bills)], "doc_id long, text string")
    found = by_id(line_dedup.remove_repeated_lines(docs))
    assert [found[1].text, found[2].text] == [table, bills]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=12) * (1 + i % 7)).tolist()) for i in range(400)] + [(400, None), (401, [float("nan")] * 12), (402, [None] * 12)]
    vectors[17] = (17, vectors[16][1])
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(df, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors[:400]}
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert vector_search.top_products(df.limit(0), F.lit(True)).count() == 0


def test_fingerprints_follow_the_texts(docs):
    found, texts = by_id(fingerprint.compare_edits(docs)), texts_of(docs)
    for i, text in texts.items():
        other = texts[i - 1 if i else len(texts) - 1]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[2].fingerprint and found[1].near_next > 0.8
    assert fingerprint.compare_edits(docs.limit(0)).count() == 0


def test_long_repeats_equal_brute_force(docs):
    found, texts = by_id(long_repeats.remove_long_repeats(docs)), texts_of(docs)
    raw = {i: t.encode() for i, t in texts.items()}
    seen = {}
    for i, t in raw.items():
        for s in range(len(t) - 399):
            seen.setdefault(t[s : s + 400], []).append((i, s))
    gone = {(i, s + k) for places in seen.values() if len(places) > 1 for i, s in places for k in range(400)}
    for i, t in raw.items():
        assert bytes(found[i].kept) == bytes(b for s, b in enumerate(t) if (i, s) not in gone)
    assert long_repeats.remove_long_repeats(docs.limit(0)).count() == 0


def test_quality_keeps_text_like_the_trusted(spark):
    good = [(i, invented(i, 80), "en") for i in range(60)]
    bad = [(100 + i, invented(i, 80).upper().replace(" ", "!! "), "en") for i in range(10)]
    docs = spark.createDataFrame(good + bad + [(200, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    found = by_id(quality.judge_quality(docs, labels))
    assert not any(found[i].keep for i in range(100, 110))
    assert sum(found[i].keep for i in range(60)) >= 57 and found[200].keep
    assert all(r.keep for r in quality.judge_quality(docs, labels.limit(0)).collect())


def test_urls_follow_the_longest_rule_then_the_links(spark):
    link = '<a href="http://bad.org/x">'
    rows = [(1, "http://WWW.example.com/en/1", None), (2, "http://example.com/en/1?q", None), (3, None, None), (4, "no host", None)]
    rows += [(5, "http://bad.org/es/", None), (6, "http://b.net/es/1", ""), (7, "http://friend.org/", link), (8, "http://other.org", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = (*url_filter.RULES, url_filter.Rule("bad.org", "/es/", "block"))
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found[1] == ("www.example.com", "www.example.com/en/", "allow") and found[2][1:] == ("example.com/en/", "block")
    assert found[3] == found[4] == ("", None, "allow")
    assert found[6][1:] == ("net/es/", "block") and found[7][2] == "block" and found[8][2] == "allow"


def test_one_more_shard_takes_records_only_into_itself(spark):
    docs = spark.range(3000).withColumnRenamed("id", "doc_id")
    rows = sharding.shard_records(docs.withColumn("more", sharding.shard_of(F.col("doc_id"), [1] * 5)), "doc_id", [1] * 4).collect()
    assert all(r.more in (r.shard, 4) for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 600 < len(slots) < 900


def test_quality_model_learns_from_every_trusted_document(spark):
    texts = [f"{i:05d}" for i in range(4500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "_id long, text string")
    model = quality.fit(docs, docs.select("_id"))
    known = set(model.grams[quality.ORDER - 1].tolist())
    assert {int.from_bytes(text.encode(), "big") for text in texts} <= known


def test_every_trusted_document_is_learned_from_and_judged_by_a_model_of_others(spark, monkeypatch):
    docs = spark.createDataFrame([(i, invented(i // 2, 40), "en") for i in range(60)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    fit, learned = quality.fit, []

    def watched(rows, trusted_ids):
        learned.append({r._id for r in rows.join(trusted_ids, "_id", "left_semi").collect()})
        return fit(rows, trusted_ids)

    monkeypatch.setattr(quality, "fit", watched)
    found = by_id(quality.judge_quality(docs, labels))
    assert set().union(*learned) == set(range(40)) and sum(map(len, learned)) == 40
    assert all(found[i].perplexity == pytest.approx(found[i + 1].perplexity) for i in range(0, 60, 2))
