"""Mixes against a plain water-filling and word counts by hand."""

import re
from collections import defaultdict

import pytest

from procura.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, target int"


def shares(sizes, weights, total, epochs):
    """Clamps sources one round after the other, as long as any share is above its limit."""
    fixed = {s: 0.0 for s, n in sizes.items() if not n}
    while True:
        open_ = [s for s in sizes if s not in fixed]
        rest = total - sum(fixed.values())
        found = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if found[s] > epochs * sizes[s]]
        if not over:
            return fixed | found
        fixed |= {s: epochs * sizes[s] for s in over}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows():
    """Made-up texts: one large source, small ones, a null source, one without any words, odd texts and ids."""
    out = [(i, "big", "w " * (i % 50 + 1), "clash", 1) for i in range(900)]
    out += [(1000 + i, f"s{i % 7}", "a\tb c\nd " * (i % 9), "clash", 1) for i in range(300)]
    out += [(2000 + i, None, "one two three", None, None) for i in range(40)]
    out += [(3000, "none", None, None, None), (3001, "none", " \n ", None, None), (3002, "long", "x " * 50_000, None, None)]
    return out + [(None, "s1", "no id here", None, None)] * 3 + [(7, "copies", "same row again", None, None)] * 30


@pytest.mark.parametrize("limit", [100_000, 0])
def test_targets_and_words(spark, monkeypatch, limit):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", limit)
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    weights = {r.source: r.weight for r in mixing.cyclic_weights(docs, (5, 2, 1)).collect()}
    order = sorted({r[1] for r in rows()} - {None}) + [None]
    assert weights == {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    sizes = defaultdict(int)
    for r in rows():
        sizes[r[1]] += len(words(r[2]))
    wanted = shares(sizes, weights, 1.5 * sum(sizes.values()), 2)
    found = mixing.mixture(docs, mixing.cyclic_weights(docs, (5, 2, 1)), 1.5, 2, seed=3).collect()
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(r[0]), len(words(r[2]))) for r in rows())
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= (30 if s == "copies" else 1) for s in wanted)


def test_reruns_agree_and_texts_follow(spark):
    docs = spark.createDataFrame([r for r in rows() if r[0] is not None and r[1] != "copies"], SCHEMA)
    weights = mixing.cyclic_weights(docs, (1, 3))
    first = {r.doc_id: r.taken for r in mixing.mixture(docs, weights, seed=1).collect()}
    assert first == {r.doc_id: r.taken for r in mixing.mixture(docs.repartition(9), weights, seed=1).collect()}
    assert first != {r.doc_id: r.taken for r in mixing.mixture(docs, weights, seed=2).collect()}
    texts, count = {r[0]: r[2] for r in rows()}, defaultdict(int)
    for r in mixing.mixed_texts(docs, weights, seed=1).collect():
        assert words(r.text) == words(texts[r.doc_id])[:len(words(r.text))]
        count[r.doc_id] += len(words(r.text))
    assert count == {i: n for i, n in first.items() if n}


def test_more_than_all_sources_may_give(spark):
    docs = spark.createDataFrame([(1, "a", "x y"), (2, "b", "z")], "doc_id long, source string, text string")
    assert {r.doc_id: r.taken for r in mixing.mixture(docs, mixing.cyclic_weights(docs, (1,)), 9, 2).collect()} == {1: 4, 2: 2}


def test_tables(spark, odd_dir):
    for folder in (odd_dir, odd_dir.replace("odd", "sf0.001")):
        found = mixing.document_mixture(spark, folder)
        assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
        total = found.selectExpr("sum(size) s", "sum(taken) t").first()
        assert abs(total.t - 1.5 * total.s) <= 0.001 * total.s
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixture(empty, mixing.cyclic_weights(empty, (5, 2, 1))).count() == 0
