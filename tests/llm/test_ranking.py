"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from procura.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def all_ranked(docs, items, k=20):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, k=20):
    d = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, item string").repartition(4)
    i = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    return sorted(map(tuple, ranking.ranked_documents(d, i, k).collect()), key=str)


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_DOCS": 50, "CHUNK": 5, "PASS_TERMS": 60}])
def test_made_up_texts(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranking, name, value)
    rnd = random.Random(2)
    pool = [f"w{i}" for i in range(150)] + ["Äpfel", "ÄPFEL", "Ünlü", "x9"]
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=n))
    docs = [(i, text(rnd.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, "same w100 text W101") for i in range(60)] + [(5, "repeated w120")] * 3
    docs += [(None, "w119 w120"), (2000, None), (2001, ""), (2002, "?!"), (2003, "w3 " * 30_000)]
    items = [(i, text(rnd.randint(1, 40))) for i in range(12)] + [(20, " ".join(pool)), (21, "w100 w101 w100"), (21, "w120"), (21, "w120")]
    items += [(22, None), (23, ""), (24, "unheard of"), (None, "w119")]
    assert found(spark, docs, items) == all_ranked(docs, items)
    assert found(spark, docs, items[:4], 1) == all_ranked(docs, items[:4], 1)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a")], []) == found(spark, [], []) == []


def test_tables(spark, odd_dir):
    for folder in (odd_dir, odd_dir.replace("odd", "sf0.001")):
        docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(key, "text").collect()]
                       for t, key in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert sorted(map(tuple, ranking.benchmark_matches(spark, folder).collect()), key=str) == all_ranked(docs, items)
