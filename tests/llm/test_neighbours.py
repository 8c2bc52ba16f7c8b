"""Nearest neighbours against a full comparison."""

import math
import random

import numpy as np

from procura.llm import neighbours


def all_nearest(rows, k=5):
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(good))
    unit = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    return {int(q): {int(i): float(s) for i, s in zip(ids, unit @ unit[n]) if i != q} for n, q in enumerate(ids)}


def recall(found, wanted, k=5):
    hits = total = 0
    for q, scores in wanted.items():
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, min(k, len(scores)) + 1))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        least = sorted(scores.values(), reverse=True)[:k]
        hits += sum(r.score >= least[-1] - 1e-9 for r in own)
        total += len(least)
    return hits / total


def test_small_cells_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 100)
    rnd = np.random.default_rng(1)
    centres = rnd.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.3 * rnd.standard_normal(16)).astype(np.float32).tolist()) for i in range(2000)]
    rows += [(3000 + i, rows[0][1]) for i in range(50)]
    bad = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] + [1.0] * 15), (5004, [float("inf")] + [1.0] * 15)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows + bad], "vec_id long, embedding array<float>, cell string")
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()
    wanted = {q: s for q, s in all_nearest(rows).items() if q % 20 == 0}
    assert {r.query_id for r in found} == set(wanted) and recall(found, wanted) >= 0.95
    ties = sorted((r for r in found if r.query_id == 3000), key=lambda r: r.rank)
    assert [r.vec_id for r in ties] == [0, 3001, 3002, 3003, 3004]


def test_tables(spark, odd_dir):
    for folder in (odd_dir, odd_dir.replace("odd", "sf0.1")):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").distinct().collect()]
        wanted = {q: s for q, s in all_nearest(rows).items() if q % 50 == 0}
        assert recall(neighbours.embedding_neighbours(spark, folder).collect(), wanted) >= 0.95
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, empty).count() == 0
