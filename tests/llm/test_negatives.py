"""Hard negatives against a full comparison."""

import math

import numpy as np
import pytest

from procura.llm import negatives


def all_negatives(rows, anchors, percent=(30, 90)):
    good = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
                   if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)})
    ids, labels, vectors = np.array([r[0] for r in good]), np.array([r[1] for r in good]), np.array([r[2] for r in good])
    out = []
    for i, label, vector in good:
        if i not in anchors:
            continue
        scores = vectors @ np.array(vector)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != i]
        others = [n for n in order if labels[n] != label]
        for p in [n for n in order if labels[n] == label][:5]:
            fit = [n for n in others if percent[0] * scores[p] <= 100 * scores[n] <= percent[1] * scores[p]][:10]
            out += [(i, int(ids[p]), r, int(ids[n]), int(scores[p]), int(scores[n])) for r, n in enumerate(fit, 1)]
    return sorted(out)


def found(spark, rows, every, **parameters):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, tile string").repartition(3)
    return sorted(map(tuple, negatives.hard_negatives(df, df.where(f"vec_id % {every} = 0"), **parameters).collect()))


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 100, "LEAF": 8, "PACK": 7, "SAMPLE": 500}])
def test_clusters_copies_and_odd_vectors(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(negatives, name, value)
    rnd = np.random.default_rng(4)
    centres = rnd.standard_normal((12, 8)) / 3
    rows = [(i, (centres[i % 12] + rnd.standard_normal(8) / 10).astype(np.float32).tolist(), int(rnd.integers(4))) for i in range(1200)]
    rows += [(5000 + i, rows[3][1], i % 2) for i in range(300)] + rows[:5]
    odd = [(6000, None, 1), (6020, [None] + [1.0] * 7, 1), (6040, [float("nan")] * 8, 1), (6060, [1.0] * 8, None), (6080, [0.0] * 8, 2), (6100, [-9.0] * 8, 7)]
    anchors = {r[0] for r in rows + odd if r[0] % 20 == 0}
    assert found(spark, rows + odd, 20) == all_negatives(rows + odd, anchors)
    assert found(spark, rows, 100, percent=(80, 99)) == all_negatives(rows, {a for a in anchors if a % 100 == 0}, (80, 99))


def test_few_rows(spark):
    assert found(spark, [], 1) == found(spark, [(1, [1.0, 2.0], 1)], 1) == []
    three = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, [0.5, 1.0], 2)]
    assert found(spark, three, 1) == all_negatives(three, {1, 2, 3}) != []


def test_tables(spark, odd_dir):
    for folder in (odd_dir, odd_dir.replace("odd", "sf0.1")):
        df = spark.read.parquet(f"{folder}/embeddings.parquet")
        rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
        result = negatives.hard_negatives(df, df.where("vec_id % 100 = 0")).collect()
        assert sorted(map(tuple, result)) == all_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 100 == 0})
