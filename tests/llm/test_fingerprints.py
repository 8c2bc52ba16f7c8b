"""Fingerprints: equal texts, edits, order, and the next document across ranges of ids."""

import hashlib
import random

from procura.llm import fingerprints


def test_likeness_follows_edits_and_order(spark):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    base = [word() for _ in range(600)]
    edited = [w if rnd.random() > 0.03 else word() for w in base]
    blocks = [base[i:i + 30] for i in range(0, 600, 30)]
    rnd.shuffle(blocks)
    texts = [base, edited, base[:300] + [word() for _ in range(300)], sum(blocks, []), [word() for _ in range(600)]]
    df = spark.createDataFrame([(i, " ".join(t), " ".join(base)) for i, t in enumerate(texts)], "doc_id long, text string, base string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "text", "a"), "base", "b")
    near = {r[0]: r[1] for r in df.select("doc_id", fingerprints.likeness(df["a"], df["b"])).collect()}
    assert near[0] == 1 and near[1] > 0.85 and 0.3 < near[2] < 0.7 and near[4] == 0
    assert near[3] < near[1]  # the same words in another order


def test_repeated_kmers_count(spark):
    rows = [(0, "a b c " * 5), (1, "a b c " * 50), (2, " a  b\nc " * 5), (3, None), (4, " "), (5, "a"), (6, "the " * 30_000)]
    df = fingerprints.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text", "f")
    f = {r.doc_id: r.f for r in df.collect()}
    assert f[0] == f[2] and f[0] != f[1] and f[3] == f[4] == "" and len(f[5]) == 8 and len(f[6].split()) == 64


def test_edited_texts(spark, sf_small, odd_dir, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BITS", 4)
    for folder in (sf_small, odd_dir):
        rows = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
        got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, folder).collect()}
        assert len(got) == len(rows)
        for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert 0 <= got[i].near_edited <= 1 and (text != edited or got[i].near_edited == 1)
        long = [r for r in got.values() if r.n_chars > 2000]
        assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)
