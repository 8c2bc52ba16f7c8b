"""Repeated passages against a brute-force search of all word windows."""

import hashlib
import random

from pyspark.sql import functions as F

import brute_force
from procura.llm import passages


def made_up_texts(n=200, seed=4):
    """Texts cut from a few shared passages, some edited or repetitive, and odd ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeéZ", k=rnd.randint(1, 5)))
    shared = [[word() for _ in range(rnd.choice([60, 130, 400]))] for _ in range(6)] + [["the"] * 150]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rnd.randint(0, 4)):
            source = rnd.choice(shared)
            a = rnd.randrange(len(source))
            words += source[a:a + rnd.randint(1, 200)] + [word() for _ in range(rnd.choice([0, 1, 30]))]
        texts.append(rnd.choice([" ", "\n ", "\t"]).join(words) + rnd.choice(["", " ", "\n"]))
    return texts + [None, "", " ", "x " * 49, "x " * 50]


def summary(df):
    return {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in df.collect()}


def test_matches_all_windows(spark):
    rows = [(3 * i - 90, t) for i, t in enumerate(made_up_texts())]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(7)
    assert summary(passages.without_repeated_passages(df)) == brute_force.without_repeats(rows)


def test_an_anchor_over_many_batches(spark):
    rnd = random.Random(6)
    base = [f"w{i}" for i in range(70)]
    rows = [(i, " ".join([f"a{rnd.randrange(9)}"] + base[rnd.randrange(15):] + [f"b{rnd.randrange(9)}"])) for i in range(400)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        assert summary(passages.without_repeated_passages(df)) == brute_force.without_repeats(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_anchor_of_a_common_passage_fills_a_task(spark, monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", 3200)
    rnd = random.Random(8)
    common, word = [f"w{i}" for i in range(60)], lambda: f"x{rnd.randrange(10**6)}"
    rows = [(i, " ".join([word() for _ in range(45)] + common + [word() for _ in range(45)])) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("row", F.xxhash64("text"))
    dealt = df.mapInArrow(passages._stretches(50, passages._frequent(df, 50)), passages._STRETCH).where("length(edges) > 0")
    assert dealt.groupBy("anchor").sum("n").agg({"sum(n)": "max"}).first()[0] < 2 * 3200
    assert summary(passages.without_repeated_passages(df)) == brute_force.without_repeats(rows)


def test_sources_hold_the_same_words(spark):
    rows = dict(enumerate(made_up_texts(seed=7)))
    found = passages.repeated_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert found
    for r in found:
        words, source = rows[r.doc_id].split(), rows[r.source_id].split()
        assert r.source_id < r.doc_id and r.end - r.start >= 50
        assert words[r.start:r.end] == source[r.source_start:r.source_start + r.end - r.start]


def test_tables_and_empty_table(spark, sf_small, odd_dir):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    for folder in (sf_small, odd_dir):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.repeated_passage_summary(spark, folder).collect()}
        assert got == brute_force.without_repeats(rows)


def test_repeated_rows_and_unlike_rows_with_one_id(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a", 60)), (1, words("a", 60)), (2, words("b", 80)), (2, words("c", 20) + " " + words("a", 60)), (None, words("a", 60))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in passages.without_repeated_passages(df).collect())
    assert got == [("1", 60, 0), ("1", 60, 0), ("2", 80, 0), ("2", 80, 60), ("None", 60, 0)]
    left = sorted((str(r.doc_id), len(r.text.split())) for r in passages.documents_without_repeats(df).collect())
    assert left == [("1", 60), ("1", 60), ("2", 20), ("2", 80), ("None", 60)]
