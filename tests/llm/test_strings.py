"""Repeated strings against a brute-force search of all strings."""

import hashlib
import random

import brute_force
from procura.llm import strings


def summary(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in df.collect()}


def test_matches_all_strings(spark):
    rnd = random.Random(11)
    letters = lambda n: "".join(rnd.choices("abé \n", k=n))
    shared = [letters(400) for _ in range(4)] + ["ab" * 150, "x" * 300]
    rows = [(5, None), (6, ""), (7, "x" * 99), (8, "x" * 100), (9, "A line that its text says again and again, with blanks.\n" * 9)]
    for i in range(150):
        parts = []
        for _ in range(rnd.randint(0, 4)):
            source, a = rnd.choice(shared), rnd.randrange(300)
            parts += [source[a:a + rnd.randint(1, 300)], letters(rnd.choice([0, 1, 50]))]
        rows.append((10 + 3 * i, "".join(parts)))
    rnd.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, at int").repartition(6)
        assert summary(strings.without_repeated_strings(df)) == brute_force.without_repeated_bytes(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert strings.without_repeated_strings(df.limit(0)).count() == 0


def test_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in strings.repeated_string_summary(spark, folder).collect()}
        assert got == brute_force.without_repeated_bytes(rows)


def test_repeated_rows_and_unlike_rows_with_one_id(spark):
    text = "".join(random.Random(1).choices("abcdefgh ", k=229))
    line = text[:120]
    rows = [(1, text), (1, text), (2, "x" + text), (2, "unlike " * 3), (3, line + "-" + line), (3, line + "-" + line), (4, "".join(random.Random(2).choices("ijklmn", k=150)) * 2)]
    rows += [(4, rows[-1][1])] * 20
    for size in (2, 1000):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
            got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in strings.without_repeated_strings(df).collect())
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert got == [(1, 229, 0)] * 2 + [(2, 21, 0), (2, 230, 229)] + [(3, 241, 240)] * 2 + [(4, 300, 150)] * 21
