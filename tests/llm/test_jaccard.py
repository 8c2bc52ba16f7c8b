"""Similar documents against a brute-force comparison of all pairs."""

import random

import pytest

import brute_force
from procura.llm import jaccard

SCHEMA = "doc_id long, text string, node string, grp int"


def rows_of(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in df.collect()}


def made_up_texts(n=300, seed=1):
    """Random words, exact copies, near copies on both sides of the threshold, and odd texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeé", k=rnd.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rnd.choice([1, 3, 4, 5, 6, 9, 40, 200]))) for _ in range(n // 3)]
    while len(texts) < n - 5:
        words = rnd.choice(texts[:20] + texts).split()
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = word()
        texts.append(rnd.choice(["  ", "\n", "\t "]).join(words))
    return texts + [None, "", " \n", "one two three four", "ONE two THREE four"]


def test_matches_all_pairs(spark):
    rows = [(7 * i - 50, t) for i, t in enumerate(made_up_texts())]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    assert rows_of(jaccard.similar_documents(df)) == brute_force.similar(rows)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MEMBERS", 16)
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rnd.randint(0, 5)):
            words[rnd.randrange(100)] = f"x{rnd.random()}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert rows_of(jaccard.similar_documents(df)) == brute_force.similar(rows)


def test_empty_table_and_repeated_rows(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = jaccard.similar_documents(spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "z")], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 1, 1, 1), (1, 1, 1, 1), (None, 1, None, 0)]


def test_repeated_rows_and_null_ids_keep_their_links(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join(words[:-1] + ["x"]), " ".join(f"z{i}" for i in range(60))
    rows = [(5, text)] * 400 + [(None, near), (5, other), (3, other + " y"), (None, None)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted({(str(r.doc_id), r.n_shingles, str(r.component_id), r.n_links) for r in got}) == [
        ("3", 57, "3", 1), ("5", 56, "3", 1), ("5", 56, "5", 400), ("None", 0, "None", 0), ("None", 56, "5", 400)]
    assert len(got) == len(rows)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_all_pairs_of_the_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    if len({i for i, _ in rows}) == len(rows):
        assert rows_of(jaccard.document_similarity(spark, path)) == brute_force.similar(rows)
