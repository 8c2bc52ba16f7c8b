"""Toxicity: marginals against all taggings, held-out accuracy, places, and odd rows."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from procura.llm import toxicity
from procura.llm.text import Words


def test_marginals_match_all_taggings():
    text = "a bad b c bad bad d"
    words = Words(pa.array([text, "", "bad"]), letters=True)
    vocabulary = np.unique(toxicity._features(words)[1, :1])
    moves = np.array([[0.0, -1.5], [0.3, 0.2]])
    model = {"vocabulary": vocabulary, "weights": np.array([2.5, -1.0]), "moves": moves}
    _, doc, found, chance = toxicity._tagged(model, pa.array([text, "", "bad"]))
    own = [1.5 if w == "bad" else -1.0 for w in text.split()]
    total, marked = 0.0, np.zeros(7)
    for tags in itertools.product((0, 1), repeat=7):
        weight = np.exp(sum(o for o, t in zip(own, tags) if t) + sum(moves[a, b] for a, b in zip((0, *tags), tags)))
        total += weight
        marked += weight * np.array(tags)
    assert doc.tolist() == [0, 0, 0, 2] and found.tolist() == [1, 4, 5, 7]
    assert np.allclose(chance[:3], (marked / total)[[1, 4, 5]])


def test_held_out_labels_are_predicted(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.1")
    got = toxicity.document_toxicity(spark, folder)
    assert got.count() == got.select("doc_id").distinct().count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    known = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    n = {(r.toxic, r.predicted): r["count"] for r in known.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] > 0.9 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) < 0.01 * n[0, 0], n
    row = got.where(F.size("toxic_words") > 1).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").first()
    assert all(row.text[x.start:x.end].isalpha() for x in row.toxic_words)


def test_odd_rows(spark, odd_dir):
    got = toxicity.document_toxicity(spark, odd_dir)
    assert got.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert got.where("score is null or not score between 0 and 1").count() == 0
    documents = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "x " * 5000, 1)], "doc_id long, text string, toxic int")
    for labels in ([], [(1, 0)], [(1, 1), (1, None)]):
        model = toxicity.fit(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.toxic_scores(documents, model).count() == 3
        assert toxicity.toxic_scores(documents.limit(0), model).count() == 0


def test_a_toxic_word_behind_many_others_counts(spark):
    """Made-up words: every toxic text has 80 conspicuous ones before the last, which scores by itself afterwards."""
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqr"]
    texts = [(i, " ".join(words) + " zzz", 1) for i in range(60)] + [(100 + i, "some plain words", 0) for i in range(200)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([(i, x) for i, _, x in texts], "doc_id long, toxic int"))
    found = toxicity.toxic_scores(spark.createDataFrame([(1, "plain zzz words")], "doc_id long, text string"), model).first()
    assert [(x.start, x.end) for x in found.toxic_words] == [(6, 9)]
