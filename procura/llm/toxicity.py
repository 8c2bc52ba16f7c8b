"""Toxicity: a linear-chain conditional random field tags toxic words, its marginals score documents.

Labels are known for documents, not for words.  Words and word beginnings that
are far more frequent in toxic documents than in others label the words of the
toxic ones; all words of the others count as harmless.  On these labelled
words the random field learns a weight for each of those features and for
moving between the two tags.

In a text, forward and backward sums give every word with a feature the
probability of being toxic.  The stretches between such words are powers of
one matrix, so the work follows the conspicuous words and not the length.
The expected number of toxic words, the most certain one and the length of the
text make the document's score, by a logistic regression on the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.text import Words, mix, saved, slices, span_hashes

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 12_000
#: Features of the model, at most, and how often a feature occurs in toxic documents at least.
FEATURES, LEAST_DOCUMENTS = 4096, 3
#: Times that a feature is more frequent in toxic documents than in others, at least.
RATIO = 8.0
#: Bytes of a word's beginnings that are features besides the whole word.
BEGINNINGS = (4, 5, 6)
#: Words on each side of a conspicuous word that training looks at, and how many such places a document gives at most.
AROUND = 3
#: Powers of the background matrix kept; by then it has converged.
POWERS = 1024


def _features(words: Words) -> np.ndarray:
    """Hashes of each word's features, one row per word: the whole word and its beginnings (0: too short)."""
    found = [mix(words.hashes(lower=True) ^ np.uint64(1))]
    for size in BEGINNINGS:
        begin = span_hashes(words.data, words.starts, np.minimum(words.ends, words.starts + size), lower=True)
        found.append(np.where(words.ends - words.starts > size, mix(begin + np.uint64(size)), np.uint64(0)))
    return np.stack(found, 1)


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The number of each feature in the sorted ``vocabulary``, or its length where it isn't there."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1) if len(vocabulary) else np.zeros(hashes.shape, int)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary)) if len(vocabulary) else at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: in how many toxic and other documents each feature occurs."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), letters=True)
        features, toxic = _features(words), batch.column("toxic").to_numpy() == 1
        own = [np.unique(features[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        every = np.concatenate([np.zeros(0, np.uint64), *own])
        marks = np.repeat(toxic, [len(x) for x in own])
        distinct, back = np.unique(every, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), pa.array(np.bincount(back, marks, len(distinct)).astype(np.int64)),
             pa.array(np.bincount(back, ~marks, len(distinct)).astype(np.int64))], ["feature", "toxic", "other"])


def _places(vocabulary: np.ndarray):
    """A task's function: feature numbers around the conspicuous words of labelled documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), letters=True)
            known = _known(_features(words), vocabulary).astype(np.int16)
            toxic, rows = batch.column("toxic").to_numpy() == 1, []
            for doc, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                padded = np.full((b - a + 2 * AROUND, known.shape[1]), len(vocabulary), np.int16)
                padded[AROUND:len(padded) - AROUND] = known[a:b]
                for at in np.flatnonzero((known[a:b] < len(vocabulary)).any(1)):
                    rows.append((bool(toxic[doc]), padded[at:at + 2 * AROUND + 1].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["toxic", "around"])
    return run


def _train(around: np.ndarray, toxic: np.ndarray, times: np.ndarray, size: int, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features, then the bias; and the log weights of the four moves between tags.

    ``around`` has the feature numbers of the words at each kind of place, which occurs ``times``.  Climbs the
    conditional likelihood of the tags, with forward and backward sums.
    """
    tags = ((around < size).any(2) & toxic[:, None]).astype(float)
    weights, moves = np.zeros(size + 1), np.array([[0.0, -2.0], [0.0, 0.0]])
    weights[size] = -2.0
    n, (kinds, length) = times.sum(), tags.shape
    seen = np.zeros((2, 2))
    for t in range(1, length):
        for a in (0, 1):
            for b in (0, 1):
                seen[a, b] += times[(tags[:, t - 1] == a) & (tags[:, t] == b)].sum()
    speed = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
    for r in range(1, rounds + 1):
        own = np.append(weights[:size], 0.0)[around].sum(2) + weights[size]
        emit = np.stack((np.ones_like(own), np.exp(np.clip(own, -30, 30))), 2)
        step, ahead, back = np.exp(moves), np.empty((kinds, length, 2)), np.ones((kinds, length, 2))
        for t in range(length):
            x = emit[:, t] * (ahead[:, t - 1] @ step if t else 1.0)
            ahead[:, t] = x / x.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            x = (back[:, t + 1] * emit[:, t + 1]) @ step.T
            back[:, t] = x / x.sum(1, keepdims=True)
        both = ahead * back
        chance = both[:, :, 1] / both.sum(2)
        expected = np.zeros((2, 2))
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] * step * (emit[:, t] * back[:, t])[:, None, :]
            expected += (pair * (times / pair.sum((1, 2)))[:, None, None]).sum(0)
        error = (tags - chance) * times[:, None]
        slope = np.bincount(around.ravel(), np.repeat(error.ravel(), around.shape[2]), size + 1)
        slope[size] = error.sum()
        for x, g, (m, v) in ((weights, slope / n - 1e-4 * weights, speed[0]), (moves, (seen - expected) / n, speed[1])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.1 * (m / (1 - 0.9 ** r)) / (np.sqrt(v / (1 - 0.99 ** r)) + 1e-8)
    return weights, moves


def _tagged(model: dict, column: pa.Array) -> tuple:
    """Words, their texts, the numbers of the conspicuous ones and each one's chance of being toxic."""
    words = Words(column, letters=True)
    known = _known(_features(words), model["vocabulary"])
    size, weights = len(model["vocabulary"]), model["weights"]
    found = np.flatnonzero((known < size).any(1))
    doc = np.searchsorted(words.first, found, "right") - 1
    emit = np.exp(np.clip(np.append(weights[:size], 0.0)[known[found]].sum(1) + weights[size], -30, 30))
    step = np.exp(model["moves"])
    # Background words in a row, as normalised powers of their matrix.
    plain, between = step * np.array([1.0, np.exp(weights[size])]), np.empty((POWERS, 2, 2))
    between[0] = np.eye(2)
    for k in range(1, POWERS):
        x = between[k - 1] @ plain
        between[k] = x / x.sum()
    count = np.bincount(doc, minlength=len(words.first) - 1)
    begin = np.cumsum(count) - count
    rank = np.arange(len(found)) - begin[doc]
    first, last = rank == 0, rank == count[doc] - 1
    before = np.where(first, found - words.first[doc], np.diff(found, prepend=0) - 1)
    after = np.where(last, words.first[doc + 1] - found - 1, np.diff(found, append=0) - 1)
    before, after = np.minimum(before, POWERS - 1), np.minimum(after, POWERS - 1)
    ahead, back = np.empty((len(found), 2)), np.empty((len(found), 2))
    order = np.argsort(rank, kind="stable")
    cuts = np.searchsorted(rank[order], np.arange(int(rank.max()) + 2 if len(rank) else 1))
    for k in range(len(cuts) - 1):  # the k-th conspicuous word of every text at once
        i = order[cuts[k]:cuts[k + 1]]
        start = ahead[i - 1] if k else np.tile([1.0, 0.0], (len(i), 1))
        x = np.einsum("ij,ijk->ik", start, between[before[i]]) @ step
        x[:, 1] *= emit[i]
        ahead[i] = x / x.sum(1, keepdims=True)
    for k in range(len(cuts) - 2, -1, -1):
        i = order[cuts[k]:cuts[k + 1]]
        x, more = np.ones((len(i), 2)), i[~last[i]]
        x[~last[i]] = (back[more + 1] * np.stack((np.ones(len(more)), emit[more + 1]), 1)) @ step.T
        x = np.einsum("ijk,ik->ij", between[after[i]], x)
        back[i] = x / x.sum(1, keepdims=True)
    both = ahead * back
    return words, doc, found, both[:, 1] / both.sum(1)


def _summary(words: Words, doc: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Each text's inputs of the regression: one, expected toxic words, the most certain one, length."""
    n = len(words.first) - 1
    most = np.zeros(n)
    np.maximum.at(most, doc, chance)
    return np.stack((np.ones(n), np.log1p(np.bincount(doc, chance, n)), most, np.log1p(np.diff(words.first)) / 10), 1)


def _summaries(model: dict):
    """A task's function: the regression's inputs for labelled documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, doc, _, chance = _tagged(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, _summary(words, doc, chance).T[1:])],
                                             ["toxic", "expected", "most", "length"])
    return run


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty that keeps separable data finite."""
    b, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        change = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ b)
        b += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return b


def fit(documents: DataFrame, labels: DataFrame) -> dict:
    """A model from the texts of ``documents`` and the 0/1 column ``toxic`` of ``labels`` with the same ``doc_id``.

    Takes ``SAMPLE`` labelled documents at most, those with the smallest hashed
    ids.  Without toxic ones it has no features and scores every text alike.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    rows = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
                 .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = ((F.col("t") + 0.5) / (totals.get(1, 0) + 1)) / ((F.col("o") + 0.5) / (totals.get(0, 0) + 1))
    features = (rows.mapInArrow(_count, "feature long, toxic long, other long").groupBy("feature")
                .agg(F.sum("toxic").alias("t"), F.sum("other").alias("o")).where((F.col("t") >= LEAST_DOCUMENTS) & (F.col("feature") != 0))
                .withColumn("ratio", share).where(F.col("ratio") >= RATIO)
                .orderBy(F.desc(F.col("t") * F.log("ratio")), "feature").limit(FEATURES).select("feature").collect())
    vocabulary = np.sort(np.array([r["feature"] for r in features], np.int64).view(np.uint64))
    size = len(vocabulary)
    weights, moves = np.append(np.zeros(size), -2.0), np.zeros((2, 2))
    if size:
        # Most places look alike, one conspicuous word among others, so all of them are a short list with counts.
        places = (rows.mapInArrow(_places(vocabulary), "toxic boolean, around binary").groupBy("toxic", "around")
                  .agg(F.count(F.lit(1)).alias("times")).orderBy("toxic", "around").toPandas())
        around = np.frombuffer(b"".join(map(bytes, places["around"])), np.int16).reshape(len(places), 2 * AROUND + 1, -1).astype(np.int64)
        weights, moves = _train(around, places["toxic"].to_numpy(bool), places["times"].to_numpy(float), size)
    model = {"vocabulary": vocabulary, "weights": weights, "moves": moves}
    known = rows.mapInArrow(_summaries(model), "toxic int, expected double, most double, length double").toPandas()
    x = np.column_stack((np.ones(len(known)), known[["expected", "most", "length"]].to_numpy(float)))
    return model | {"regression": _regression(x, known["toxic"].to_numpy(float)) if len(known) else np.zeros(4)}


def _score(model: dict, words: Words, doc: np.ndarray, chance: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_summary(words, doc, chance) @ model["regression"], -30, 30)))


def _under(model: dict, limit: float):
    """A task's function: the rows whose texts score less than ``limit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, doc, _, chance = _tagged(model, batch.column("text"))
            yield batch.filter(pa.array(_score(model, words, doc, chance) < limit))
    return run


def without_toxic(documents: DataFrame, model: dict, limit: float = 0.7) -> DataFrame:
    """The rows of ``documents`` whose own text scores less than ``limit``, whatever their ids; all columns stay."""
    return documents.mapInArrow(_under(model, limit), documents.schema)


def _scores(model: dict):
    """A task's function: each document's score and its toxic words' places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, doc, found, chance = _tagged(model, batch.column("text"))
            score = _score(model, words, doc, chance)
            sure = chance >= 0.5
            points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))  # code points before each byte
            base, at = points[words.offsets[:-1]][doc[sure]], found[sure]
            spans = pa.StructArray.from_arrays([pa.array(points[words.starts[at]] - base), pa.array(points[words.ends[at]] - base),
                                                pa.array(chance[sure])], ["start", "end", "chance"])
            ends = np.concatenate(([0], np.cumsum(np.bincount(doc[sure], minlength=batch.num_rows)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), spans)],
                                             ["doc_id", "score", "toxic_words"])
    return run


def toxic_scores(documents: DataFrame, model: dict) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``score`` (0 to 1) and ``toxic_words``, the offending places.

    Places are code points from 0, end exclusive, with the chance that the
    word is toxic, for chances of one half or more.  Null and empty texts have
    a score as well: that of a text without any toxic word.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scores(model), "doc_id long, score double, "
                                           "toxic_words array<struct<start:bigint,end:bigint,chance:double>>")


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from training: a third of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the folder's ``documents``, learnt from two thirds of its ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    return (toxic_scores(documents, fit(documents, labels))
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_words"))
