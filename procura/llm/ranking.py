"""Ranked lexical search: every item's best documents by weighted words.

All documents are searched for each item of a query set.  A task goes through
its documents in blocks.  For an item, a bitmap says which of its terms each
document of the block holds; documents with equal bitmaps form a group.  A
group can't score above the sum of its terms' highest scores in the block, so
groups are worked through from the highest such sum downwards, until it falls
below the score of the last place that is already taken.

Scores are integers, so they don't depend on the order of any sum.  Terms are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.text import Words, saved, slices

#: Terms of the items that are searched for in one pass over the documents, about.
PASS_TERMS = 1_000_000
#: Documents and distinct terms of documents in a block, about; documents scored at a time.
BLOCK_DOCS, BLOCK_TERMS, CHUNK = 16_384, 4_000_000, 256


def _counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of terms; then all terms' texts and hashes.  Terms are runs of letters and digits; A-Z count as a-z."""
    words = Words(column, digits=True)
    n = np.diff(words.first)
    return n, np.repeat(np.arange(len(n)), n), words.hashes(lower=True)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: each item's distinct terms and how often it holds them."""
    for batch in slices(batches, "text"):
        _, of, terms = _counted(batch.column("text"))
        order = np.lexsort((terms, of))
        of, terms = of[order], terms[order]
        new = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (terms[1:] != terms[:-1]))[:len(of)])
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(of[new])), pa.array(terms[new].view(np.int64)),
                                          pa.array(np.diff(np.append(new, len(of))))], ["item", "term", "times"])


def _postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of terms; then for each text and distinct term of the vocabulary: text, term's place, occurrences."""
    n, of, terms = _counted(column)
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[place] == terms
    pairs, times = np.unique(of[known] * len(vocabulary) + place[known], return_counts=True)
    return n, pairs // len(vocabulary), pairs % len(vocabulary), times


def _frequencies(vocabulary: np.ndarray):
    """A task's function: documents per term; after the last term, documents with any term, and all terms with repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        total = np.zeros(size + 2, np.int64)
        for batch in slices(batches, "text"):
            n, _, place, _ = _postings(batch.column("text"), vocabulary)
            total += np.append(np.bincount(place, minlength=size), (np.count_nonzero(n), n.sum()))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])
    return run


class Block:
    """Documents of one task with the terms that items ask for."""

    def __init__(self, parts: list[tuple], size: int, documents: int, length: int):
        self.ids = np.concatenate([p[0] for p in parts])
        self.null = np.concatenate([p[1] for p in parts])
        n = np.concatenate([p[2] for p in parts])
        starts = np.cumsum([0] + [len(p[0]) for p in parts])
        of = np.concatenate([p[3] + at for p, at in zip(parts, starts)])
        self.term, times = (np.concatenate([p[i] for p in parts]) for i in (4, 5))
        longer = np.array([75 + 25 * int(x) * documents // max(length, 1) for x in n], np.int64)
        self.impact = 1_000_000_000 * times // (1000 * times + 12 * longer[of])
        self.first = np.searchsorted(of, np.arange(len(n) + 1))
        order = np.argsort(self.term, kind="stable")
        self.holders, self.begin = of[order], np.searchsorted(self.term[order], np.arange(size + 1))
        self.highest = np.zeros(size, np.int64)
        np.maximum.at(self.highest, self.term, self.impact)

    def groups(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents ordered by group, where each group begins (one more at the end), and the groups' bounds, highest first."""
        masks = np.zeros((len(terms) + 63 >> 6, len(self.ids)), np.uint64)
        for i, term in enumerate(terms):
            masks[i >> 6, self.holders[self.begin[term]:self.begin[term + 1]]] |= np.uint64(1 << (i & 63))
        held = np.flatnonzero(masks.any(0))
        group = np.zeros(len(held), np.int64)
        for mask in masks[:, held]:  # more than 64 terms take several words
            code = np.unique(mask, return_inverse=True)[1]
            group = np.unique(group * (len(held) + 1) + code, return_inverse=True)[1]
        order = np.argsort(group, kind="stable")
        begin = np.searchsorted(group[order], np.arange(group.max(initial=-1) + 2))
        of_group = masks[:, held[order[begin[:-1]]]]
        bound = np.zeros(len(begin) - 1, np.int64)
        for i, (term, weight) in enumerate(zip(terms, weights)):
            bound += (of_group[i >> 6] >> np.uint64(i & 63) & np.uint64(1)).astype(np.int64) * (weight * self.highest[term])
        best = np.argsort(-bound, kind="stable")
        sizes = np.diff(begin)[best]
        ends = np.cumsum(sizes)
        rows = np.repeat(begin[:-1][best] - (ends - sizes), sizes) + np.arange(len(held))
        return held[order[rows]], np.append(0, ends), bound[best]

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """The documents' scores; each holds one term at least."""
        sizes = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(sizes)
        at = np.repeat(self.first[docs] - (ends - sizes), sizes) + np.arange(ends[-1])
        return np.add.reduceat(weight_of[self.term[at]] * self.impact[at], ends - sizes)


def _best(found: tuple, k: int) -> tuple:
    """The first ``k`` of scores, ids and marks of null ids: highest score, then smallest id, null last."""
    order = np.lexsort((found[1], found[2], -found[0]))[:k]
    return tuple(x[order] for x in found)


def _search(vocabulary: np.ndarray, weights: np.ndarray, items: list[tuple], documents: int, length: int, k: int):
    """A task's function: for each item the ``k`` best of the task's documents."""
    def rank(block: Block, best: dict) -> None:
        weight_of = np.zeros(len(vocabulary), np.int64)
        for item, terms, times in items:
            own = weights[terms] * times
            docs, ends, bound = block.groups(terms, own)
            weight_of[terms] = own
            found = best.get(item, (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)))
            group = 0
            while group < len(bound) and bound[group] > 0 and (len(found[0]) < k or bound[group] >= found[0][-1]):
                to = max(group + 1, int(np.searchsorted(ends, ends[group] + CHUNK, "right")) - 1)
                part = docs[ends[group]:ends[to]]
                scores = block.scores(part, weight_of)
                part, scores = part[scores > 0], scores[scores > 0]
                found = _best(tuple(np.concatenate(x) for x in zip(found, (scores, block.ids[part], block.null[part]))), k)
                group = to
            weight_of[terms] = 0
            best[item] = found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, parts, docs, terms = {}, [], 0, 0
        for batch in slices(batches, "text"):
            ids = batch.column("doc_id")
            parts.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), *_postings(batch.column("text"), vocabulary)))
            docs, terms = docs + batch.num_rows, terms + len(parts[-1][-1])
            if docs >= BLOCK_DOCS or terms >= BLOCK_TERMS:
                rank(Block(parts, len(vocabulary), documents, length), best)
                parts, docs, terms = [], 0, 0
        if docs:
            rank(Block(parts, len(vocabulary), documents, length), best)
        for item, (scores, ids, null) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids, mask=null), pa.array(scores)], ["item", "doc_id", "score"])
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    ``docs`` has a long ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Rare terms weigh more, repeats in a document count less and
    less, long documents score lower.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, an integer above 0; equal scores go by ascending
    id, null last.  Texts that are null or without terms match nothing.
    Repeated documents are ranked one by one; equal rows of ``items`` count
    once, and unlike ones that share an id are ranked apart.

    Items are taken in passes of about a million terms; each reads the
    documents twice, first for the frequencies of the pass's terms.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = saved(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()))
    terms = saved(items.select("item", "text").mapInArrow(_item_terms, "item long, term long, times long"))
    passes = max(1, math.ceil(terms.count() / PASS_TERMS))
    found = []
    for number in range(passes):
        asked = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).orderBy("item", "term").toPandas()
        vocabulary, place = np.unique(asked["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        if not len(vocabulary):
            continue
        counts = docs.select("text").mapInArrow(_frequencies(vocabulary), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(len(vocabulary) + 2, np.int64)
        total[counts["place"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
        documents, length = int(total[-2]), int(total[-1])
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in total[:-2]], np.int64)
        item, begin = np.unique(asked["item"].to_numpy(np.int64), return_index=True)
        times = np.split(asked["times"].to_numpy(np.int64), begin[1:])
        queries = list(zip(item.tolist(), np.split(place, begin[1:]), times))
        found.append(docs.mapInArrow(_search(vocabulary, weights, queries, documents, length, k), "item long, doc_id long, score long"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")]
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all the folder's ``documents`` for each item of ``benchmark``."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
