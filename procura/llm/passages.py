"""Passages that documents repeat: a compacted de Bruijn graph of word windows.

Every run of ``window`` words is an edge of the graph; the same words in two
documents are the same edge.  Edges that follow each other in a text and go
back to the same earlier place form a path without branches, and a path is a
repeated passage with its source.

Edges are not dealt out one by one.  Each edge belongs to its anchor, the
``ANCHOR``-word run in it with the smallest hash.  Equal edges have equal
anchors, and neighbours mostly share theirs, so a stretch of edges travels as
one row (about 20 edges, 8 bytes each) and its paths are compacted where it
arrives.  Paths that end only because the anchor changed meet again per
document.  Two edges count as equal if both their own hash and that of their
anchor agree, 64 bits each.

Copies are settled early: of equal stretches in one batch of texts only the
one with the smallest document id is compared further.  So a passage that a
third of all documents share reaches its task a few times per batch at most.

The edges across such a passage's borders all differ, yet have its anchors.
Anchors with very many edges are therefore found first, and each of their edges
is its own anchor: equal edges still meet, but in as many groups as there are edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.text import BASE, BASE_INVERSE, Words, mix, powers, slices

#: Words in an anchor.
ANCHOR = 10
#: Edges with one anchor that a task compares together, about; beyond, each edge goes by its own hash.
TOGETHER = 1 << 17
#: One in so many documents is looked at to find those anchors.  They decide where edges meet, never which are equal.
LOOKED_AT = 16

_STRETCH = "anchor long, doc_id long, row long, at int, n int, source_id long, source_at int, edges binary"
_PATH = "doc_id long, row long, start int, end int, source_id long, source_start int"


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbours."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes))[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, len(hashes))[:len(hashes) - size + 1])


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (size - step)], values[size - step:]) if size > step else values


def _stretches(window: int, frequent: np.ndarray):
    """A task's function: the texts' edges, as rows of neighbours with one anchor; edges with ``frequent`` ones are their own."""
    anchor_size = min(ANCHOR, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            if len(words.starts) < window:
                continue
            hashes = words.hashes()
            edges = _runs(hashes, window)
            anchors = _least(_runs(hashes, anchor_size), window - anchor_size + 1)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            inside = np.flatnonzero(doc[:len(edges)] == doc[window - 1:])
            if not len(inside):
                continue
            edges, anchors, doc = edges[inside], anchors[inside], doc[inside]
            if len(frequent):
                own = np.isin(anchors, frequent)
                anchors[own] = mix(edges[own] + mix(anchors[own]))
            new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])))
            begin = np.flatnonzero(new)
            n = np.diff(np.append(begin, len(edges)))
            owner, anchor = doc[begin], anchors[begin]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner].astype(np.int64)
            text_row = batch.column("row").to_numpy()[owner]
            at = inside[begin] - words.first[owner]
            # Of equal stretches, those of larger ids are repeats of the smallest one here.
            content = mix(np.add.reduceat(edges, begin) + mix(anchor + n.astype(np.uint64)))
            order = np.lexsort((at, ids, content))
            head = np.concatenate(([True], content[order][1:] != content[order][:-1]))
            first = np.empty(len(order), np.int64)
            first[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            settled = ids[first] < ids
            # Settled neighbours that go on in the same source are one row.
            source, source_at = ids[first], at[first]
            joined = np.zeros(len(n), bool)
            joined[1:] = (settled[1:] & settled[:-1] & (owner[1:] == owner[:-1]) & (at[1:] == at[:-1] + n[:-1])
                          & (source[1:] == source[:-1]) & (source_at[1:] == source_at[:-1] + n[:-1]))
            heads = np.flatnonzero(~joined)
            data = edges[np.repeat(~settled, n)]
            n = np.add.reduceat(n, heads)
            ids, text_row, at, anchor, settled, source, source_at = (x[heads] for x in (ids, text_row, at, anchor, settled, source, source_at))
            # What is settled goes anywhere, the rest where its anchor goes.
            key = np.where(settled, mix(ids.view(np.uint64) + at.astype(np.uint64)), anchor).view(np.int64)
            lengths = np.where(settled, 0, n) * 8
            binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(
                np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(ids), pa.array(text_row), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(source), pa.array(source_at.astype(np.int32)), binary],
                ["anchor", "doc_id", "row", "at", "n", "source_id", "source_at", "edges"])
    return run


def _paths(window: int):
    """A task's function: rows by anchor and document become paths of edges that an earlier document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The edges so far of the anchor at a batch's end: anchor, edge, document and place of each first occurrence.
        known = tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
        for batch in batches:
            anchor, ids, text_row, at, n, source, source_at = (batch.column(c).to_numpy().astype(np.int64) for c in
                                                               ("anchor", "doc_id", "row", "at", "n", "source_id", "source_at"))
            binary = batch.column("edges")
            ends = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset:binary.offset + len(binary) + 1].astype(np.int64)
            counts = np.diff(ends) // 8
            settled = counts == 0
            out = [(ids[settled], text_row[settled], at[settled], at[settled] + n[settled] + window - 1, source[settled], source_at[settled])]
            if not settled.all():
                edges = np.frombuffer(binary.buffers()[2], np.uint8)[ends[0]:ends[-1]].copy().view(np.uint64)
                row = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(edges)) - np.repeat(np.cumsum(counts) - counts, counts) + at[row]
                same = known[0] == anchor[0] if len(known[0]) else np.zeros(0, bool)
                a, e, d, p = (np.concatenate((k[same], x)) for k, x in zip(known, (anchor[row], edges, ids[row], place)))
                order = np.argsort(e, kind="stable")  # rows come by anchor, then document
                head = np.concatenate(([True], (e[order][1:] != e[order][:-1]) | (a[order][1:] != a[order][:-1])))
                first = np.empty(len(order), np.int64)
                first[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
                last = np.flatnonzero((first == np.arange(len(first))) & (a == a[-1]))
                known = a[last], e[last], d[last], p[last]
                old = int(same.sum())
                first, from_id, from_at = first[old:], d[first][old:], p[first][old:]
                repeated = np.flatnonzero(from_id < ids[row])
                if len(repeated):
                    r, i, f, s = row[repeated], place[repeated], from_id[repeated], from_at[repeated]
                    cut = np.concatenate(([True], (r[1:] != r[:-1]) | (i[1:] != i[:-1] + 1) | (f[1:] != f[:-1]) | (s[1:] != s[:-1] + 1)))
                    begin = np.flatnonzero(cut)
                    stop = np.append(begin[1:], len(r)) - 1
                    out.append((ids[r[begin]], text_row[r[begin]], i[begin], i[stop] + window, f[begin], s[begin]))
            columns = [np.concatenate(x) for x in zip(*out)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32, np.int32, np.int64, np.int32))],
                ["doc_id", "row", "start", "end", "source_id", "source_start"])
    return run


def _frequent(rows: DataFrame, window: int) -> np.ndarray:
    """Anchors with about ``TOGETHER`` edges or more; there are at most as many as that goes into all edges."""
    some = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(LOOKED_AT)) == 0)
    found = (some.mapInArrow(_stretches(window, np.zeros(0, np.uint64)), _STRETCH).where("length(edges) > 0")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= TOGETHER // LOOKED_AT).select("anchor").collect())
    return np.array([r["anchor"] for r in found], np.int64).view(np.uint64)


def _row(unique: bool) -> F.Column:
    """What tells rows apart that share an id: nothing where ids are ``unique``, else the text's hash."""
    return F.lit(0).cast("long") if unique else F.xxhash64("text")


def repeated_passages(documents: DataFrame, window: int = 50, unique: bool = False) -> DataFrame:
    """Where documents repeat ``window`` words or more of a document with a smaller id.

    Returns ``doc_id``, ``row`` (the text's hash, which tells rows apart that
    share an id; 0 if ids are said to be ``unique``), ``start``, ``end`` (words from 0, end exclusive), ``source_id`` and ``source_start``: the smallest document with the words
    and their place there.  Neighbouring passages overlap where their source
    changes; a passage of many documents may come in pieces of ``window`` words.
    Null ids and null, empty or shorter texts take no part.
    """
    rows = (documents.where("doc_id is not null and text is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _row(unique).alias("row")))
    return (rows.mapInArrow(_stretches(window, _frequent(rows, window)), _STRETCH)
            .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row", "at").mapInArrow(_paths(window), _PATH))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: each text without the words in its ``passages``, joined by single blanks."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        lists, count = batch.column("passages"), len(words.starts)
        cover = np.zeros(count + 1, np.int64)
        spans = lists.flatten()
        if len(spans):
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            shift = np.repeat(words.first[:-1], sizes)
            np.add.at(cover, spans.field("start").to_numpy() + shift, 1)
            np.add.at(cover, spans.field("end").to_numpy() + shift, -1)
        keep = np.cumsum(cover)[:count] == 0
        doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        kept = np.flatnonzero(keep)
        starts, ends = words.starts[kept], words.ends[kept]
        # A word takes the byte after it along, as the blank before the next kept word of its text.
        more = np.append(doc[kept][1:] == doc[kept][:-1], False) if len(kept) else np.zeros(0, bool)
        data, take = np.append(words.data, np.uint8(32)), np.zeros(len(words.data) + 2, np.int8)
        data[ends[more]] = 32
        np.add.at(take, starts, 1)
        np.add.at(take, ends + more, -1)
        take = np.cumsum(take[:-1], dtype=np.int8).astype(bool)
        lengths = np.concatenate(([0], np.cumsum(take)))[words.offsets]
        text = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(lengths.astype(np.int64)),
                                                                         pa.py_buffer(data[take])]).cast(pa.string())
        n = np.diff(words.first)
        removed = n - np.bincount(doc[kept], minlength=batch.num_rows)
        names = [c for c in batch.schema.names if c not in ("text", "passages")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), text, pa.array(n), pa.array(removed)],
                                         [*names, "kept", "n_words", "n_removed"])


def without_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Each document's ``doc_id``, ``kept`` (its words outside repeated passages, joined by single blanks),
    ``n_words`` and ``n_removed``.

    Passages are judged on the texts as given, so the first document with a
    passage keeps it.  Null and empty texts have no words and an empty
    ``kept``.  Rows that share an id, equal or not, are each compared with
    smaller ids only.
    """
    spans = (repeated_passages(documents, window).groupBy("doc_id", "row")
             .agg(F.collect_set(F.struct("start", "end")).alias("passages")))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.withColumn("row", F.xxhash64("text")).join(spans, ["doc_id", "row"], "left").select("doc_id", "text", "passages")
            .mapInArrow(_kept, "doc_id long, kept string, n_words long, n_removed long"))


def documents_without_repeats(documents: DataFrame, window: int = 50, key: str = "doc_id", unique: bool = False) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``; rows that hold nothing else go.

    A text that loses nothing stays as it is, others have single blanks
    between their words.  The column ``key`` puts rows in order; rows that share
    one are compared with smaller ones only.  ``unique`` says that none do; then
    less has to be sent to tell them apart.
    """
    spans = (repeated_passages(documents.select(F.col(key).alias("doc_id"), "text"), window, unique)
             .groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("passages")))
    touched = documents.join(spans, (F.col(key) == F.col("_id")) & (_row(unique) == F.col("_row")), "left")
    others = [c for c in documents.columns if c != "text"]
    kept = (touched.where("_id is not null").select(F.struct(*others).alias("row"), "text", "passages")
            .mapInArrow(_kept, f"row {documents.select(F.struct(*others)).dtypes[0][1]}, kept string, n_words long, n_removed long"))
    return (touched.where("_id is null").select(*documents.columns)
            .unionByName(kept.where("kept <> ''").select("row.*", F.col("kept").alias("text"))))


def repeated_passage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: words, words removed as repeated passages of 50 or more, digest of the rest."""
    kept = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
