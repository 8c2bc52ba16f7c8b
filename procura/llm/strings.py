"""Repeated strings: bytes that any earlier text has as well, found by sorting suffixes.

A suffix matters by its first ``size`` bytes only: if they start earlier too,
they go.  All suffixes that could agree are brought together by their anchor,
the ``ANCHOR``-byte run in those bytes with the smallest hash.  Neighbouring
suffixes mostly share it and travel as one row, the bytes they cover.  First
the anchors alone are counted, since a suffix whose anchor is found nowhere
else has no equal; only the others' bytes travel.

Where they arrive, suffixes are sorted and compared by polynomial hashes, read
off prefix sums in constant time whatever the length.  Anchors are hashed
apart from suffixes, so a collision would take two at once, 64 bits each.  Of
equal rows in one batch of texts only the earliest carries its bytes along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.passages import _least, _runs
from procura.llm.text import BASE, BASE_INVERSE, byte_values, mix, powers, slices, text_arrays

#: Bytes in an anchor.
ANCHOR = 32


def _neighbours(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """Suffixes next to each other with one anchor: the texts' byte values, where each such row starts, its text, anchor and suffixes."""
    data, offsets = text_arrays(batch.column("text"))
    values, anchor_size = byte_values()[data], min(ANCHOR, size)
    if len(data) < size:
        return values, *np.zeros((2, 0), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    anchors = _least(_runs(values, anchor_size), size - anchor_size + 1)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    inside = np.flatnonzero(doc[:len(anchors)] == doc[size - 1:])
    anchors, own = anchors[inside], doc[inside]
    change = np.ones(len(inside), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1])
    begin = np.flatnonzero(change)
    return values, inside[begin], own[begin], anchors[begin], np.diff(np.append(begin, len(inside)))


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _twice(values: np.ndarray, start: np.ndarray, anchor: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Whether a row's anchor is at more than one place in it, as in a text of a repeated line."""
    if not len(start):
        return np.zeros(0, bool)
    length = min(ANCHOR, size)
    places = np.lib.stride_tricks.sliding_window_view(_runs(values, length), size - length + 1)
    first = np.argmax(places[start] == anchor[:, None], axis=1)
    last = places.shape[1] - 1 - np.argmax(places[start + n - 1][:, ::-1] == anchor[:, None], axis=1)
    return start + first < start + n - 1 + last


def _anchors(size: int):
    """A task's function: the texts' anchors.

    Those found twice in a batch of texts, be it in one row of neighbours, are
    ``known`` to repeat and dealt out evenly; one row without a document stands for them in the count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            values, start, own, anchor, n = _neighbours(batch, size)
            _, back, count = np.unique(anchor, return_inverse=True, return_counts=True)
            known, ids = (count[back] > 1) | _twice(values, start, anchor, n, size), _ids(batch)[own]
            more = np.unique(anchor[known])
            deal = np.where(known, mix(anchor + ids.view(np.uint64)), anchor)
            columns = [pa.array(np.concatenate((deal, more)).view(np.int64)), pa.array(np.concatenate((anchor, more)).view(np.int64)),
                       pa.array(np.append(ids, np.zeros(len(more), np.int64)), mask=np.arange(len(ids) + len(more)) >= len(ids)),
                       pa.array(np.append(known, np.zeros(len(more), bool)))]
            yield pa.RecordBatch.from_arrays(columns, ["deal", "anchor", "doc_id", "known"])
    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: of rows in order of ``deal``, those known to repeat or with an equal neighbour."""
    held = None  # the last row, until the next one is seen
    for batch in batches:
        batch = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0] if batch.num_rows else batch
        if not batch.num_rows:
            continue
        deal, again = batch.column("deal").to_numpy(), batch.column("known").to_numpy(zero_copy_only=False).copy()
        same = deal[1:] == deal[:-1]
        again[1:] |= same
        again[:-1] |= same
        held = batch.slice(batch.num_rows - 1).set_column(3, "known", pa.array(again[-1:]))
        yield _told(batch.slice(0, batch.num_rows - 1), again[:-1])
    if held:
        yield _told(held, held.column("known").to_numpy(zero_copy_only=False))


def _told(batch: pa.RecordBatch, again: np.ndarray) -> pa.RecordBatch:
    return batch.filter(pa.array(again & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))).select(["doc_id", "anchor"])


def _rows(size: int):
    """A task's function: the texts' suffixes with repeated ``anchors``, as rows of neighbours with one anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            repeated = np.unique(batch.column("anchors").flatten().to_numpy().view(np.uint64))
            if not len(repeated):
                continue
            data, offsets = text_arrays(batch.column("text"))
            values, start, own, anchor, n = _neighbours(batch, size)
            chosen = np.isin(anchor, repeated)
            if not chosen.any():
                continue
            start, own, anchor, n = start[chosen], own[chosen], anchor[chosen], n[chosen]
            ids, text_row = _ids(batch)[own], batch.column("row").to_numpy()[own]
            lengths, at = n + size - 1, start - offsets[own]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)))))
            content = mix((sums[start + lengths] - sums[start]) * powers(BASE_INVERSE, len(values))[start] + n.astype(np.uint64))
            order = np.lexsort((at, text_row, ids, content))
            settled, _ = _earlier(order, np.append(True, content[order][1:] != content[order][:-1]), ids, text_row, at)
            key = np.where(settled, mix(ids.view(np.uint64) + at.astype(np.uint64)), anchor).view(np.int64)
            sent = np.where(settled, 0, lengths)
            ends = np.cumsum(sent)
            taken = data[np.arange(ends[-1]) + np.repeat(start - ends + sent, sent)]
            binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(taken)])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids), pa.array(text_row), pa.array(at), pa.array(n), binary],
                                             ["anchor", "doc_id", "row", "at", "n", "bytes"])
    return run


def _earlier(order: np.ndarray, new: np.ndarray, ids: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string starts earlier too, under a smaller id or further ahead in its own text; and which are their text's first.

    ``order`` sorts by string, then id, row and place; ``new`` marks where another string begins there.
    """
    i, r, a, where = ids[order], row[order], at[order], np.arange(len(order))
    own = new.copy()
    own[1:] |= (i[1:] != i[:-1]) | (r[1:] != r[:-1])
    first, start = (np.maximum.accumulate(np.where(x, where, 0)) for x in (new, own))
    earlier, head = np.empty(len(order), bool), np.empty(len(order), bool)
    earlier[order], head[order] = (i[first] < i) | (a[start] < a), own
    return earlier, head


def _repeats(size: int):
    """A task's function: rows by anchor, document and place become the ranges that start earlier as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Suffixes so far of the anchor at a batch's end: those of smaller ids, sorted; then those of the last id with row and place.
        known_anchor, older, last = None, np.zeros(0, np.uint64), (np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))
        for batch in batches:
            anchor, ids, text_row, at, n = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "row", "at", "n"))
            data, ends = _binary(batch.column("bytes"))
            settled = np.diff(ends) == 0
            out = [(ids[settled], text_row[settled], at[settled], at[settled] + n[settled] + size - 1)]
            if len(data):
                count = np.where(settled, 0, n)
                row = np.repeat(np.arange(len(n)), count)
                inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                suffix, place = _runs(byte_values()[data], size)[ends[row] + inner], inner + at[row]
                held = anchor[row[0]]
                if known_anchor != held:
                    older, last = older[:0], tuple(x[:0] for x in last)
                e, i, t, p = (np.concatenate(x) for x in zip(last, (suffix, ids[row], text_row[row], place)))
                a = np.concatenate((np.full(len(last[0]), held), anchor[row]))
                order = np.argsort(e, kind="stable")  # equal suffixes stay in order of document, row and place
                again, head = _earlier(order, np.append(True, (e[order][1:] != e[order][:-1]) | (a[order][1:] != a[order][:-1])), i, t, p)
                if len(older):
                    again |= (a == held) & (older[np.minimum(np.searchsorted(older, e), len(older) - 1)] == e)
                found = np.flatnonzero(again[len(last[0]):])
                open_, newest = a == a[-1], i == i[-1]
                older = np.union1d(older if a[-1] == held else older[:0], e[open_ & ~newest])
                known_anchor, last = a[-1], tuple(x[open_ & newest & head] for x in (e, i, t, p))
                if len(found):
                    r, p = row[found], place[found]
                    head = np.flatnonzero(np.concatenate(([True], (r[1:] != r[:-1]) | (p[1:] != p[:-1] + 1))))
                    out.append((ids[r[head]], text_row[r[head]], p[head], p[np.append(head[1:], len(p)) - 1] + size))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["doc_id", "row", "start", "end"])
    return run


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)), ends - ends[0]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: each text's bytes outside its ``ranges``."""
    for batch in slices(batches, "text"):
        data, offsets = text_arrays(batch.column("text"))
        lists, cover = batch.column("ranges"), np.zeros(len(data) + 1, np.int64)
        ranges = lists.flatten()
        if len(ranges):
            shift = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
            np.add.at(cover, ranges.field("start").to_numpy() + shift, 1)
            np.add.at(cover, ranges.field("end").to_numpy() + shift, -1)
        gone = np.cumsum(cover)[:-1] > 0
        head = gone & ~np.concatenate(([False], gone[:-1]))
        first = offsets[:-1][offsets[:-1] < len(data)]
        head[first] = gone[first]
        count = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[offsets])
        ends = np.append(0, np.cumsum(count(~gone))).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), kept, *map(pa.array, (np.diff(offsets), count(gone), count(head)))],
                                         ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeated_strings(documents: DataFrame, size: int = 100) -> DataFrame:
    """Each document's ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs), by ``doc_id``.

    Removed is every byte of a ``size``-byte string that starts earlier too,
    in a document with a smaller id or further ahead in the same one.  Strings
    are judged on the texts as given and may overlap.  Null texts are empty;
    rows with a null id are kept whole.  Rows that share an id, equal or not, are
    not earlier than each other.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("text"))  # tells rows apart that share an id
    anchors = (rows.where("doc_id is not null").mapInArrow(_anchors(size), "deal long, anchor long, doc_id long, known boolean")
               .repartition("deal").sortWithinPartitions("deal").mapInArrow(_repeated, "doc_id long, anchor long")
               .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    # Both joins deal the texts out by id, so Spark does it once.
    found = (rows.join(anchors, "doc_id", "left").mapInArrow(_rows(size), "anchor long, doc_id long, row long, at long, n long, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row", "at")
             .mapInArrow(_repeats(size), "doc_id long, row long, start long, end long"))
    # Grouped by id alone, like the anchors, so that the texts are dealt out once; each row then takes its own.
    ranges = found.groupBy("doc_id").agg(F.collect_set(F.struct("row", "start", "end")).alias("all"))
    own = F.filter("all", lambda r: r["row"] == F.col("row"))
    return rows.join(ranges, "doc_id", "left").withColumn("ranges", own).select("doc_id", "text", "ranges").mapInArrow(_kept, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_string_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: bytes, bytes removed as repeated strings of 100 or more, runs of them, digest of the rest."""
    kept = without_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
