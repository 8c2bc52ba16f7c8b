"""N-gram Jaccard join: which documents share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches the threshold.  All n-grams have one global order, that of their
64-bit hashes, and that order is cut into fragments.  Every fragment counts by
itself how many n-grams two documents share in it; the counts are summed per
pair, and the sum decides.

Which pairs are counted:

* Documents with equal sets count once, as one node.
* Every node has ``bands`` keys of ``BAND`` minimal n-grams each, taken in
  differently permuted orders.  Linked nodes have a key in common but for one
  pair in 10**8 right at the threshold (fewer above it).  Nodes that keys
  connect form a group; only there can links be.
* A group is cut into blocks of about ``MEMBERS`` nodes; a task takes two
  blocks.  It adds up one small matrix of counts and returns, for each node,
  one link into each set of connected nodes and its number of links.  So no
  pair ever becomes a row, however many near copies a text has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.components import components
from procura.llm.text import Words, mix, saved, shingles, slices

#: Minimal n-grams in a key.
BAND = 5
#: Chance that a pair right at the threshold has no key in common.
MISSED = 1e-8
#: Fragments of the global n-gram order.
FRAGMENTS = 4
#: Nodes in a block of a large group, on average.
MEMBERS = 256


def _sets(size: int, permutations: int):
    """A task's function: each document's set of n-grams as count, id and keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, permutations + 1, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2D))
        flips, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
        band = np.arange(permutations // BAND, dtype=np.uint64)
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            grams, first = shingles(words.hashes(lower=True), words.first, size)
            count, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            keys = np.zeros((batch.num_rows, len(band)), np.uint64)
            for i in np.flatnonzero(np.diff(first)):
                own = np.unique(grams[first[i]:first[i + 1]])
                count[i], ids[i] = len(own), mix(own ^ np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)
                least = np.full(permutations, 0xFFFFFFFF, np.uint32)
                high = (own >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(high), 256):
                    x = high[at:at + 256, None] ^ flips
                    x *= factors
                    np.minimum(least, x.min(axis=0), out=least)
                key = band.copy()
                for part in least.astype(np.uint64).reshape(-1, BAND).T:
                    key = mix(key + part)
                keys[i] = key
            some = count > 0
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(some * len(band)))).astype(np.int32),
                                             keys[some].ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(count), pa.array(ids.view(np.int64), mask=~some), lists],
                ["doc_id", "row", "n_shingles", "node", "keys"])
    return run


def _segments(size: int):
    """A task's function: each node's n-grams by fragment, for every pair of blocks it takes part in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["grp", "one", "two", "fragment", "node", "block", "copies", "n", "grams"]
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            grams, first = shingles(words.hashes(lower=True), words.first, size)
            node, group, blocks, copies = (batch.column(c).to_numpy() for c in ("node", "grp", "blocks", "copies"))
            rows = []
            for i in np.unique(node, return_index=True)[1]:  # repeated rows count once
                own = np.unique(grams[first[i]:first[i + 1]])
                cuts = np.searchsorted(own >> np.uint64(62), np.arange(FRAGMENTS + 1))
                parts = [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                block = int(np.uint64(node[i].view(np.uint64)) % np.uint64(blocks[i]))
                for other in range(blocks[i]):
                    for f, part in enumerate(parts):
                        rows.append((group[i], min(block, other), max(block, other), f, node[i], block, copies[i],
                                     len(own), part))
                if len(rows) > 4096:
                    yield _rows(rows, names)
                    rows = []
            if rows:
                yield _rows(rows, names)
    return run


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Runs of rows that agree on group, blocks and fragment, as (key, nodes, blocks, copies, sizes, grams, lengths)."""
    held, held_key, last = [], None, np.full((1, 5), -1)
    for batch in batches:
        if not batch.num_rows:
            continue
        # Repeated rows of a node come one after the other; one is enough.
        every = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("grp", "one", "two", "fragment", "node")], 1)
        batch = batch.filter(pa.array((every != np.vstack((last, every[:-1]))).any(1)))
        last = every[-1:]
        key = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("grp", "one", "two", "fragment")], 1)
        numbers = [batch.column(c).to_numpy() for c in ("node", "block", "copies", "n")]
        grams = batch.column("grams")
        ends = np.frombuffer(grams.buffers()[1], np.int32)[grams.offset:grams.offset + len(grams) + 1].astype(np.int64)
        data = grams.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(key)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            now = tuple(key[a].tolist())
            if held and now != held_key:
                yield held_key, *(np.concatenate(x) for x in zip(*held))
                held = []
            held_key = now
            held.append((*(x[a:b] for x in numbers), data[ends[a]:ends[b]].copy().view(np.uint64),
                         np.diff(ends[a:b + 1]) // 8))
    if held:
        yield held_key, *(np.concatenate(x) for x in zip(*held))


def _shared(grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many n-grams each two of the given sets share."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate(([True], grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1 if len(column) else np.zeros(0, bool)
    keep = often[column] if len(column) else new
    owner, column = owner[keep], (np.cumsum(often) - 1)[column[keep]]
    total = np.zeros((len(lengths), len(lengths)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(lengths), min(4096, int(column[-1]) + 1 - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        total += has @ has.T
    return total


def _links(percent: int):
    """A task's function: sums the fragments' counts per pair and returns links, one for each node and neighbourhood."""
    def links(key, node, block, copies, n, total):
        shared = total.astype(np.int64)
        linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
        np.fill_diagonal(linked, False)
        if key[1] != key[2]:
            linked &= block[:, None] != block[None, :]
        some = linked.any(1)
        root = np.arange(len(node))
        while True:
            least = np.minimum(root, np.where(linked, root, len(node)).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return node[some], node[root[some]], linked[some] @ copies

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, total, of, found = None, None, None, []
        for key, node, block, copies, n, grams, lengths in _fragments(batches):
            part = _shared(grams, lengths)
            if key[:3] == pair:
                total += part
                continue
            if pair:
                found.append(links(pair, *of, total))
            pair, total, of = key[:3], part, (node, block, copies, n)
            if len(found) >= 512:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["node", "other", "links"])
                found = []
        if pair:
            found.append(links(pair, *of, total))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["node", "other", "links"])
    return run


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose word n-grams agree in ``percent`` of all they have.

    ``documents`` has a long ``doc_id`` and a text ``text``; other columns are
    ignored.  Words are runs without blanks, A-Z lower-cased; a document with
    fewer than ``words`` words has its whole sequence as its only n-gram.

    Returns per row ``doc_id``, ``n_shingles`` (distinct n-grams),
    ``component_id`` (smallest doc_id reachable over links, itself included)
    and ``n_links`` (documents it links with, copies included).  Null, empty
    and blank texts have no n-grams and no links.  Repeated rows link with
    each other; an empty table gives an empty result.  A null doc_id gives a
    null component unless it links with another document.
    """
    bands = math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** BAND)) if percent < 100 else 1
    # A row is known by its id and its text's hash, as ids may be null or repeat.
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("row", F.xxhash64("text")))
    sets = saved(rows.mapInArrow(_sets(words, bands * BAND), "doc_id long, row long, n_shingles long, node long, keys array<long>"))
    nodes = (sets.where("node is not null").groupBy("node")
             .agg(F.first("keys").alias("keys")))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "hub")
    groups = saved(components(keyed.join(hubs, "key").where("node <> hub").select("node", "hub").distinct())
                   .select("node", F.col("root").alias("grp")))
    sizes = groups.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).cast("int").alias("blocks"))
    members = (groups.join(sizes, "grp")
               .join(sets.groupBy("node").agg(F.min(F.struct("doc_id", "row")).alias("of"), F.count(F.lit(1)).alias("copies")), "node"))
    segments = (rows.join(members, rows["doc_id"].eqNullSafe(F.col("of.doc_id")) & (rows["row"] == F.col("of.row"))).select("text", "node", "grp", "blocks", "copies")
                .mapInArrow(_segments(words), "grp long, one int, two int, fragment int, node long, block int, copies long, "
                                              "n long, grams binary"))
    pairs = ["grp", "one", "two"]
    links = saved(segments.repartition(*pairs).sortWithinPartitions(*pairs, "fragment", "node")
                  .mapInArrow(_links(percent), "node long, other long, links long"))
    return _labelled(sets, links)


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    roots = components(links.select("node", "other"))
    of = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    of = (of.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
          .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"))
    # The smallest id of each component; a window would hold a whole component in one task.
    least = of.groupBy("root").agg(F.min("least").alias("component_id"))
    of = of.join(least, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sets.drop("row").join(of, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """``similar_documents`` over the folder's ``documents``: five words, similarity 0.75 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
