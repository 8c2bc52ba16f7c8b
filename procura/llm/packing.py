"""Best-fit packing: documents into as few training sequences of fixed length as possible.

The packing is planned on lengths alone.  However many documents there are,
they have at most ``size`` different lengths, so the plan works on a table of
counts and is as quick for a billion documents as for a thousand:

1. Lengths over a quarter of a sequence are large.  Linear grouping sorts
   them, cuts them into groups of equal cardinality and rounds every length up
   to the largest of its group, which leaves few sizes.
2. A linear program over configurations (which sizes share a sequence) is
   solved by column generation and rounded down.
3. The actual lengths take the places of the rounded ones.
4. What is left, large or small, goes by falling length where it fits best.

The plan says which sequences take the first, second, ... document of each
length.  Spark numbers the documents of each length and joins the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.text import saved, slices
from procura.llm.tokens import json_tokenizer

#: Groups of large lengths.
GROUPS = 48
#: A sequence of large lengths stays as planned if no more than this part of it is free.
LOOSE = 128
#: Documents numbered by one task, on average.
NUMBERED = 200_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(definition, size: int, end_id: int, whole: bool):
    """A task's function: each document's tokens, cut into pieces that fit a sequence; ``whole`` pieces have their row's id and tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = json_tokenizer(definition.value)
        for batch in slices(batches, "text"):
            ids, bounds = encode(batch.column("text"))
            rows, of, tokens = [], [], []
            for row, (doc, a, b) in enumerate(zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)]
                for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((doc, k, x, y - x, zlib.crc32(own[x:y].tobytes())))
                if whole:
                    of += [row] * (len(cuts) - 1)
                    small = own.astype("<u2") if own.max() < 1 << 16 else own  # two bytes a token do for most tokenizers
                    tokens += [small[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:])]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), (pa.array(c, k) for c, k in zip(zip(*rows), kinds))))
            if whole:
                columns |= {"row_id": batch.column("row_id").take(pa.array(of)), "ids": pa.array(tokens, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _tokens_as_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: the pieces' tokens as arrays."""
    for batch in batches:
        if batch.num_rows:
            length = batch.column("length").to_numpy()
            ids = [np.frombuffer(x.as_buffer(), "<u2" if len(x.as_buffer()) == 2 * n else "<u4") for x, n in zip(batch.column("ids"), length)]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), np.concatenate(ids).astype(np.int32))
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", lists)


def _configurations(sizes: np.ndarray, demand: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which configuration: (count of each size, times), a linear program's optimum rounded down.

    Starts with one size per sequence; the best new configuration under the
    program's prices is a knapsack, found by dynamic programming.
    """
    k = len(sizes)
    columns = np.diag(size // sizes).astype(float)
    inverse = np.linalg.inv(columns)
    amount = inverse @ demand
    for _ in range(40 * k):
        prices = inverse.sum(0)
        best, choice = np.zeros(size + 1), np.full(size + 1, -1)
        for c in range(int(sizes.min()), size + 1):
            fits = np.flatnonzero(sizes <= c)
            value = best[c - sizes[fits]] + prices[fits]
            i = int(value.argmax())
            best[c], choice[c] = (value[i], fits[i]) if value[i] > best[c - 1] else (best[c - 1], -1)
        if best[size] <= 1 + 1e-7:
            break
        column, c = np.zeros(k), size
        while c > 0:
            if choice[c] < 0:
                c -= 1
            else:
                column[choice[c]] += 1
                c -= int(sizes[choice[c]])
        change = inverse @ column
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        columns[:, out] = column
        inverse = np.linalg.inv(columns)
    return [(columns[:, j].round().astype(int), int(amount[j] + 1e-6)) for j in range(k) if amount[j] >= 1]


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts[length]`` documents of each length: (lengths in the sequence, how many such)."""
    left = {n: c for n, c in counts.items() if c > 0}
    plan: list[tuple[tuple[int, ...], int]] = []
    if left.get(size):
        plan.append(((size,), left.pop(size)))
    large = sorted((n for n in left if n > size // 4), reverse=True)
    if large:
        total = sum(left[n] for n in large)
        groups, room = [[]], 0.0
        for n in large:  # a length's documents stay together, so groups are equal but for that
            if room >= total / GROUPS:
                groups.append([])
                room = 0.0
            groups[-1].append(n)
            room += left[n]
        sizes = np.array([g[0] for g in groups])
        demand = np.array([sum(left[n] for n in g) for g in groups], float)
        for column, times in _configurations(sizes, demand, size):
            slots = [g for g, c in enumerate(column) for _ in range(c)]
            while times:
                need = Counter()
                for g in slots:
                    n = next((n for n in groups[g] if left[n] > need[n]), None)
                    if n:
                        need[n] += 1
                if not need:
                    break
                run = min(times, *(left[n] // c for n, c in need.items()))
                for n, c in need.items():
                    left[n] -= run * c
                plan.append((tuple(n for n, c in need.items() for _ in range(c)), run))
                times -= run
    # Where rounding left more room than small lengths may fill, best fit does better.
    full = [x for x in plan if size - sum(x[0]) <= size // LOOSE]
    for lengths, times in plan:
        if size - sum(lengths) > size // LOOSE:
            for n in lengths:
                left[n] += times
    return _best_fit(full, left, size)


def _best_fit(plan: list, left: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Puts what is left, longest first, into the fullest sequences with room, or into new ones."""
    free: list[list] = [[] for _ in range(size + 1)]
    for lengths, times in plan:
        free[size - sum(lengths)].append((lengths, times))
    for n in sorted(left, reverse=True):
        many = left[n]
        while many > 0:
            room = next((r for r in range(n, size) if free[r]), size)
            lengths, times = free[room].pop() if free[room] else ((), many)
            each = min(room // n, many)
            run = min(times, many // each)
            if lengths and times > run:
                free[room].append((lengths, times - run))
            free[room - each * n].append((lengths + (n,) * each, run))
            many -= each * run
    return [x for same in free for x in same]


def packed(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    ``pieces`` also has ``doc_id`` and ``piece``, which name a row (repeated
    rows get places of their own); it is read more than once, so its rows must
    not change.  Sequences are filled without gaps from offset 0.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most ``size`` rows
    slots, used, sequence = [], defaultdict(int), 0
    for lengths, times in plan_sequences(counts, size):
        offset = 0
        for n in lengths:
            slots.append((n, used[n], used[n] + times, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    spark = pieces.sparkSession
    # Bounded by the number of lengths, not of documents.
    slots = spark.createDataFrame(slots, "length long, from_no long, to_no long, first_sequence long, offset long")
    salts = 1 + sum(counts.values()) // NUMBERED
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = (salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n"))
              .drop("_n"))
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece"))
    numbered = (salted.withColumn("_in", number).join(before, ["length", "_salt"])
                .withColumn("_no", F.col("_before") + F.col("_in") - 1))
    return (numbered.join(F.broadcast(slots), "length").where("_no >= from_no and _no < to_no")
            .withColumn("sequence_id", F.col("first_sequence") + F.col("_no") - F.col("from_no"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(documents: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 0,
                     whole: bool = False) -> DataFrame:
    """Packs every document's tokens into sequences of at most ``size`` tokens.

    ``tokenizer`` is a tokenizer's JSON file on the driver, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.  A
    document is its text's ids followed by ``end_id``; only those longer than
    ``size`` are cut, the first piece being the shorter one.

    Returns per piece ``doc_id``, ``piece``, ``start`` (ids before it in its
    document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A
    null or empty text is one token long; repeated rows are packed each.  With
    ``whole``, pieces also have their tokens, ``ids``, and the long ``row_id`` of
    their row in ``documents``: all that training needs.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *["row_id"] * whole)
    found = packed(saved(rows.mapInArrow(_pieces(definition, size, end_id, whole), _PIECE + ", row_id long, ids binary" * whole)), size)
    return found.mapInArrow(_tokens_as_numbers, f"{_PIECE}, row_id long, ids array<int>, sequence_id long, offset long") if whole else found


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` packed into sequences of 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
