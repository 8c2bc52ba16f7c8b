"""Approximate nearest neighbours by cosine: few random projections, a kd-tree, and a chi-square stopping test.

Vectors of length one are projected onto ``AXES`` random normal directions.
The squared distance of two projections, over that of the vectors themselves,
then follows a chi-square distribution with ``AXES`` degrees of freedom.  A
kd-tree over the projections cuts all vectors into cells.

A query first looks at its own cell.  That gives the distance of its k-th
neighbour so far, and the test: a vector that is nearer has a projection
within ``sqrt(QUANTILE)`` times that distance, with a chance of 99 percent.
So the query visits every cell that comes as near, and no other.

Vectors and queries travel in packed blocks per cell, so a pair of them is a
product of two small matrices and never a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.text import saved

#: Random directions, and the 0.99 quantile of the chi-square distribution with as many degrees of freedom.
AXES, QUANTILE = 8, 20.09
#: Vectors that the tree's cuts are taken from, at most, and vectors in a cell, about.
SAMPLE, CELL = 16_384, 2048
#: Rows in a packed block, at most.
BLOCK = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # lengths of very large or small vectors stay in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _projected(rows: np.ndarray) -> np.ndarray:
    return _unit(rows) @ np.random.default_rng(7).standard_normal((rows.shape[1], AXES))


def build_tree(points: np.ndarray, depth: int) -> dict:
    """Cuts for ``2 ** depth`` cells: each level halves the cells' points along their widest axis."""
    axis, value = np.zeros(2 ** depth, int), np.zeros(2 ** depth)
    low, high = np.full((2 ** (depth + 1), AXES), -np.inf), np.full((2 ** (depth + 1), AXES), np.inf)
    inside = {1: points}
    for node in range(1, 2 ** depth):
        own = inside.pop(node)
        if len(own):
            axis[node] = int(np.ptp(own, axis=0).argmax())
            value[node] = np.median(own[:, axis[node]])
        left = own[:, axis[node]] < value[node]
        for child, part in ((2 * node, own[left]), (2 * node + 1, own[~left])):
            inside[child], low[child], high[child] = part, low[node], high[node]
        high[2 * node, axis[node]] = low[2 * node + 1, axis[node]] = value[node]
    return {"axis": axis, "value": value, "depth": depth, "low": low[2 ** depth:], "high": high[2 ** depth:]}


def _cells(tree: dict):
    """A task's function: each vector's cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _projected(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, AXES))
            node = np.ones(len(points), int)
            for _ in range(tree["depth"]):
                node = 2 * node + (points[np.arange(len(points)), tree["axis"][node]] >= tree["value"][node])
            yield pa.RecordBatch.from_arrays([pa.array(node - 2 ** tree["depth"]), batch.column("id"), batch.column("vector")],
                                             ["cell", "id", "vector"])
    return run


def _visits(tree: dict):
    """A task's function: each query with every cell that its stopping test leaves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, worst = _projected(_matrix(batch.column("vector"))), batch.column("worst").to_numpy(zero_copy_only=False)
            reach = np.where(np.isnan(worst), np.inf, QUANTILE * np.maximum(2 - 2 * worst, 0) + 1e-9)
            for i, point in enumerate(points):
                gap = np.maximum(np.maximum(tree["low"] - point, point - tree["high"]), 0)
                cells = np.flatnonzero((gap * gap).sum(1) <= reach[i])
                same = pa.array(np.full(len(cells), i))
                yield pa.RecordBatch.from_arrays([pa.array(cells), batch.column("id").take(same), batch.column("vector").take(same)],
                                                 ["cell", "id", "vector"])
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: rows sorted by cell as blocks of one cell."""
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            for at in range(a, b, BLOCK):
                part = batch.slice(at, min(b, at + BLOCK) - at)
                rows.append((cell[at], part.column("id").to_numpy().tobytes(), _matrix(part.column("vector")).tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                             ["cell", "ids", "vectors"])


def _nearest(k: int):
    """A task's function: each query's ``k`` best of a block, scored in double precision."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, wanted, ids, vectors in zip(*(batch.column(c) for c in ("queries", "wanted", "ids", "vectors"))):
                q, v = (np.frombuffer(x.as_py(), np.int64) for x in (queries, ids))
                a, b = (np.frombuffer(x.as_py()).reshape(len(n), -1) for x, n in ((wanted, q), (vectors, v)))
                near = _unit(a) @ _unit(b).T
                near[q[:, None] == v[None, :]] = -np.inf
                least = np.partition(near, -k, axis=1)[:, -k] if len(v) > k else np.full(len(q), -2.0)
                i, j = np.nonzero((near >= least[:, None] - 1e-9) & (near > -np.inf))
                # The measure itself, on the vectors as they are; equal vectors get equal scores.
                score = (_unit(a[i]) * _unit(b[j])).sum(1) if len(i) else np.zeros(0)
                order = np.lexsort((v[j], -score, i))
                rank = np.arange(len(order)) - np.searchsorted(i[order], i[order])
                best = order[rank < k]
                yield pa.RecordBatch.from_arrays([pa.array(q[i[best]]), pa.array(v[j[best]]), pa.array(score[best])], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by cosine, itself left out by id.

    Both have a long ``vec_id`` and an array ``embedding``, all of one length.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller vec_id.  Null ids, and vectors that are null, empty, zero or
    hold a null or non-finite component, take no part.
    """
    def valid(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))

    vectors, queries = valid(vectors), valid(queries)
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    points = _projected(np.stack(sample)) if len(sample) else np.zeros((0, AXES))
    tree = build_tree(points, max(0, int(np.ceil(np.log2(max(total, 1) / CELL)))))
    place = "cell long, id long, vector array<double>"
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    rank = F.row_number().over(Window.partitionBy("cell", "vector").orderBy("id"))
    cells = vectors.distinct().mapInArrow(_cells(tree), place).withColumn("n", rank).where(F.col("n") <= k + 1).drop("n")

    def pack(df: DataFrame) -> DataFrame:
        return df.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(_packed, "cell long, ids binary, vectors binary")

    def search(df: DataFrame) -> DataFrame:
        wanted = pack(df).select("cell", F.col("ids").alias("queries"), F.col("vectors").alias("wanted"))
        found = wanted.join(blocks, "cell").mapInArrow(_nearest(k), "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    blocks = saved(pack(cells))
    queries = queries.distinct()
    home = search(queries.mapInArrow(_cells(tree), place)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))
    visits = queries.join(home, "id", "left").mapInArrow(_visits(tree), place)
    return search(visits).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all the folder's ``embeddings`` for each whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
