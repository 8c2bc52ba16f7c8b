"""Hard negatives for training embeddings: rows of other labels that score nearly as high as an anchor's positives.

The score of two vectors is their inner product.  An R-tree finds the rows
with the highest scores in a window.  It is packed by sorting and tiling: cuts
along the widest axes make tiles, each tile is sorted along one more axis and
cut into blocks, and each block into leaves.  A box around the rows of a tile
or leaf gives, coordinate by coordinate, the least and the highest score that
any of them can have with a request.

A request first searches the tile it lies in.  Then it visits the other tiles
whose box reaches into its window and not strictly below the k-th score that
it has found.  Inside a block the leaves are taken best first, by the same rule.
Requests and rows travel in packs, so a pair of them never makes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.text import saved

#: Axes that make tiles; tiles and sampled vectors for their cuts, at most.
AXES, TILES, SAMPLE = 2, 512, 8192
#: Rows in a block and in a leaf, requests in a pack, at most.
BLOCK, LEAF, PACK = 4096, 64, 256

ROW = "key long, id long, label long, vector array<int>"
REQUEST = f"{ROW}, least double, most double, tile int"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def str_cuts(points: np.ndarray, tiles: int) -> dict:
    """Cuts for about ``tiles`` tiles: equal slabs along the widest axis, each cut along the next one; then the axis to sort by."""
    axes = np.argsort(-np.var(points, axis=0), kind="stable") if len(points) else np.zeros(0, int)
    used = min(AXES, len(axes))
    slabs = max(1, int(np.ceil(tiles ** (1 / used)))) if used else 1
    cuts, parts = [], [points]
    for axis in axes[:used]:
        level, inside = [], []
        for part in parts:
            order = part[np.argsort(part[:, axis], kind="stable")]
            inside += np.array_split(order, slabs)
            level.append(np.quantile(order[:, axis], np.arange(1, slabs) / slabs) if len(order) else np.zeros(slabs - 1))
        parts = inside
        cuts.append(np.array(level))
    return {"axes": axes[:used], "cuts": cuts, "slabs": slabs, "last": int(axes[used % len(axes)]) if len(axes) else 0}


def _tiled(tree: dict):
    """A task's function: adds each vector's tile and its place on the axis that tiles are sorted by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, tile = _matrix(batch.column("vector")), np.zeros(batch.num_rows, np.int32)
            for axis, cuts in zip(tree["axes"], tree["cuts"]):
                tile = tile * tree["slabs"] + (points[:, axis, None] >= cuts[tile]).sum(1).astype(np.int32)
            last = points[:, tree["last"]] if points.shape[1] else np.zeros(len(points))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tile), pa.array(last)], [*batch.schema.names, "tile", "last"])
    return run


def _runs(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows sorted by tile, in parts of one tile and at most ``size`` rows."""
    tile = batch.column("tile").to_numpy()
    ends = np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile))
    at = 0
    while at < len(tile):
        to = min(at + size, int(ends[np.searchsorted(ends, at, "right")]))
        yield int(tile[at]), batch.slice(at, to - at)
        at = to


def _bytes(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _batch(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: requests of one tile as packs."""
    for batch in batches:
        for tile, part in _runs(batch, PACK):
            yield pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), pa.array([_bytes(part)])], ["tile", "requests"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's function: rows of one tile as blocks, sorted into leaves, with the box around each block."""
    for batch in batches:
        for tile, part in _runs(batch, BLOCK):
            points = _matrix(part.column("vector"))
            wide = np.argsort(-np.ptp(points, axis=0), kind="stable")[:2] if points.shape[1] else []
            order = np.arange(len(points))
            if len(wide):  # slabs along the widest axis, each sorted along the second
                slab = np.empty(len(points), int)
                slab[np.argsort(points[:, wide[0]], kind="stable")] = np.arange(len(points)) // (LEAF * max(1, round((len(points) / LEAF) ** 0.5)))
                order = np.lexsort((points[:, wide[-1]], slab))
            box = [pa.array([side.tolist()], pa.list_(pa.float64())) for side in (points.min(0), points.max(0))]
            yield pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), *box, pa.array([_bytes(part.take(pa.array(order)))])],
                                             ["tile", "low", "high", "rows"])


def _reach(wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each request and box the least and the highest score; components are whole and small enough for exact sums."""
    up, down = np.maximum(wanted, 0), np.minimum(wanted, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _visits(low: np.ndarray, high: np.ndarray):
    """A task's function: each request with every other tile that may hold rows for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            least, most, home = (batch.column(c).to_numpy() for c in ("least", "most", "tile"))
            lowest, highest = _reach(_matrix(batch.column("vector")), low, high)
            for tile in range(len(low)):
                there = np.flatnonzero((highest[:, tile] >= least) & (lowest[:, tile] <= most) & (home != tile))
                part = batch.take(pa.array(there))
                yield part.set_column(part.schema.get_field_index("tile"), "tile", pa.array(np.full(len(there), tile, np.int32)))
    return run


def _searched(k: int, same: bool):
    """A task's function: each request's ``k`` best of a block, of its own label or of others."""
    def best(wanted, own, label, least, most, lowest, highest, rows, ids, labels):
        scores, found, at, step = np.zeros(0), np.zeros(0, np.int64), 0, 1
        queue = np.argsort(-highest, kind="stable")
        while at < len(queue) and highest[queue[at]] >= least:
            leaves = queue[at:at + step]
            leaves = leaves[(highest[leaves] >= least) & (lowest[leaves] <= most)]
            place = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
            place = place[place < len(ids)]
            score = rows[place] @ wanted
            good = (score >= least) & (score <= most) & ((labels[place] == label) == same) & (ids[place] != own)
            scores, found = np.append(scores, score[good]), np.append(found, ids[place[good]])
            order = np.lexsort((found, -scores))[:k]
            scores, found = scores[order], found[order]
            if len(scores) == k:
                least = max(least, scores[-1])
            at, step = at + step, 2 * step
        return scores, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for requests, block in zip(batch.column("requests"), batch.column("rows")):
                requests, block = _batch(requests), _batch(block)
                rows, wanted = _matrix(block.column("vector")), _matrix(requests.column("vector"))
                ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
                leaves = np.arange(0, len(ids), LEAF)
                lowest, highest = _reach(wanted, np.minimum.reduceat(rows, leaves), np.maximum.reduceat(rows, leaves))
                limits = [requests.column(c).to_numpy() for c in ("id", "label", "least", "most")]
                found = [best(*one, rows, ids, labels) for one in zip(wanted, *limits, lowest, highest)]
                keys = np.repeat(requests.column("key").to_numpy(), [len(s) for s, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([f for _, f in found])),
                                                  pa.array(np.concatenate([s for s, _ in found]).astype(np.int64))], ["key", "found", "score"])
    return run


class Tree:
    """The packed rows, and the search for the best of them."""

    def __init__(self, rows: DataFrame, total: int):
        sample = rows.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("vector").collect()
        self.cuts = str_cuts(np.array([r.vector for r in sample], float), min(TILES, -(-total // BLOCK)))
        place = ["tile", "last", "id"]
        tiled = rows.mapInArrow(_tiled(self.cuts), f"{ROW}, tile int, last double").repartitionByRange(*place).sortWithinPartitions(*place)
        self.blocks = saved(tiled.select("id", "label", "vector", "tile").mapInArrow(_blocks, "tile int, low array<double>, high array<double>, rows binary"))
        sides = self.blocks.select("tile", F.posexplode(F.arrays_zip("low", "high")).alias("axis", "side"))
        boxes = sides.groupBy("tile", "axis").agg(F.min("side.low").alias("low"), F.max("side.high").alias("high")).toPandas()
        tiles, axes = int(boxes["tile"].max()) + 1, int(boxes["axis"].max()) + 1
        self.low, self.high = np.full((tiles, axes), np.nan), np.full((tiles, axes), np.nan)  # nothing reaches an empty tile
        for side, name in ((self.low, "low"), (self.high, "high")):
            side[boxes["tile"], boxes["axis"]] = boxes[name]

    def best(self, requests: DataFrame, k: int, same: bool) -> DataFrame:
        """``key``, ``rank``, ``found`` and ``score``: the ``k`` rows with the highest scores from ``least`` to ``most``, per request."""
        def visit(asked: DataFrame) -> DataFrame:
            packs = asked.repartition("tile").sortWithinPartitions("tile").mapInArrow(_packed, "tile int, requests binary")
            pairs = packs.join(self.blocks.select("tile", "rows"), "tile")
            return ranked(pairs.select("requests", "rows").mapInArrow(_searched(k, same), "key long, found long, score long"))

        def ranked(found: DataFrame) -> DataFrame:
            order = Window.partitionBy("key").orderBy(F.desc("score"), "found")
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

        requests = requests.mapInArrow(_tiled(self.cuts), f"{REQUEST}, last double").drop("last")
        home = saved(visit(requests))
        reached = home.where(F.col("rank") == k).select("key", F.col("score").cast("double").alias("reached"))
        others = requests.join(reached, "key", "left").withColumn("least", F.greatest("least", "reached")).drop("reached")
        return ranked(home.drop("rank").union(visit(others.mapInArrow(_visits(self.low, self.high), REQUEST)).drop("rank")))


def _share(score: str, percent: int, up: bool) -> Column:
    """``percent`` of a whole score, rounded up or down to a whole one without leaving integers."""
    value = F.col(score) * percent + (99 if up else 0)
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("double")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Rows of other labels that score close below the positives of each anchor.

    Both frames have a long ``vec_id``, a whole ``label`` and an array
    ``embedding``.  Components count as ``floor(scale * x)``, so scores are whole
    and ties are ties.  An anchor's positives are the ``positives`` other rows
    of its label with the highest scores.  For each of them the result has the
    first ``negatives`` rows of other labels that score between ``percent`` of
    the positive's score: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to the
    smaller id.  A positive without such rows gives none.

    Rows with a null id or label, or whose vector is null or holds a null or
    non-finite component, take no part.  Equal rows count once; rows that share
    an id are never each other's positive or negative.  Shorter vectors are filled with
    zeros.  Components are held within the size at which scores are exact in
    double precision (11 million in 64 dimensions).
    """
    def valid(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))

    total, length = valid(vectors).agg(F.count("*"), F.max(F.size("vector"))).first()
    length = max(length or 0, 1)
    most = float(int((2 ** 53 / length) ** 0.5))

    def whole(df: DataFrame) -> DataFrame:
        number = lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x * scale).cast("double"))).cast("int")
        filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), length)), 1, length)
        return valid(df).select("id", "label", F.transform(filled, number).alias("vector")).distinct()

    if not total:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    # Of rows with one vector and label only so many of the smallest ids can be among anyone's first.
    copies = F.row_number().over(Window.partitionBy("vector", "label").orderBy("id"))
    rows = whole(vectors).withColumn("n", copies).where(F.col("n") <= max(positives, negatives) + 1).select(F.lit(0).cast("long").alias("key"), "id", "label", "vector")
    tree = Tree(saved(rows), total)
    asked = saved(whole(anchors).select(F.monotonically_increasing_id().alias("anchor"), "*"))
    request = ["id", "label", "vector", "least", "most"]
    everything = asked.select(F.col("anchor").alias("key"), "*", F.lit(-float("inf")).alias("least"), F.lit(float("inf")).alias("most"))
    near = tree.best(everything.select("key", *request), positives, same=True).select(
        F.col("key").alias("anchor"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = saved(near.withColumn("key", F.monotonically_increasing_id()))
    windows = asked.join(pairs, "anchor").withColumns({"least": _share("positive_score", percent[0], True), "most": _share("positive_score", percent[1], False)})
    found = tree.best(windows.select("key", *request), negatives, same=False)
    return (found.join(pairs, "key").join(asked.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
