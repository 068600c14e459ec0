"""Hard negatives by best-first search in packed R-trees.

All vectors are dealt into shards in the order of their label and first component, and
each shard becomes one packed tree: rows are tiled by one component after the other (sort,
tile, recurse), and boxes hold the range of every component.  The product of an anchor with
a box's ranges bounds its product with every row inside.  A search opens boxes from the
highest bound on, skips those outside the wanted scores, and stops when no bound reaches
the last place it has to fill.  Blocks of anchors meet all shards; their results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.session import shared_dir

#: Components are rounded down to this fraction, so that products are whole numbers.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least so many hundredths of the positive.
LEAST_PERCENT = 80
SHARD_ROWS, LEAF_ROWS, FAN_OUT, BLOCK_ROWS = 8192, 64, 8, 512
#: Components by which rows are tiled, those of the widest spread first.
TILED_BY = 3
EXACT = 1 << 53


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both of one width and of a type that multiplies without rounding: doubles where all sums fit,
    else Python's integers."""
    width = max(a.shape[1], b.shape[1], 1)
    kind = float if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < EXACT else object
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(kind) for m in (a, b))


def tiled(vectors: np.ndarray, rows: np.ndarray, by: list[int], leaf: int = LEAF_ROWS) -> np.ndarray:
    """``rows`` in the order of their tiles: sorted by a component, cut into slabs, each tiled by the next."""
    rows = rows[np.argsort(vectors[rows, by[0]], kind="stable")] if by else rows
    if len(by) < 2 or len(rows) <= leaf:
        return rows
    slabs = int(np.ceil((len(rows) / leaf) ** (1 / len(by))))
    size = -(-len(rows) // (slabs * leaf)) * leaf
    return np.concatenate([tiled(vectors, rows[i:i + size], by[1:], leaf) for i in range(0, len(rows), size)])


class Tree:
    """A packed R-tree over rows in tile order, with all levels' boxes in one table."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        starts = np.arange(0, len(ids), LEAF_ROWS)
        low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        one = np.stack([np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)], 1)
        lows, highs, labelled, self.below = [low], [high], [one], [[(s, s + LEAF_ROWS) for s in starts]]
        while len(low) > 1:
            level = sum(map(len, lows[:-1]))
            starts = np.arange(0, len(low), FAN_OUT)
            self.below.append([(level + s, level + min(s + FAN_OUT, len(low))) for s in starts])
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            one = np.stack([np.minimum.reduceat(one[:, 0], starts), np.maximum.reduceat(one[:, 1], starts)], 1)
            lows.append(low), highs.append(high), labelled.append(one)
        self.leaves = len(lows[0])
        self.below = [b for level in self.below for b in level]
        self.low, self.high, self.box_labels = np.concatenate(lows), np.concatenate(highs), np.concatenate(labelled)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per anchor and box the lowest and highest product that a row inside can have."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class Search:
    """The searches of one anchor in one tree; rows scored once are kept."""

    def __init__(self, tree: Tree, anchor_id: int, label: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.tree, self.id, self.label, self.vector = tree, anchor_id, label, vector
        self.low, self.high, self.scored = low, high, {}

    def scores(self, leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if leaf not in self.scored:
            rows = slice(*self.tree.below[leaf])
            self.scored[leaf] = (self.tree.ids[rows], self.tree.vectors[rows] @ self.vector,
                                 self.tree.labels[rows] == self.label)
        return self.scored[leaf]

    def best(self, most: int, same_label: bool, least: int | None = None, top: int | None = None) -> list[tuple[int, int]]:
        """The ``most`` highest (score, id) of the anchor's own or the other labels within [least, top]."""
        tree, found = self.tree, []  # a heap of (score, -id), the worst first
        queue = [(-int(self.high[-1]), len(self.high) - 1)]
        while queue:
            bound, box = heapq.heappop(queue)
            if len(found) == most and -bound < found[0][0]:
                break
            if box >= tree.leaves:
                for child in range(*tree.below[box]):
                    high, (first, last) = int(self.high[child]), tree.box_labels[child]
                    own = first == last == self.label
                    if (not first <= self.label <= last if same_label else own):
                        continue
                    if (least is None or high >= least) and (top is None or self.low[child] <= top):
                        heapq.heappush(queue, (-high if top is None else -min(high, top), child))
                continue
            ids, scores, same = self.scores(box)
            fits = (same & (ids != self.id)) if same_label else ~same
            if least is not None:
                fits &= (scores >= least) & (scores <= top)
            if len(found) == most:
                fits &= scores >= found[0][0]
            for at in np.flatnonzero(fits):
                entry = (int(scores[at]), -int(ids[at]))
                if len(found) < most:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
        return [(score, -i) for score, i in sorted(found, reverse=True)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition as shards: ids, labels and vectors in tile order."""
    def shard(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = matrix(table["vector"].chunk(0))
        spread = np.argsort(-vectors.std(0), kind="stable")[:TILED_BY].tolist()
        order = np.concatenate([tiled(vectors, np.flatnonzero(labels == label), spread) for label in np.unique(labels)])
        largest = int(np.abs(vectors).max(initial=0))
        kind = next(k for k in (np.int16, np.int32, np.int64) if largest <= np.iinfo(k).max)
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int64()), "width": pa.array([kind().itemsize], pa.int64()),
            **{n: [a[order].tobytes()] for n, a in (("ids", ids), ("labels", labels), ("vectors", vectors.astype(kind)))}})

    held, count = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_ROWS):
            held.append(batch.slice(at, SHARD_ROWS))
            count += held[-1].num_rows
            if count >= 2 * SHARD_ROWS:
                yield shard(held)
                held, count = [], 0
    if count:
        yield shard(held)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Search, list[dict]]]:
    """For every shard and block of anchors the searches of the anchors, and their positives."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, labels = (np.frombuffer(batch.column(n)[row].as_py(), np.int64) for n in ("ids", "labels"))
            vectors = np.frombuffer(batch.column("vectors")[row].as_py(), f"i{batch.column('width')[row].as_py()}")
            block = batch.column("anchors")[row].values
            vectors, anchors = exact(vectors.reshape(len(ids), -1), matrix(block.field("vector")))
            tree = Tree(ids, labels, vectors)
            low, high = tree.bounds(anchors)
            for i, (anchor, label, positives) in enumerate(zip(
                    *[block.field(n).to_pylist() for n in ("id", "label", "positives")], strict=True)):
                yield Search(tree, anchor, label, anchors[i], low[i], high[i]), positives


def _batches(rows: Iterator[tuple], names: list[str], most: int = 100_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held, strict=True)], names)


def _find_positives(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    found = ((search.id, i, score) for search, _ in _cells(batches) for score, i in search.best(most, True))
    return _batches(found, ["anchor", "id", "score"])


def _find_negatives(batches: Iterator[pa.RecordBatch], most: int, percent: int) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for search, positives in _cells(batches):
            for positive in positives:
                top = positive["score"]
                for score, i in search.best(most, False, -(-percent * top // 100), top):
                    yield search.id, positive["id"], top, i, score
    return _batches(rows(), ["anchor", "positive", "top", "id", "score"])


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The highest scores of each key with their rank; the smaller id wins a tie."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Mine hard negatives from ``vectors`` (vec_id, embedding, label) for each vec_id divisible by ``every``.

    Components are multiplied by 256 and rounded down; a score is the whole-number product with
    the anchor.  An anchor's positives are the highest other rows of its label.  For each, the
    highest rows of other labels follow that score no more than it and at least
    ``least_percent`` hundredths of it.  Ties go to the smaller vec_id.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors count as ending in zeros.  Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    whole.alias("vector")))
    anchors = rows.where(F.col("id") % every == 0)
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(F.col("id") % every == 0).alias("anchors")).first()
    packed = (rows.repartitionByRange(sizes["rows"] // SHARD_ROWS + 1, "label", F.get("vector", F.lit(0)), "id")
              .mapInArrow(_pack, "shard long, width long, ids binary, labels binary, vectors binary").checkpoint())
    shards = packed.agg(F.coalesce(F.max("shard"), F.lit(0).cast("long"))).first()[0]

    def meet(asked: DataFrame) -> DataFrame:
        """Every block of anchors beside every shard."""
        block = F.pmod(F.xxhash64("id"), F.lit(sizes["anchors"] // BLOCK_ROWS + 1))
        blocks = asked.groupBy(block.alias("block")).agg(
            F.collect_list(F.struct("id", "label", "vector", "positives")).alias("anchors"))
        # A number of partitions of its own keeps adaptive execution from joining the few, costly rows in one task.
        dealt = packed.repartition(2 * shards + 2, "shard")
        return (blocks.select("anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards).cast("long"))).alias("shard"))
                .repartition(2 * shards + 2, "shard").join(dealt, "shard").select("anchors", "ids", "labels", "vectors", "width"))

    none = F.array().cast("array<struct<id:long,score:long>>").alias("positives")
    nearest = meet(anchors.select("*", none)).mapInArrow(
        partial(_find_positives, most=positives), "anchor long, id long, score long")
    nearest = (_first(nearest, ["anchor"], positives).groupBy(F.col("anchor").alias("id"))
               .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = meet(anchors.join(nearest, "id")).mapInArrow(
        partial(_find_negatives, most=negatives, percent=least_percent),
        "anchor long, positive long, top long, id long, score long")
    return _first(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
