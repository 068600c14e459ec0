"""Near-duplicate embeddings by int8 tile products with rigorous error bounds.

Vectors of unit length are rounded to int8 with a scale each.  What rounding loses has
a known length, and by the Cauchy-Schwarz inequality that bounds the error of every
product.  Tiles of vectors with the same label are multiplied in int8; only pairs whose
bound reaches the threshold are multiplied again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadmart.llm.components import components
from roadmart.session import shared_dir

THRESHOLD = 0.98
#: Vectors in a tile; a task holds two tiles.
TILE = 2048
#: Rows of a tile multiplied at once.
STRIP = 256


class Tile:
    """Unit vectors, their int8 roundings, and what the rounding loses."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors / np.abs(vectors).max(1, keepdims=True)
        self.exact /= np.linalg.norm(self.exact, axis=1, keepdims=True)
        self.scale = np.abs(self.exact).max(1) / 127
        rounded = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        back = rounded * self.scale[:, None]
        self.lost, self.length = np.linalg.norm(self.exact - back, axis=1), np.linalg.norm(back, axis=1)
        # Sums of int8 products are exact in float32 up to 1,040 dimensions, where the matrix product is fastest.
        self.rounded = rounded.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def linked(left: Tile, right: Tile, threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``."""
    out = np.zeros((len(left.exact), len(right.exact)), bool)
    for at in range(0, len(out), STRIP):
        s = slice(at, at + STRIP)
        about = left.rounded[s] @ right.rounded.T * left.scale[s, None] * right.scale
        error = (left.length[s, None] * right.lost + left.lost[s, None] * right.length
                 + left.lost[s, None] * right.lost + 1e-6)
        maybe = about + error >= threshold
        rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
        if len(rows):
            out[np.ix_(at + rows, columns)] = left.exact[at + rows] @ right.exact[columns].T >= threshold
    return out


def _pair_task(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        first = table.column("low")[0].as_py()
        ids, weight = table.column("id").to_numpy(), table.column("n").to_numpy()
        tile = table.column("tile").to_numpy()
        vectors = np.array(table.column("embedding").to_pylist(), float)
        a = np.flatnonzero(tile == first)
        same = table.column("high")[0].as_py() == first
        b = a if same else np.flatnonzero(tile != first)
        if len(a) == 0 or len(b) == 0:
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                             "near": pa.array([], pa.int64())})
        left = Tile(vectors[a])
        links = linked(left, left if same else Tile(vectors[b]), threshold)
        if same:
            np.fill_diagonal(links, False)
        near, counts = ids.copy(), np.zeros(len(ids), np.int64)
        counts[a] += links @ weight[b]
        if not same:
            counts[b] += links.T @ weight[a]
        rows, columns = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
        links, top = links[np.ix_(rows, columns)], np.iinfo(np.int64).max
        while len(rows):  # the lowest id reached over these links
            before = near.copy()
            near[a[rows]] = np.minimum(near[a[rows]], np.where(links, near[b[columns]], top).min(1))
            near[b[columns]] = np.minimum(near[b[columns]], np.where(links.T, near[a[rows]], top).min(1))
            if (before == near).all():
                break
        found = counts > 0
        return pa.table({"id": pa.array(ids[found]), "links": pa.array(counts[found]), "near": pa.array(near[found])})
    return run


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is at least ``threshold``.

    Returns per vector vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id that links lead to) and kept (true for that one).  Equal vectors are
    compared once and counted as often as they occur.  Vectors that are null, zero or
    empty, or hold null or non-finite values, and vectors without a label link with
    nothing.  Vectors of different lengths never link.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = F.coalesce(usable, F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.when(usable, F.col("embedding")).alias("embedding"))
    content = F.xxhash64("embedding").alias("content")
    group = ["label", "dims", "content"]
    rows = rows.withColumn("dims", F.size("embedding")).withColumn("content", content)
    distinct = (rows.where("embedding IS NOT NULL").groupBy(*group)
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")))
    tiles = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = distinct.join(tiles, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    other = dealt.select("label", "dims", "id", "n", "embedding", "tile",
                         F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    pairs = (other.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
             .groupBy("label", "dims", "low", "high")
             .applyInArrow(_pair_task(threshold), StructType([
                 StructField("id", LongType()), StructField("links", LongType()), StructField("near", LongType())]))
             .checkpoint())
    links = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(pairs.select(F.col("id").alias("a"), F.col("near").alias("b"))).toDF("id", "component")
    found = distinct.drop("embedding").join(links, "id", "left").join(groups, "id", "left")
    copies = F.coalesce(F.col("n") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component = F.coalesce("component", "id", "vec_id")
    return (rows.drop("embedding").join(found, group, "left")
            .select("vec_id", copies.alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
