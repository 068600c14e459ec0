"""Connected components of links between rows, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadmart.session import release_shuffles, shared_dir

#: So many links, some 30 MB, are followed in a single task; more are contracted first.
ONE_TASK = 200_000


def _by_hash(column: str) -> Column:
    return F.struct(F.xxhash64(column).alias("h"), F.col(column).alias("id"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest id that each linked id is connected with."""
    above: dict = {}

    def top(i):
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            above.setdefault(a, a), above.setdefault(b, b)
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    if above:
        kind = batch.column("a").type
        yield pa.RecordBatch.from_pydict({"id": pa.array(list(above), kind), "root": pa.array(map(top, list(above)), kind)})


def components(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """Map every linked id (columns a and b) to the smallest id it is connected with.

    Each round points every id to its neighbour of the lowest hash and contracts the
    links, which leaves a fraction of them; only links between different groups go on.
    Once ``one_task`` or fewer are left, one task follows them to the end.
    Returns id and component.  Ids without links, or linked with themselves alone, have
    no row.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    members = None
    while left := links.count():
        if left <= one_task:
            kind = links.schema["a"].dataType
            near = links.coalesce(1).mapInArrow(_follow, StructType([StructField("id", kind), StructField("root", kind)]))
        else:
            near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            near = near.groupBy("a").agg(F.min(_by_hash("b")).alias("low")).select(
                F.col("a").alias("id"), F.least("low", _by_hash("a"))["id"].alias("root"))
        near = near.checkpoint()
        members = near if members is None else (
            members.alias("m").join(near.alias("n"), F.col("m.root") == F.col("n.id"), "left")
            .select("m.id", F.coalesce("n.root", "m.root").alias("root"))).checkpoint()
        if left <= one_task:
            break
        links = (links.join(near.toDF("a", "ra"), "a").join(near.toDF("b", "rb"), "b")
                 .select(F.col("ra").alias("a"), F.col("rb").alias("b")).where("a <> b").distinct().checkpoint())
        release_shuffles(links.sparkSession)
    if members is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    lowest = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(lowest, "root").select("id", "component")
