"""Near-duplicate texts by DartMinHash signatures of weighted word shingles.

A text's elements are its five-word shingles, as heavy as they are frequent.  Darts are
thrown by hash into the area that an element's weight spans, over ascending ranks: two
texts that share a piece of weight see the same darts there.  Each dart names a
coordinate, which keeps the dart of the lowest rank, so a text throws a number of darts
that depends on the signature, not on its length.  Bands of coordinates bring texts
together, and the true weighted similarity of the shingles decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from roadmart.llm import arrow_text
from roadmart.llm.components import components
from roadmart.session import new_work_dir, release_shuffles, shared_dir

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 two texts meet in a band with probability 0.9996.
BANDS, ROWS = 20, 5
#: The lowest ranks, thrown at in one go; each further area of ranks doubles them.
LOWEST = 1 / 64
#: Texts of each group of a rare element that are compared with the others first.
REGROUPED_HEADS = 4


def elements(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, element) in order: one element for each unit of a shingle's weight.

    A text of one to four words is a single shingle.
    """
    low = arrow_text.ALPHANUMERIC[data]
    starts, ends, first = arrow_text.word_bounds(low != 0, offsets)
    words = arrow_text.span_hashes(low, starts, ends)
    counts = np.diff(first)
    per_text = np.where(counts == 0, 0, np.maximum(counts - SHINGLE + 1, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    at = arrow_text.spread(per_text, first[:-1])
    shingle = np.zeros(len(at), np.uint64)
    for step in range(SHINGLE):
        inside = at + step < first[1:][text]
        word = words[np.minimum(at + step, max(0, len(words) - 1))] if len(words) else shingle
        shingle = np.where(inside, arrow_text.mix(shingle + word + np.uint64(step)), shingle)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])])[:len(text)]
    run = np.flatnonzero(new)
    nth = np.arange(len(text)) - np.repeat(run, np.diff(np.append(run, len(text))))
    return text, arrow_text.mix(shingle + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _unit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def darts(owner: np.ndarray, element: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, rank, dart) of the darts that hit ranks low to high: one a unit of area on average."""
    seed = arrow_text.mix(element + np.uint64(int(high / LOWEST)))
    chance, size = _unit(seed), high - low
    number, term, total = np.zeros(len(seed), np.int64), np.exp(-size), np.exp(-size)
    for n in range(1, int(20 + 4 * size)):
        number += chance >= total
        term *= size / n
        total += term
    which = np.repeat(np.arange(len(seed)), number)
    nth = arrow_text.spread(number, np.zeros(len(number), np.int64)).astype(np.uint64)
    dart = arrow_text.mix(seed[which] + (nth + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return owner[which], low + size * _unit(arrow_text.mix(dart)), dart


def signatures(owner: np.ndarray, element: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart of each coordinate; rows of texts without elements stay 0."""
    width = BANDS * ROWS
    best = np.zeros((texts, width), np.uint64)
    weight = np.bincount(owner, minlength=texts)
    open_ = weight > 0
    reach = width * (np.log(width) + 2) / np.maximum(weight, 1)
    low, high = 0.0, LOWEST
    while open_.any():
        live = open_[owner]
        text, rank, dart = darts(owner[live], element[live], low, high)
        slot = text * width + (dart % np.uint64(width)).astype(np.int64)
        order = np.lexsort((rank, slot))
        slot, dart = slot[order], dart[order]
        first = np.concatenate([[True], slot[1:] != slot[:-1]])[:len(slot)]
        slot, dart = slot[first], dart[first]
        free = best.ravel()[slot] == 0
        best.ravel()[slot[free]] = dart[free] | np.uint64(1)
        low, high = high, high * 2
        open_ &= (low < reach) | (best == 0).any(1)
        open_ &= (best == 0).any(1)
    return best


def bands(best: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    out = np.zeros((len(best), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        out = arrow_text.mix(out + best[:, row::ROWS])
    return out.view(np.int64)


def _signature_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in arrow_text.slices(batches, "text"):
        owner, element = elements(data, offsets)
        sizes = np.bincount(owner, minlength=batch.num_rows)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(element, dtype=np.uint64)])
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        found = bands(signatures(owner, element, batch.num_rows))
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "size": pa.array(sizes),
            "content": pa.array((sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64)),
            "bands": arrow_text.lists(np.full(len(sizes), BANDS), pa.array(found.ravel()))})


def _element_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in arrow_text.slices(batches, "text"):
        owner, element = elements(data, offsets)
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "elements": arrow_text.lists(
                np.bincount(owner, minlength=batch.num_rows), pa.array((element >> np.uint64(32)).astype(np.uint32)
                                                                       .view(np.int32)))})


def _links(buckets: DataFrame, contents: DataFrame) -> DataFrame | None:
    """Links of similarity 0.8 or more that connect all texts which share a band.

    Every band's group picks a head, which is compared with the group's other texts and
    leaves.  That joins near copies, so groups that are connected throughout leave too.
    The texts of the others, mostly unlike ones around a common passage, are grouped anew by their
    rarest elements.  A few heads a group join what is left of near copies there, and the
    last step compares every two texts that could still be alike and aren't connected.
    """
    links = None
    for heads in (1, REGROUPED_HEADS, None):
        if buckets.isEmpty():
            break
        picked = _heads(buckets, heads)
        found = _similar(buckets, picked, contents).checkpoint()
        links = found if links is None else links.union(found)
        if heads is None:
            break
        groups = components(links).toDF("id", "now")
        buckets = (buckets.join(picked.select("band", F.col("a").alias("id")), ["band", "id"], "left_anti")
                   .join(groups, "id", "left").withColumn("component", F.coalesce("now", "id")).drop("now"))
        buckets = _undecided(buckets)
        if heads == 1:
            buckets = _undecided(_by_rare_elements(buckets, contents))
        buckets = buckets.checkpoint()
        release_shuffles(buckets.sparkSession)
    return links


def _heads(buckets: DataFrame, number: int | None) -> DataFrame:
    """About ``number`` texts of each group, or all, of those that can be the smaller of a pair."""
    early = buckets.where("early")
    text = F.struct("id", "size", "component", "rest")
    if number is None:
        early = early.select("band", text.alias("head"))
    else:
        early = early.groupBy("band", F.pmod(F.xxhash64("id", "band"), F.lit(number)).alias("salt")).agg(F.min(text).alias("head"))
    return early.select("band", F.col("head.id").alias("a"), F.col("head.size").alias("n"),
                        F.col("head.component").alias("c"), F.col("head.rest").alias("r"))


def _similar(buckets: DataFrame, heads: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs of a head and an unconnected text of its group that are alike.

    Of n and m elements, alike texts share s / (1 + s) * (n + m) at least, all of them
    among the rest of either text, from the first shared element on.
    """
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("n") + F.col("size")) - 1e-6
    pairs = (buckets.join(heads, "band").where("c <> component").where(F.least("r", "rest") >= least)
             .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(contents.toDF("a", "x"), "a").join(contents.toDF("b", "y"), "b")
            .where(shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _by_rare_elements(buckets: DataFrame, contents: DataFrame) -> DataFrame:
    """Group the texts by their rarest elements and their size instead of their bands.

    Of n elements, two texts of similarity s share at least s * n.  So they share one
    among the n - s * n + 1 rarest, in any order common to all texts.  The smaller text
    of a pair shares 2 s / (1 + s) * n at least, so its first shared element stands
    further up still: only texts that hold an element that early need to be heads.
    Sizes differ by the factor s at most, so each text joins its class of sizes and the next.
    """
    texts = buckets.select("id", "size", "component").distinct()
    held = texts.join(contents, "id").select("id", "size", "component", F.explode("elements").alias("element"))
    common = held.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "element")))
    size_class = F.floor(-F.log("size") / math.log(SIMILARITY))
    rare = (held.join(common, "element", "left").groupBy("id", "size", "component").agg(order.alias("all"))
            .select("id", "size", "component", F.posexplode(F.slice("all", 1, _prefix(F.col("size")))).alias("place", "rare"))
            .where("rare.n > 1").withColumn("rest", F.col("size") - F.col("place")))
    return (rare.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
            .select("id", "size", F.xxhash64("rare.element", "class").alias("band"), "component", "rest",
                    (F.col("rest") >= 2 * SIMILARITY / (1 + SIMILARITY) * F.col("size") - 1e-6).alias("early")))


def _prefix(size: Column) -> Column:
    return (size - F.ceil(size * SIMILARITY - 1e-9) + 1).cast("int")


def _undecided(buckets: DataFrame) -> DataFrame:
    mixed = (buckets.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.max("early").alias("early")).where("early AND low <> high").select("band"))
    return buckets.join(mixed, "band", "left_semi")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose five-word shingles have a weighted Jaccard similarity of 0.8 or more.

    Returns one row per document: the key, component_id (the smallest key in its group)
    and kept (true for that one).  Texts of the same shingles are one text from the start,
    so groups of copies cost a row each.  Null texts and texts without words are in no
    group but their own; documents without a key are left out.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType
    work = new_work_dir(spark, "near-duplicates")
    texts.mapInArrow(_signature_task, StructType([
        StructField("id", kind), StructField("size", LongType()), StructField("content", LongType()),
        StructField("bands", ArrayType(LongType()))])).write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")
    alike = signed.where("size > 0").groupBy("content", "size").agg(F.min(F.struct("id", "bands")).alias("first"))
    buckets = alike.select(F.col("first.id").alias("id"), "size", F.explode("first.bands").alias("band"))
    buckets = _undecided(buckets.withColumns({"component": F.col("id"), "rest": F.col("size"), "early": F.lit(True)})).checkpoint()
    chosen = texts.join(buckets.select("id").distinct(), "id", "left_semi")
    chosen.mapInArrow(_element_task, StructType([
        StructField("id", kind), StructField("elements", ArrayType(IntegerType()))])).write.parquet(f"{work}/elements")
    links = _links(buckets, spark.read.parquet(f"{work}/elements").dropDuplicates(["id"]))
    first = alike.select("content", "size", F.col("first.id").alias("first"))
    member = signed.select("id", "size", "content").join(first, ["content", "size"], "left")
    if links is not None:
        member = member.join(components(links).toDF("first", "component"), "first", "left")
    else:
        member = member.withColumn("component", F.lit(None).cast(kind))
    group = F.coalesce("component", "first", "id")
    return member.select(F.col("id").alias(key), group.alias("component_id"), (F.col("id") == group).alias("kept"))
