"""Removal of long byte strings that occur earlier in the corpus, with suffix arrays.

Every string of LENGTH bytes holds one anchor: the SEED bytes of the lowest hash in it.
Equal strings have equal anchors at equal places, so copies meet by anchor.  An anchor's
surroundings hold the strings that it is the anchor of, and no others.  Where surroundings are equal, all but the
first are copies throughout.  Other surroundings can only share a string if they agree in
half of what it has besides the anchor, on the left or on the right.  Those that do are
cut to the bytes that they have in common with any other around their anchor.  All but the
first of equal parts are copies again; the rest are laid side by side, and their suffix array
brings equal strings together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from roadmart.llm import arrow_text
from roadmart.llm.grouped_suffixes import suffix_array
from roadmart.session import new_work_dir

LENGTH = 100
SEED = 32
#: Any string around an anchor has this many bytes on one side of it at least.
HALF = (LENGTH - SEED) // 2
#: Groups of anchors whose suffixes are sorted together, for each shuffle partition.
GROUPS = 8

_PLACE = np.uint64((1 << 34) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash, start, end) of the anchors of all strings of LENGTH bytes that lie within a text.

    From start to end reach the strings that have this anchor; they start side by side."""
    sizes = np.diff(offsets)
    windows = arrow_text.spread(np.maximum(sizes - LENGTH + 1, 0), offsets[:-1])
    if len(windows) == 0:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none
    at = np.arange(len(data) - SEED + 1)
    hashes = arrow_text.span_hashes(data, at, at + SEED)
    low, reach, width = hashes & ~_PLACE | at.astype(np.uint64), 1, LENGTH - SEED + 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    chosen = (low[windows] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], len(chosen)) - 1
    place = chosen[first]
    return place, hashes[place], windows[first], windows[last] + LENGTH


def _anchor_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in arrow_text.slices(batches, "text"):
        place, hashes, start, end = anchors(data, offsets)
        text = np.searchsorted(offsets, place, "right") - 1
        around = arrow_text.mix(arrow_text.span_hashes(data, start, end) + (place - start).astype(np.uint64))
        base = offsets[text]
        sides = {}
        for side, begin in (("left", place - HALF), ("right", place + SEED)):
            whole = (begin >= start) & (begin + HALF <= end)
            found = arrow_text.span_hashes(data, np.where(whole, begin, 0), np.where(whole, begin + HALF, 0))
            sides[side] = pa.array(found.view(np.int64), mask=~whole)
        yield pa.RecordBatch.from_pydict({
            "anchor": pa.array(hashes.view(np.int64)), "around": pa.array(around.view(np.int64)),
            "id": batch.column("id").take(pa.array(text)), "at": pa.array((place - base).astype(np.int32)),
            "start": pa.array((start - base).astype(np.int32)), "end": pa.array((end - base).astype(np.int32)), **sides})


def _cut_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"anchor": [], "id": [], "start": [], "at": [], "bytes": []}
        for id_, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places")), strict=True):
            raw = text.encode()
            for p in places:
                out["anchor"].append(p["anchor"])
                out["id"].append(id_)
                out["start"].append(p["start"])
                out["at"].append(p["at"])
                out["bytes"].append(raw[p["start"]:p["end"]])
        yield pa.RecordBatch.from_arrays([pa.array(out["anchor"], pa.int64()), pa.array(out["id"], batch.schema.field("id").type),
                                          pa.array(out["start"], pa.int32()), pa.array(out["at"], pa.int32()),
                                          pa.array(out["bytes"], pa.binary())],
                                         ["anchor", "id", "start", "at", "bytes"])


def _in_common(anchor: np.ndarray, sides: list[bytes]) -> np.ndarray:
    """How many first bytes each side has in common with any other side of the same anchor."""
    width = LENGTH - SEED
    rows = np.empty((len(sides), 8 + width), np.uint8)
    rows[:, :8] = anchor.astype(">i8").view(np.uint8).reshape(-1, 8)
    rows[:, 8:] = np.frombuffer(b"".join(s.ljust(width, b"\xff") for s in sides), np.uint8).reshape(-1, width)
    order = np.argsort(rows.view(f"S{8 + width}").ravel())
    # The most alike stand side by side in order; the last column ends every comparison.
    differ = np.ones((len(sides) + 1, 9 + width), bool)
    differ[1:-1, :-1] = rows[order[1:]] != rows[order[:-1]]
    alike = np.argmax(differ, axis=1)
    out = np.empty(len(sides), np.int64)
    out[order] = np.maximum(alike[1:], alike[:-1]) - 8
    return np.clip(out, 0, [len(s) for s in sides])


def shared_parts(anchor: np.ndarray, place: np.ndarray, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in each of the surroundings, of what can be in others of its anchor, which is at ``place``.

    Where that is shorter than LENGTH, no string is shared."""
    left = _in_common(anchor, [b[:p][::-1] for b, p in zip(raw, place.tolist(), strict=True)])
    right = _in_common(anchor, [b[p + SEED:] for b, p in zip(raw, place.tolist(), strict=True)])
    return place - left, place + SEED + right


def _same_as_next(text: bytes, order: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """Whether the string at each place is, byte for byte, the one at the next place in suffix order."""
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)
    same = np.zeros(max(len(order) - 1, 0), bool)
    for at in range(0, len(same), step):
        rows = strings[order[at:at + step + 1]]
        same[at:at + step] = (rows[1:] == rows[:-1]).all(axis=1)
    return same


def _match_task(table: pa.Table) -> pa.Table:
    """Spans of strings that another of the group's surroundings holds earlier."""
    table = table.sort_by([("id", "ascending"), ("start", "ascending")])
    raw, begin = table.column("bytes").to_pylist(), table.column("start").to_numpy()
    anchor, place = table.column("anchor").to_numpy(), table.column("at").to_numpy() - begin
    cut, end = shared_parts(anchor, place, raw)
    held = np.flatnonzero(end - cut >= LENGTH)
    raw = [raw[i][cut[i]:end[i]] for i in held]
    # Parts that are equal now are copies throughout, like equal surroundings.
    spans = pa.table({"id": table.column("id"), "start": pa.array((begin + cut).astype(np.int32)),
                      "end": pa.array((begin + end).astype(np.int32))}).take(pa.array(held))
    keys = zip(anchor[held].tolist(), (place - cut)[held].tolist(), raw, strict=True)
    begins = zip(spans.column("id").to_pylist(), spans.column("start").to_pylist(), strict=True)
    seen: dict[tuple, tuple] = {}
    copy = np.array([seen.setdefault(key, at) != at for key, at in zip(keys, begins, strict=True)], bool)
    copies, table = spans.filter(pa.array(copy)), spans.filter(pa.array(~copy))
    raw, begin = [raw[i] for i in np.flatnonzero(~copy)], table.column("start").to_numpy()
    if not raw:
        return copies
    sizes = np.array([len(b) for b in raw])
    text = b"\xff".join(raw)  # a byte that UTF-8 never uses
    first = np.cumsum(sizes + 1) - sizes - 1
    places = arrow_text.spread(sizes - LENGTH + 1, first)
    owner = np.full(len(text), -1)
    owner[places] = np.repeat(np.arange(len(raw)), sizes - LENGTH + 1)
    order = np.array(suffix_array(text), np.int64)
    order = order[owner[order] >= 0]
    group = np.cumsum(np.concatenate([[0], ~_same_as_next(text, order)]))
    start = begin[owner[order]] + order - first[owner[order]]
    document = np.unique(np.array(table.column("id").to_pylist()), return_inverse=True)[1][owner[order]]
    rank = np.lexsort((start, document, group))
    group, document, start, order = group[rank], document[rank], start[rank], order[rank]
    top = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    top = np.repeat(top, np.diff(np.append(top, len(group))))
    later = np.flatnonzero((document != document[top]) | (start != start[top]))
    found = pa.table({"id": table.column("id").take(pa.array(owner[order[later]])),
                      "start": pa.array(start[later].astype(np.int32)),
                      "end": pa.array((start[later] + LENGTH).astype(np.int32))})
    return pa.concat_tables([copies, found])


def merge(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _remove_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw, at, parts = (text or "").encode(), 0, []
            runs = merge([(s["start"], s["end"]) for s in found or []])
            for start, end in runs:
                parts.append(raw[at:start])
                at = end
            parts.append(raw[at:])
            sizes.append(len(raw))
            removed.append(sum(b - a for a, b in runs))
            spans.append([{"start": a, "end": b} for a, b in runs])
            kept.append(b"".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "spans", "sha256", "kept"])


def _shared(side: str) -> Column:
    """Whether other surroundings of the anchor agree on this side."""
    alike = Window.partitionBy("anchor", side)
    return F.col(side).isNotNull() & (F.min("around").over(alike) != F.max("around").over(alike))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte of a 100-byte string that also starts earlier.

    Earlier means in a text of a smaller key, or further up in the same text.  Returns
    the key, n_bytes, n_removed, spans (removed byte ranges), sha256 and kept (the
    remaining bytes; a cut may split a character).  Null texts count as empty, and texts
    under 100 bytes stay whole.  Keys are unique and not null.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "repeats")
    texts = documents.select(F.col(key).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType
    span = [StructField("start", IntegerType()), StructField("end", IntegerType())]
    held = texts.mapInArrow(_anchor_task, StructType([
        StructField("anchor", LongType()), StructField("around", LongType()), StructField("id", kind),
        StructField("at", IntegerType()), *span, StructField("left", LongType()), StructField("right", LongType())]))
    same, place = Window.partitionBy("anchor", "around"), F.struct("id", "at")
    held = (held.repartition("anchor").withColumn("copy", place > F.min(place).over(same))
            .withColumn("mixed", _shared("left") | _shared("right")))
    held.where("copy OR mixed").select("anchor", "id", "at", "start", "end", "copy").write.parquet(f"{work}/anchors")
    held = spark.read.parquet(f"{work}/anchors")
    places = held.where("NOT copy").groupBy("id").agg(F.collect_list(F.struct("anchor", "at", "start", "end")).alias("places"))
    around = texts.join(places, "id").mapInArrow(_cut_task, StructType([
        StructField("anchor", LongType()), StructField("id", kind), StructField("start", IntegerType()),
        StructField("at", IntegerType()), StructField("bytes", BinaryType())]))
    groups = GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    matched = (around.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
               .applyInArrow(_match_task, StructType([StructField("id", kind), *span])))
    spans = (held.where("copy").select("id", "start", "end").union(matched)
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    result = texts.join(spans, "id", "left").mapInArrow(_remove_task, StructType([
        StructField("id", kind), StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
        StructField("spans", ArrayType(StructType(span))), StructField("sha256", StringType()),
        StructField("kept", BinaryType())]))
    return result.withColumnRenamed("id", key)
