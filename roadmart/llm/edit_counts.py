"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens are cut into segments, the leaves of a tree that holds the tokens
below every node.  An edit encodes only the segments it touches, from far enough before
it that no earlier pre-token can change, to the next segment where the pre-tokens fall
into step again; then the sums on the way to the root are mended.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from roadmart.llm import arrow_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token that can decide where it ends.
REACH = 3
#: Pre-tokens in a segment.
SEGMENT = 16
#: Pre-tokens whose counts a worker remembers.
REMEMBERED = 400_000

EDITS = "array<struct<start:int,end:int,text:string>>"


class Counter:
    """Counts the tokens of pre-tokens, remembering the last ones."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, encode = self.known, self.encoding.encode_ordinary
        for piece in {p for p in pieces if p not in known}:
            known[piece] = len(encode(piece))
        return [known[p] for p in pieces]


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> Counter:
    return Counter(ranks)


class SegmentTree:
    """Characters of each segment, and token sums: node i has the children 2i and 2i + 1."""

    def __init__(self, sizes: np.ndarray, sums: np.ndarray):
        self.sizes, self.sums = sizes, sums

    @classmethod
    def of(cls, text: str, tokens: Counter) -> SegmentTree:
        pieces = tokens.split.findall(text)
        cuts = np.arange(0, len(pieces), SEGMENT)
        if len(pieces) == 0:
            return cls(np.zeros(1, np.int64), np.zeros(2, np.int64))
        counts = np.add.reduceat(np.array(tokens.count(pieces)), cuts)
        sizes = np.add.reduceat(np.array([len(p) for p in pieces]), cuts)
        width = 1 << (len(cuts) - 1).bit_length()
        sums = np.zeros(2 * width, np.int64)
        sums[width:width + len(cuts)] = counts
        while width > 1:
            sums[width // 2:width] = sums[width:2 * width].reshape(-1, 2).sum(1)
            width //= 2
        return cls(sizes, sums)

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def edit(self, text: str, start: int, end: int, new: str, tokens: Counter) -> tuple[str, int]:
        """Replace text[start:end]; returns the new text and how many characters were encoded."""
        starts = np.cumsum(self.sizes) - self.sizes
        first = max(0, int(np.searchsorted(starts, start - REACH, "right")) - 1)
        while first and starts[first - 1] == starts[first]:
            first -= 1
        after, shift = text[:start] + new + text[end:], len(new) - (end - start)
        later = np.flatnonzero((starts >= end) & (self.sizes > 0))
        later = later[later > first]
        steps = dict(zip((starts[later] + shift).tolist(), later.tolist(), strict=True))
        at, pieces = int(starts[first]), []
        begin = at
        while at < len(after) and not (at >= start + len(new) and at in steps):
            piece = tokens.split.match(after, at)[0]
            pieces.append(piece)
            at += len(piece)
        last = steps[at] if at < len(after) else len(starts)
        leaf = len(self.sums) // 2
        self.sizes[first:last] = 0
        self.sizes[first] = at - begin
        for segment in range(first, last):
            node = leaf + segment
            change = (sum(tokens.count(pieces)) if segment == first else 0) - self.sums[node]
            while node and change:
                self.sums[node] += change
                node //= 2
        return after, at - begin


TREE = StructType([StructField("sizes", ArrayType(IntegerType())), StructField("sums", ArrayType(IntegerType()))])
RESULT = StructType([StructField("tree", TREE), StructField("n_tokens", LongType()),
                     StructField("n_before", LongType()), StructField("n_encoded_chars", LongType())])


def _edit_task(ranks: bytes, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(ranks)
        for batch, _, _ in arrow_text.slices(batches, "text"):
            trees = batch.column("tree").to_pylist() if "tree" in batch.schema.names else [None] * batch.num_rows
            texts, out, before, encoded = batch.column("text").to_pylist(), [], [], []
            for row, edits in enumerate(batch.column("edits").to_pylist()):
                text, tree, total = texts[row] or "", trees[row], 0
                tree = (SegmentTree(*(np.array(tree[k], np.int64) for k in ("sizes", "sums"))) if tree
                        else SegmentTree.of(text, tokens))
                before.append(tree.total)
                for e in sorted(edits or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                    start, end = min(e["start"], len(text)), min(e["end"], len(text))
                    text, n = tree.edit(text, start, max(start, end), e["text"] or "", tokens)
                    total += n
                if edits:
                    texts[row] = text
                out.append(tree)
                encoded.append(total)
            numbers = lambda k: arrow_text.lists(  # one list of a tree's numbers for each text
                np.array([len(getattr(t, k)) for t in out]), pa.array(np.concatenate([getattr(t, k) for t in out]), pa.int32()))
            yield arrow_text.with_results(batch, carried, {
                "text": pa.array(texts, pa.string()),
                "tree": pa.StructArray.from_arrays([numbers("sizes"), numbers("sums")], ["sizes", "sums"]),
                "n_tokens": pa.array([t.total for t in out]), "n_before": pa.array(before), "n_encoded_chars": pa.array(encoded)})
    return run


def apply_edits(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Apply each document's edits and return its new text, tree and token counts.

    ``documents`` has text and edits (character ranges of that text that don't overlap,
    and what replaces them).  A column tree from an earlier call saves counting afresh.
    Adds n_tokens, n_before and n_encoded_chars (characters encoded for the edits).
    Null texts count as empty, null edits as none, and ranges beyond the end are cut.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    carried = [c for c in documents.columns if c != "edits"]
    added = StructType([StructField("text", StringType()), *RESULT])
    return documents.mapInArrow(_edit_task(ranks, carried), arrow_text.result_schema(documents.schema, carried, added))
