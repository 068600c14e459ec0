"""Benchmark decontamination by an FM-index over each shard of the training texts.

A shard is a slice of a task's texts.  Its words become symbols, one for each word of
the benchmark.  An occurrence of a phrase needs a run of benchmark words at least as
long as the shortest phrase, so only such runs enter the index; this loses nothing.
All phrases are then searched backwards at once through the ranks of a wavelet matrix,
occurrences are located by walking to sampled suffix positions, and the spans they
cover are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from roadmart.llm import arrow_text
from roadmart.session import shared_dir

#: Words in a phrase; shorter items are one phrase each.
WINDOW = 10
#: Benchmark text sent to the tasks at once; a larger benchmark takes more passes.
BLOCK_BYTES = 4 << 20
#: Every how many text positions the index keeps a suffix position.
SAMPLE_STEP = 8

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
RESULT = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                     StructField("items", ArrayType(StringType())), StructField("spans", SPANS)])


@dataclass
class Phrases:
    """Distinct phrases as rows of symbols (2 and up, 0 pads the end) and the items that hold them."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its index + 2
    symbols: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    item_index: np.ndarray
    names: np.ndarray  # item ids as strings, in string order


def phrases(item_ids: list, texts: list, window: int = WINDOW) -> Phrases:
    """Cut the items into phrases of ``window`` words. Items without words have none."""
    data, offsets = arrow_text.flat(pa.array(texts, pa.string()))
    low = arrow_text.ALPHANUMERIC[data]
    starts, ends, first = arrow_text.word_bounds(low != 0, offsets)
    vocabulary, symbols = np.unique(arrow_text.span_hashes(low, starts, ends), return_inverse=True)
    counts = np.diff(first)
    per_item = np.where(counts == 0, 0, np.maximum(counts - window + 1, 1))
    item = np.repeat(np.arange(len(counts)), per_item)
    at = arrow_text.spread(per_item, first[:-1])[:, None] + np.arange(window)
    held = at < first[1:][item][:, None]
    rows = np.zeros(at.shape, np.int32)
    rows[held] = symbols[at[held]] + 2
    rows, inverse = np.unique(rows, axis=0, return_inverse=True)
    names, name_of = np.unique(np.array(["" if i is None else str(i) for i in item_ids], object).astype(str),
                               return_inverse=True)
    pairs = np.unique(np.stack([inverse.ravel(), name_of[item]]), axis=1) if len(item) else np.zeros((2, 0), int)
    return Phrases(vocabulary, rows, (rows > 0).sum(1), np.searchsorted(pairs[0], np.arange(len(rows) + 1)),
                   pairs[1], names)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array of integer symbols by prefix doubling."""
    n, reach = len(text), 1
    order = np.argsort(text, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], np.diff(text[order]) != 0]))
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        reach *= 2
    return order


class FMIndex:
    """Backward search and location over a text of small integers that ends with its only 0."""

    def __init__(self, text: np.ndarray, sample_step: int = SAMPLE_STEP):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.size = int(text.max()) + 1
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.size))])
        self.levels = []
        row = self.last
        for bit in range(max(1, (self.size - 1).bit_length()) - 1, -1, -1):
            ones = (row >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(row) - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        #: Where each symbol's run starts in the last level.
        self.leaf = self._descend(np.arange(self.size), np.zeros(self.size, np.int64))
        self.sampled = order % sample_step == 0
        self.order = np.where(self.sampled, order, -1)

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones[at]
            at = np.where((symbols >> bit) & 1 == 1, zeros + before, at - before)
        return at

    def step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that ``symbols`` lengthen: count below plus rank before ``at``."""
        return self.below[symbols] + self._descend(symbols, at) - self.leaf[symbols]

    def search(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each phrase; equal when none does."""
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.last))
        live = np.flatnonzero((rows < self.size).all(1))
        high[(rows >= self.size).any(1)] = 0
        for back in range(1, rows.shape[1] + 1):
            live = live[high[live] > low[live]]
            now = live[lengths[live] >= back]
            symbols = rows[now, lengths[now] - back]
            low[now], high[now] = self.step(symbols, low[now]), self.step(symbols, high[now])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the nearest sampled position."""
        found, waiting, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        rows = rows.copy()
        while len(waiting):
            here = self.sampled[rows]
            found[waiting[here]] = self.order[rows[here]] + steps
            waiting, rows = waiting[~here], rows[~here]
            rows = self.step(self.last[rows], rows)
            steps += 1
        return found


def symbols_of(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's symbol, 0 for words outside the vocabulary."""
    if len(vocabulary) == 0:
        return np.zeros(len(hashes), np.int64)
    low = np.zeros(1 << 16, bool)
    low[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    out = np.zeros(len(hashes), np.int64)
    maybe = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    same = vocabulary[at] == hashes[maybe]
    out[maybe[same]] = at[same] + 2
    return out


def occurrences(symbols: np.ndarray, first: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, word index) of every occurrence in one shard's texts."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(wanted.symbols) == 0 or len(symbols) == 0:
        return none
    starts, ends, _ = arrow_text.word_bounds(symbols != 0, first)
    long = ends - starts >= wanted.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long]
    if len(starts) == 0:
        return none
    # Runs side by side, each closed by symbol 1, and a last 0.
    begin = np.cumsum(sizes + 1) - sizes - 1
    text = np.ones(int((sizes + 1).sum()) + 1, np.int64)
    text[-1] = 0
    word = np.repeat(starts - begin, sizes + 1) + np.arange(len(text) - 1)
    inner = np.ones(len(text) - 1, bool)
    inner[begin + sizes] = False
    text[:-1][inner] = symbols[word[inner]]
    index = FMIndex(text)
    low, high = index.search(wanted.symbols, wanted.lengths)
    counts = high - low
    phrase = np.repeat(np.arange(len(counts)), counts)
    return phrase, word[index.locate(arrow_text.spread(counts, low))]


def _previous(batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words covered by the spans that earlier passes found."""
    spans = batch.column("spans").to_pylist()
    cover = np.zeros(len(starts) + 1, np.int64)
    for row, found in enumerate(spans):
        for span in found:
            cover[np.searchsorted(starts, offsets[row] + span["start"])] += 1
            cover[np.searchsorted(starts, offsets[row] + span["end"])] -= 1
    return np.cumsum(cover)[:-1] > 0


def _search_task(wanted: Phrases, text_column: str, carried: list[str], again: bool, remove: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrow_text.slices(batches, text_column):
            low = arrow_text.ALPHANUMERIC[data]
            starts, ends, first = arrow_text.word_bounds(low != 0, offsets)
            symbols = symbols_of(arrow_text.span_hashes(low, starts, ends), wanted.vocabulary)
            phrase, at = occurrences(symbols, first, wanted)
            cover = np.zeros(len(starts) + 1, np.int64)
            cover += np.bincount(at, minlength=len(cover))
            cover -= np.bincount(at + wanted.lengths[phrase], minlength=len(cover))
            hit = np.cumsum(cover)[:-1] > 0
            document = np.searchsorted(first, at, "right") - 1
            pairs = np.unique(document * max(1, len(wanted.symbols)) + phrase)
            document, phrase = np.divmod(pairs, max(1, len(wanted.symbols)))
            held = np.diff(wanted.item_offsets)[phrase]
            item = wanted.item_index[arrow_text.spread(held, wanted.item_offsets[phrase])]
            keys = np.unique(np.repeat(document, held) * max(1, len(wanted.names)) + item)
            document, item = np.divmod(keys, max(1, len(wanted.names)))
            named = wanted.names[item] != ""
            items = arrow_text.lists(np.bincount(document[named], minlength=batch.num_rows),
                                     pa.array(wanted.names[item[named]].tolist(), pa.string()))
            if again:
                hit |= _previous(batch, offsets, starts)
                items = pa.array([sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(),
                                                                  items.to_pylist(), strict=True)],
                                 pa.list_(pa.string()))
            begin, end, span_first = arrow_text.word_bounds(hit, first)
            spans = np.diff(span_first)
            base = np.repeat(offsets[:-1], spans)
            span_starts, span_ends = starts[begin] - base, ends[end - 1] - base
            total = np.concatenate([[0], np.cumsum(hit)])
            added = {"n_words": pa.array(np.diff(first)), "n_hit": pa.array(np.diff(total[first])), "items": items,
                     "spans": arrow_text.lists(spans, pa.StructArray.from_arrays(
                         [pa.array(span_starts, pa.int32()), pa.array(span_ends, pa.int32())], ["start", "end"]))}
            if remove:
                added[text_column] = _without(batch.column(text_column), data, offsets, span_first,
                                              span_starts, span_ends)
            yield arrow_text.with_results(batch, carried, added)
    return run


def _without(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, span_first: np.ndarray,
             starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    if len(starts) == 0:
        return texts
    out = texts.to_pylist()
    for row in np.flatnonzero(np.diff(span_first)):
        raw, kept, at = data[offsets[row]:offsets[row + 1]].tobytes(), [], 0
        for k in range(span_first[row], span_first[row + 1]):
            kept.append(raw[at:starts[k]])
            at = ends[k]
        out[row] = b"".join([*kept, raw[at:]]).decode("utf-8", "replace")
    return pa.array(out, pa.string())


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW,
                   carried: list[str] | None = None, remove: bool = False,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find each text's words that lie in an occurrence of a benchmark phrase.

    ``benchmark`` has item_id and text.  Adds n_words, n_hit, items (ids of the items
    found, as strings in order) and spans (merged byte ranges of the hit words).  With
    ``remove`` the text column comes back without those spans.  ``carried`` names the
    input columns to return, all by default.

    Null and empty texts have no words and no hits.  Items without words match nothing;
    an item with a null id marks words but is not listed.  Repeated items and texts
    each count on their own.  An empty benchmark leaves every text without hits.
    """
    carried = documents.columns if carried is None else carried
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        wanted = phrases([r[0] for r in rows], [r[1] for r in rows], window)
        last = block == blocks - 1
        keep = carried if last else [*dict.fromkeys([*carried, text_column])]
        added = RESULT
        if remove and last:
            added = StructType([*RESULT, StructField(text_column, StringType())])
        documents = documents.mapInArrow(
            _search_task(wanted, text_column, keep, block > 0, remove and last),
            arrow_text.result_schema(documents.schema, keep, added))
        if not last:
            shared_dir(documents.sparkSession)
            documents = documents.checkpoint()
    return documents
