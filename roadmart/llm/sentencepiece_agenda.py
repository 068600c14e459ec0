"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as its characters.  An agenda holds the adjacent pairs whose joined text
is a piece; the pair of the highest score, leftmost among equals, is merged first, and
its new neighbours join the agenda.  No piece has a space mark after another character,
so each word merges on its own: a slice of texts encodes its distinct words side by
side, one merge a word and round, and looks the repeats up.  Very long words take a
heap each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from roadmart.llm import arrow_text

SPACE = "▁"
#: Words of more characters than this are merged by a heap of their own.
SIDE_BY_SIDE = 192
#: Symbols from here on stand for a character that is no piece itself.
CHARACTER = 1 << 24
NEVER = np.iinfo(np.int32).max

RESULT = StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType()),
                     StructField("agrees", BooleanType())])


class Vocabulary:
    """A model's pieces, and for each pair of symbols the piece that it merges into."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, n = self.library, self.library.get_piece_size()
        plain = [i for i in range(n) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.pieces = {lib.id_to_piece(i): i for i in plain}
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        if not lib.is_byte(int(self.bytes[0])) or any(map(lib.is_unused, range(n))):
            raise ValueError("only merge-type vocabularies with byte pieces and no unused pieces are handled")
        #: Whether words can be merged on their own.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.characters = np.arange(0x110000, dtype=np.int64) + CHARACTER
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.values = arrow_text.mix(np.arange(1, 0x110001, dtype=np.uint64))
        scores = np.array([lib.get_score(i) for i in range(n)])
        _, order = np.unique(-scores, return_inverse=True)
        merges = {}
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol(piece[:cut]), self.symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 25 | right] = i
        self.keys = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.keys.tolist()], np.int64)
        self.order = order.astype(np.int32)[self.merged]
        self.by_pair = dict(zip(self.keys.tolist(), zip(self.order.tolist(), self.merged.tolist(), strict=True),
                                strict=True))

    def symbol(self, text: str) -> int | None:
        return self.pieces.get(text, CHARACTER + ord(text) if len(text) == 1 else None)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda order (NEVER for no merge) and merged piece of each pair."""
        keys = left << 25 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER), self.merged[at]


@lru_cache(maxsize=4)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def merge_one(symbols: list[int], by_pair: dict) -> list[int]:
    """One word's pieces by a heap of (order, left position)."""
    n = len(symbols)
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    agenda = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] < n and (found := by_pair.get(symbols[left] << 25 | symbols[after[left]])):
            heapq.heappush(agenda, (found[0], left, symbols[left], symbols[after[left]], found[1]))

    for i in range(n - 1):
        offer(i)
    while agenda:
        _, left, a, b, merged = heapq.heappop(agenda)
        right = after[left]
        if symbols[left] != a or right >= n or symbols[right] != b:
            continue
        symbols[left], symbols[right] = merged, -1
        after[left] = after[right]
        if after[right] < n:
            before[after[right]] = left
        offer(before[left])
        offer(left)
    return [s for s in symbols if s >= 0]


def merge_words(symbols: np.ndarray, lengths: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge words that stand side by side; returns the symbols left, and how many a word has."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    done_words, done_symbols = [], []
    long = lengths > SIDE_BY_SIDE
    firsts = np.cumsum(lengths) - lengths
    for w in np.flatnonzero(long):
        left = merge_one(symbols[firsts[w]:firsts[w] + lengths[w]].tolist(), vocab.by_pair)
        done_words.append(np.full(len(left), w))
        done_symbols.append(np.array(left, np.int64))
    word, symbols = word[~long[word]], symbols[~long[word]]
    order, merged = np.full(len(symbols), NEVER, np.int32), np.zeros(len(symbols), np.int64)

    def look(at: np.ndarray) -> None:
        order[at] = NEVER
        at = at[at < len(symbols) - 1]
        at = at[word[at] == word[at + 1]]
        order[at], merged[at] = vocab.pairs(symbols[at], symbols[at + 1])

    look(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(order, starts)
        over = np.repeat(best == NEVER, sizes)
        done_words.append(word[over])
        done_symbols.append(symbols[over])
        first = np.flatnonzero((order == np.repeat(best, sizes)) & ~over)
        if len(first) == 0:
            break
        first = first[np.concatenate([[True], word[first][1:] != word[first][:-1]])]
        symbols[first] = merged[first]
        keep = ~over
        keep[first + 1] = False
        moved = np.cumsum(keep) - 1
        word, symbols, order, merged = word[keep], symbols[keep], order[keep], merged[keep]
        first = moved[first]
        look(np.concatenate([first, first[first > 0] - 1]))
    word = np.concatenate([np.zeros(0, np.int64), *done_words])
    back = np.argsort(word, kind="stable")
    return np.concatenate([np.zeros(0, np.int64), *done_symbols])[back], np.bincount(word, minlength=len(lengths))


def with_bytes(symbols: np.ndarray, lengths: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Characters that are no piece become the pieces of their UTF-8 bytes."""
    if not (symbols >= CHARACTER).any():
        return symbols, lengths
    word = np.repeat(np.arange(len(lengths)), lengths)
    points = np.where(symbols >= CHARACTER, symbols - CHARACTER, 0)
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    at = np.repeat(np.arange(len(symbols)), width)
    nth = arrow_text.spread(width, np.zeros(len(width), np.int64))
    rest = points[at] >> (6 * (width[at] - 1 - nth))
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[width[at]]
    value = np.where(nth > 0, 0x80 | (rest & 0x3F), lead | rest)
    out = np.where(symbols[at] >= CHARACTER, vocab.bytes[value], symbols[at])
    return out, np.bincount(word[at], minlength=len(lengths))


def encode(texts: list[str], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts side by side, and how many each text has."""
    texts = vocab.library.normalize(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    firsts = np.cumsum(sizes) - sizes
    begins = np.zeros(len(points), bool)
    if vocab.by_word:
        mark = points == ord(SPACE)
        begins[1:] = mark[1:] & ~mark[:-1]
    begins[firsts[sizes > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(points))[:len(starts)]
    hashes = arrow_text.value_hashes(vocab.values[points], starts, ends)
    order = np.argsort(hashes)
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])[:len(order)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    one = order[new]
    lengths = (ends - starts)[one]
    symbols = vocab.characters[points[arrow_text.spread(lengths, starts[one])]]
    ids, counts = with_bytes(*merge_words(symbols, lengths, vocab), vocab)
    ids = ids[arrow_text.spread(counts[which], (np.cumsum(counts) - counts)[which])]
    totals = np.concatenate([[0], np.cumsum(counts[which])])
    first_word = np.searchsorted(starts, np.append(firsts, len(points)))
    return ids, np.diff(totals[first_word])


def _encode_task(model: bytes, text_column: str, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for batch, _, _ in arrow_text.slices(batches, text_column):
            texts = batch.column(text_column).fill_null("").to_pylist()
            ids, counts = encode(texts, vocab)
            cuts = np.cumsum(counts)
            own = [ids[end - n:end].tolist() for end, n in zip(cuts, counts, strict=True)]
            checked = vocab.library.encode(texts, num_threads=1)
            wrong = sum(a != b for a, b in zip(own, checked, strict=True))
            if wrong:
                raise ValueError(f"the ids of {wrong} of {len(texts)} texts differ from the sentencepiece library's")
            added = {"ids": arrow_text.lists(counts, pa.array(ids, pa.int32())),
                     "decoded": pa.array(vocab.library.decode(own, num_threads=1), pa.string()),
                     "agrees": pa.array([True] * len(texts))}
            yield arrow_text.with_results(batch, carried, added)
    return run


def encode_texts(documents: DataFrame, model_file: str, text_column: str = "text",
                 carried: list[str] | None = None) -> DataFrame:
    """Encode whole texts to piece ids and decode them again.

    Adds ids, decoded and agrees.  Every Arrow batch is checked against the
    sentencepiece library: should a text's ids differ, the job fails, so agrees is true
    in every row.  Null and empty texts have no ids and decode to an empty text.
    ``carried`` names the input columns to return, all by default.  The model file is
    read once, where the job starts, and travels with the tasks.
    """
    carried = documents.columns if carried is None else carried
    with open(model_file, "rb") as file:
        model = file.read()
    return documents.mapInArrow(_encode_task(model, text_column, carried),
                                arrow_text.result_schema(documents.schema, carried, RESULT))
