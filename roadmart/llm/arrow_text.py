"""Arrow batches of texts as flat byte arrays, cut into slices of bounded size.

Operators that run numpy inside ``mapInArrow`` share these helpers.  Null texts
count as empty.  Result columns replace input columns of the same name, as
``withColumn`` does, so clashing extra columns never fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructField, StructType

#: Text bytes handled at once in a Python worker; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the n + 1 offsets that part them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of at most ``most`` text bytes, with the texts laid flat."""
    for batch in batches:
        data, offsets = flat(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def result_schema(schema: StructType, carried: list[str], added: StructType) -> StructType:
    """The carried input fields that no added field replaces, then the added ones."""
    names = set(added.names)
    return StructType([StructField(f.name, f.dataType) for f in schema
                       if f.name in carried and f.name not in names] + list(added))


def with_results(batch: pa.RecordBatch, carried: list[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = {n: batch.column(n) for n in batch.schema.names if n in carried and n not in added}
    return pa.RecordBatch.from_pydict(columns | added)


def letter_table(word_bytes) -> np.ndarray:
    """For each byte its A-Z lower-cased self where it belongs to words, else 0."""
    table = np.zeros(256, np.uint8)
    for b in range(1, 256):
        low = b + 32 if 0x41 <= b <= 0x5A else b
        table[b] = low if word_bytes(low) else 0
    return table


#: Words of digits, letters a-z and everything beyond ASCII.
ALPHANUMERIC = letter_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
#: Words parted by space, tab and line breaks.  NUL bytes belong to words; they take
#: the value of A, which lower-casing leaves free.
NOT_BLANK = letter_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
NOT_BLANK[0] = 0x41


def word_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, parted at ``offsets``, and the
    index of each text's first run (n + 1 values)."""
    if len(inside) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n + 1:
        _powers = np.full(n + 1, _RADIX, np.uint64)
        _inverses = np.full(n + 1, _RADIX_INVERSE, np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans: equal for equal bytes wherever they stand."""
    return value_hashes(_BYTE_VALUES[data], starts, ends)


def value_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same over any array of well-mixed 64-bit values."""
    _grow(max(len(values), SLICE_BYTES))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """A list array whose rows take the next ``counts`` values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def spread(counts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The indices firsts[i], firsts[i] + 1, ... of ``counts[i]`` each, side by side."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(firsts - ends + counts, counts)


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the number, or the summed counts, of each."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts
