"""Language-model scores from a probabilistic suffix tree over the letters of a corpus.

A text is spelt as its words in lower case, each followed by a space, and an end sign.
Contexts of up to DEPTH letters are counted over all training texts.  A context becomes
a state when it is frequent enough and its next-letter distribution diverges from that
of its longest shorter state.  Each state's distribution is smoothed with that state's,
down to an even spread over all bytes, and a letter is scored in the longest state that
ends the text before it.

The tree is a table of letter sequences with their probabilities, spread over the cluster.
Blocks of texts ask its parts for the sequences that they hold, so no task needs all of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StructField, StructType)

from roadmart.llm import arrow_text
from roadmart.session import new_work_dir

DEPTH = 6
#: Contexts up to this depth are few; deeper ones are worked out together in the task that has their nearest letters.
SHALLOW = 2
#: Occurrences that a context needs to become a state, however large the corpus is.
LEAST_COUNT = 2
#: Log-likelihood gain in nats that makes a context a state of its own.
LEAST_GAIN = 10.0
#: Weight of the shorter state's distribution, for each kind of letter that followed.
PRIOR = 4.0
#: Text bytes whose words are looked up together.
BLOCK_BYTES = 16 << 20
#: Letter sequences held in a task before they are passed on.
HELD = 4 << 20
#: Letter sequences that are added up and passed on at once, about.
AT_ONCE = 1 << 17
#: Letter sequences whose deep contexts are worked out together, on average.
GROUPED = 400_000

END, SPACE = 0x0A, 0x20
#: Spreads letter sequences over the parts.
PRIME = 1_000_000_007


def spell(low: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as letters, DEPTH zeros before each, and the n + 1 places where they begin."""
    sizes, texts = ends - starts, np.arange(len(first) - 1)
    text = np.repeat(texts, np.diff(first))
    upto = np.concatenate([[0], np.cumsum(sizes + 1)])
    begins = upto[first] + np.append(texts, len(texts)) * (DEPTH + 1)
    out = np.zeros(begins[-1], np.uint8)
    at = upto[:-1] + text * (DEPTH + 1) + DEPTH
    out[arrow_text.spread(sizes, at)] = low[arrow_text.spread(sizes, starts)]
    out[at + sizes] = SPACE
    out[begins[1:] - 1] = END
    return out, begins


def _sequences(letters: np.ndarray) -> np.ndarray:
    """For each letter the DEPTH letters before it, the nearest in the highest byte, and itself in the lowest."""
    padded = np.concatenate([np.zeros(7, np.uint8), letters])
    wide = np.ndarray(len(letters), "<u8", padded, strides=(1,))[letters > 0]
    return (wide & np.uint64(0x00FFFFFFFFFFFF00) | wide >> np.uint64(56)).astype(np.int64)


def merged(tallies: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sum of tallies (keys in order, counts), a range of keys at a time, so that little of them is copied at once."""
    longest = max((keys for keys, _ in tallies), key=len)
    bounds = longest[AT_ONCE // len(tallies) + 1::AT_ONCE // len(tallies) + 1]
    cuts = [[0, *np.searchsorted(keys, bounds), len(keys)] for keys, _ in tallies]
    for i in range(len(bounds) + 1):
        yield arrow_text.tally(*(np.concatenate([t[which][c[i]:c[i + 1]] for t, c in zip(tallies, cuts)]) for which in (0, 1)))


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sent() -> Iterator[pa.RecordBatch]:
        for sums in merged(held):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in sums], ["sequence", "n"])

    held, size = [], 0
    for batch, data, offsets in arrow_text.slices(batches, "text"):
        low = arrow_text.NOT_BLANK[data]
        letters, begins = spell(low, *arrow_text.word_bounds(low != 0, offsets))
        found = _sequences(letters)
        training = np.repeat(batch.column("training").to_numpy(zero_copy_only=False), np.diff(begins))[letters > 0]
        others = arrow_text.tally(found[~training])[0]
        held += [arrow_text.tally(found[training]), (others, np.zeros(len(others), np.int64))]
        size += len(held[-2][0]) + len(others)
        if size > HELD:
            held = [tuple(np.concatenate(arrays) for arrays in zip(*merged(held)))]
            size = len(held[0][0])
            if size > HELD // 2:
                yield from sent()
                held, size = [], 0
    if held:
        yield from sent()


def _deepen(counts: pa.Table, chances: pa.Table) -> pa.Table:
    """The chances of all sequences that share their nearest letters, from those of their shallow contexts."""
    sequences, numbers = counts.column("sequence").to_numpy(), counts.column("n").to_numpy()
    above, p = chances.column("sequence").to_numpy(), chances.column("p").to_numpy()
    order = np.argsort(above)
    above, p = above[order], p[order]
    if len(sequences) == 0:
        return pa.table({"sequence": sequences, "p": p[:0]})
    for depth in range(SHALLOW + 1, DEPTH + 1):
        keys, n = arrow_text.tally(sequences >> 8 * (DEPTH - depth + 1) << 8 | sequences & 0xFF, numbers)
        shorter = p[np.searchsorted(above, keys >> 16 << 8 | keys & 0xFF)]
        context = keys >> 8
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[:len(keys)])
        sizes = np.diff(np.append(first, len(keys)))

        def over(values: np.ndarray, first=first, sizes=sizes) -> np.ndarray:
            return np.repeat(np.add.reduceat(values, first), sizes)

        total, prior, known = over(n), PRIOR * over((n > 0).astype(int)), n > 0
        gains = np.zeros(len(n))
        gains[known] = n[known] * np.log(n[known] / total[known] / shorter[known])
        state = (total >= LEAST_COUNT) & (over(gains) >= LEAST_GAIN) & (context & 0xFF != 0)
        above, p = keys, np.where(state, (n + prior * shorter) / np.maximum(total + prior, 1), shorter)
    return pa.table({"sequence": above, "p": p})


def fit(documents: DataFrame) -> DataFrame:
    """The probability p of the last letter of every sequence in ``documents`` (text, training).

    Only texts with training set are learnt from.  Null texts count as empty.
    """
    counted = documents.select("text", "training").mapInArrow(_count_task, "sequence long, n long")
    work = f"{new_work_dir(documents.sparkSession, 'sequences')}/counts"
    # Without the repartition each task would first try to combine sequences that it has only once.
    counted.repartition("sequence").groupBy("sequence").agg(F.sum("n").alias("n")).write.parquet(work)
    counts = documents.sparkSession.read.parquet(work)
    letter, known = F.col("sequence").bitwiseAND(0xFF), F.col("n") > 0
    # The nearest letters of each sequence and its last one; the letters between are zero.
    near = 8 * (DEPTH - SHALLOW + 1)
    few = counts.groupBy(F.shiftleft(F.shiftright("sequence", near), near).bitwiseOR(letter).alias("sequence")).agg(
        F.sum("n").alias("n")).checkpoint()
    chances = None
    for depth in range(SHALLOW + 1):
        context = F.shiftright("sequence", 8 * (DEPTH - depth + 1))
        level = (few.groupBy(F.shiftleft(context, 8).bitwiseOR(letter).alias("sequence")).agg(F.sum("n").alias("n"))
                 .withColumn("context", F.shiftright("sequence", 8)))
        if chances is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            shorter = F.shiftleft(F.shiftright("context", 8), 8).bitwiseOR(letter)
            level = level.withColumn("above", shorter).join(
                chances.select(F.col("sequence").alias("above"), F.col("p").alias("shorter")), "above")
        own = Window.partitionBy("context")
        level = (level.withColumn("total", F.sum("n").over(own))
                 .withColumn("prior", PRIOR * F.sum(known.cast("int")).over(own))
                 .withColumn("gain", F.sum(F.when(known, F.col("n") * F.ln(F.col("n") / F.col("total") / F.col("shorter"))))
                             .over(own)))
        state = F.col("total") > 0
        if depth:  # a context that reaches back before its text has a zero there
            state = ((F.col("total") >= LEAST_COUNT) & (F.col("gain") >= LEAST_GAIN)
                     & (F.col("context").bitwiseAND(0xFF) != 0))
        smooth = (F.col("n") + F.col("prior") * F.col("shorter")) / (F.col("total") + F.col("prior"))
        chances = level.select("sequence", F.when(state, smooth).otherwise(F.col("shorter")).alias("p"))
    groups = 1 + counts.count() // GROUPED

    def dealt(nearest: Column) -> Column:
        return F.pmod(F.xxhash64(nearest), F.lit(groups)).alias("group")
    return (counts.groupBy(dealt(F.shiftright("sequence", near))).cogroup(chances.groupBy(dealt(F.shiftright("sequence", 8))))
            .applyInArrow(_deepen, "sequence long, p double"))


WORDS = StructType([StructField("part", IntegerType()), StructField("block", LongType()),
                    StructField("words", BinaryType()), StructField("counts", BinaryType()),
                    StructField("sequences", BinaryType())])
TOTALS = StructType([StructField("block", LongType()), StructField("part", IntegerType()),
                     StructField("distinct", LongType()), StructField("tokens", LongType()),
                     StructField("totals", BinaryType()), StructField("scores", BinaryType())])


def _tokens(table: pa.Table, hashed: bool = True):
    """Slices of a block: rows, letters laid out, words and the texts' first words; hashes of the words."""
    for batch, data, offsets in arrow_text.slices(table.combine_chunks().to_batches(), "text"):
        low = arrow_text.NOT_BLANK[data]
        starts, ends, first = arrow_text.word_bounds(low != 0, offsets)
        yield batch, low, starts, ends, first, arrow_text.span_hashes(low, starts, ends) if hashed else None


def _parted(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)


def distinct(found: Iterable[np.ndarray], kind: type) -> np.ndarray:
    """The distinct values of all arrays in order, merged as they come, so that repeats don't pile up."""
    merged, held, size = np.zeros(0, kind), [], 0
    for values in found:
        held.append(values)
        size += len(values)
        if size > len(merged):
            merged, held, size = arrow_text.tally(np.concatenate([merged, *held]))[0], [], 0
    return arrow_text.tally(np.concatenate([merged, *held]))[0] if held else merged


def _block_words(table: pa.Table) -> np.ndarray:
    return distinct((t[-1] for t in _tokens(table)), np.uint64)


def _block_sequences(table: pa.Table) -> np.ndarray:
    return distinct((arrow_text.tally(_sequences(spell(*t[1:5])[0]))[0] for t in _tokens(table, hashed=False)), np.int64)


def _buffers(table: pa.Table, column: str) -> Iterator[pa.Buffer]:
    """The binary values of a column where they lie, not copied."""
    return (value.as_buffer() for value in table.column(column))


def _packed(sequences: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well for numbers in order."""
    return sequences.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _words_task(parts: int):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch, _, _, _, first, words in _tokens(table):
            found.append(arrow_text.tally(
                words[np.repeat(batch.column("training").to_numpy(zero_copy_only=False), np.diff(first))]))
        counted, counts = arrow_text.tally(*(np.concatenate(arrays) for arrays in zip(*found)))
        words = _block_words(table)
        own = np.zeros(len(words), np.int32)
        own[np.searchsorted(words, counted)] = counts
        part, sequences = _parted(words, parts), _block_sequences(table)
        asked = sequences % PRIME % parts
        rows = [(p, part == p) for p in range(parts)]
        return pa.table({"part": pa.array([p for p, _ in rows], pa.int32()),
                         "block": pa.array([block] * parts, pa.int64()),
                         "words": pa.array([words[m].tobytes() for _, m in rows], pa.binary()),
                         "counts": pa.array([own[m].tobytes() for _, m in rows], pa.binary()),
                         "sequences": pa.array([_packed(sequences[asked == p]) for p in range(parts)], pa.binary())})
    return run


def _totals_task(table: pa.Table, chances: pa.Table) -> pa.Table:
    """Sum a part's word counts over all blocks, and answer each block in the order it asked.

    ``chances`` has the part's letter sequences, whose scores are answered in the same way.
    """
    learnt = chances.column("sequence").to_numpy()
    order = np.argsort(learnt)
    learnt, scores = learnt[order], np.log10(chances.column("p").to_numpy()[order]).astype(np.float32)
    scored = [scores[np.searchsorted(learnt, _unpacked(b))].tobytes() for b in _buffers(table, "sequences")]
    words = [np.frombuffer(b, np.uint64) for b in _buffers(table, "words")]
    counts = [np.frombuffer(b, np.int32) for b in _buffers(table, "counts")]
    known, sums = arrow_text.tally(np.concatenate(words), np.concatenate(counts).astype(np.int64))
    answers = [sums[np.searchsorted(known, w)].tobytes() for w in words]
    once = np.zeros(len(words), np.int64)
    distinct, tokens = once.copy(), once.copy()
    distinct[0], tokens[0] = (sums > 0).sum(), sums.sum()
    return pa.table({"block": table.column("block"), "part": table.column("part"), "distinct": pa.array(distinct),
                     "tokens": pa.array(tokens), "totals": pa.array(answers, pa.binary()),
                     "scores": pa.array(scored, pa.binary())})


def _letter_scores(letters: np.ndarray, sequences: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Running sum of the letters' scores, from 0 before the first."""
    found = _sequences(letters)
    # Looked up nearly in order, which is faster: each place stands in the bits below its sequence's upper ones.
    bits = len(found).bit_length()
    places = np.sort(found >> max(0, bits - 7) << bits | np.arange(len(found))) & ((1 << bits) - 1)
    own = np.zeros(len(found))
    own[places] = scores[np.searchsorted(sequences, found[places])]
    sums = np.zeros(len(letters) + 1)
    sums[1:][letters > 0] = own
    return np.cumsum(sums)


def _score_task(parts: int, tokens: int, distinct: int, ends: int):
    base = float(tokens + distinct + 1)

    def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[first])
    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        words = _block_words(table)
        counts, part = np.zeros(len(words), np.int64), _parted(words, parts)
        for p, answer in zip(totals.column("part").to_pylist(), _buffers(totals, "totals"), strict=True):
            counts[part == p] = np.frombuffer(answer, np.int64)
        sequences = _block_sequences(table)
        scores, asked = np.zeros(len(sequences), np.float32), sequences % PRIME % parts
        for p, answer in zip(totals.column("part").to_pylist(), _buffers(totals, "scores"), strict=True):
            scores[asked == p] = np.frombuffer(answer, np.float32)
        out = []
        for batch, low, starts, finish, first, hashes in _tokens(table):
            c = counts[np.searchsorted(words, hashes)]
            letters, begins = spell(low, starts, finish, first)
            n = np.diff(first) + 1
            out.append(pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(n), "n_known": pa.array(sums(c > 0, first) + (ends > 0)),
                "train_tokens": pa.array(np.full(len(n), tokens)),
                "base_score": pa.array(sums(np.log10(c + 1.0), first) + np.log10(ends + 1.0) - n * np.log10(base)),
                "score": pa.array(np.diff(_letter_scores(letters, sequences, scores)[begins]))}))
        return pa.Table.from_batches(out)
    return run


def score(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text, training) with a model of the training ones.

    Returns doc_id, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed single-word counts) and
    score (log10 probability under the suffix tree).  Null and empty texts are a lone end
    sign.  With no training text at all every letter is equally likely.

    Word counts are exact: texts are dealt into blocks, each block sends its distinct
    words as packed arrays to the parts that add them up, and gets its answers back, with
    the scores of its letter sequences.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    size, ends = documents.agg(F.sum(F.octet_length("text")), F.sum(F.col("training").cast("long"))).first()
    blocks = 1 + (size or 0) // block_bytes
    parts = int(min(blocks, 1 + blocks // 2))
    dealt = documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    work = f"{new_work_dir(spark, 'word-counts')}/totals"
    chances = fit(documents).withColumn("part", (F.col("sequence") % PRIME % parts).cast("int"))
    (dealt.groupBy("block").applyInArrow(_words_task(parts), WORDS).groupBy("part")
     .cogroup(chances.groupBy("part")).applyInArrow(_totals_task, TOTALS).write.parquet(work))
    totals = spark.read.parquet(work)
    distinct, tokens = totals.agg(F.sum("distinct"), F.sum("tokens")).first()
    ends = ends or 0
    tokens, distinct = (tokens or 0) + ends, (distinct or 0) + (ends > 0)
    scored = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), StructField("n_tokens", LongType()),
                         StructField("n_known", LongType()), StructField("train_tokens", LongType()),
                         StructField("base_score", DoubleType()), StructField("score", DoubleType())])
    return (dealt.groupBy("block").cogroup(totals.select("block", "part", "totals", "scores").groupBy("block"))
            .applyInArrow(_score_task(parts, tokens, distinct, ends), scored))
