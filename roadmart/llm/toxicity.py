"""Toxicity scores: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features are the distinct words, word pairs and pairs that skip one word of a text,
hashed to 32 bits.  Each coordinate learns at its own rate, and the L1 term leaves most
weights at exactly zero, so the model is a short list that travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, FloatType, IntegerType, LongType, StructField,
                               StructType)

from roadmart.llm import arrow_text

#: Expected number of labelled rows that a model learns from; more are thinned by a hash of the text.
MAX_TRAINING_ROWS = 16_000
#: Texts scored at or above this are toxic.
THRESHOLD = 0.7


@dataclass(frozen=True)
class Settings:
    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    passes: int = 8
    batch: int = 16
    #: A feature of fewer training texts carries no weight.
    least_texts: int = 4


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature, features in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every word, pair and skipping pair, with repeats."""
    low = arrow_text.ALPHANUMERIC[data]
    starts, ends, first = arrow_text.word_bounds(low != 0, offsets)
    words = arrow_text.span_hashes(low, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, owner = [words], [text]
    for reach in (1, 2):
        same = text[reach:] == text[:-reach] if len(text) > reach else np.zeros(0, bool)
        pair = arrow_text.mix(words[:-reach][same] * np.uint64(2 * reach + 1) ^ (words[reach:][same] >> np.uint64(reach))
                              ) if len(same) else np.zeros(0, np.uint64)
        found.append(pair)
        owner.append(text[reach:][same] if len(same) else np.zeros(0, np.int64))
    return np.concatenate(owner), (np.concatenate(found) >> np.uint64(32)).astype(np.uint32)


def distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(owner.astype(np.uint64) << np.uint64(32) | feature)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)


def _feature_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in arrow_text.slices(batches, "text"):
        owner, found = distinct(*features(data, offsets))
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        packed = [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "features": pa.array(packed, pa.binary())})


def learn(labels: np.ndarray, rows: list[np.ndarray], settings: Settings = Settings()) -> Model:
    """FTRL-proximal over small batches in the order given."""
    none = Model(np.zeros(0, np.uint32), np.zeros(0, np.float32), -4.0)
    if len(rows) == 0:
        return none
    everything = np.sort(np.concatenate(rows))
    first = np.flatnonzero(np.concatenate([[True], everything[1:] != everything[:-1]])[:len(everything)])
    kept = everything[first[np.diff(np.append(first, len(everything))) >= settings.least_texts]]
    del everything
    known = []
    for row in rows:
        at = np.minimum(np.searchsorted(kept, row), max(0, len(kept) - 1))
        known.append(at[kept[at] == row].astype(np.int32) if len(kept) else np.zeros(0, np.int32))
    z, n = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)  # the last one is the bias
    l1 = np.append(np.full(len(kept), settings.l1), 0.0)

    def weights(at) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - l1[at], 0)
        return -np.sign(z[at]) * shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for start in range(0, len(known), settings.batch):
            part = [np.append(k, len(kept)) for k in known[start:start + settings.batch]]
            coordinates = np.concatenate(part)
            owner = np.repeat(np.arange(len(part)), [len(k) for k in part])
            touched, local = np.unique(coordinates, return_inverse=True)
            w = weights(touched)
            score = np.bincount(owner, w[local], minlength=len(part))
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[start:start + settings.batch]
            gradient = np.bincount(local, error[owner], minlength=len(touched))
            rate = (np.sqrt(n[touched] + gradient ** 2) - np.sqrt(n[touched])) / settings.alpha
            z[touched] += gradient - rate * w
            n[touched] += gradient ** 2
    final = weights(np.arange(len(z)))
    used = np.flatnonzero(final[:-1])
    return Model(kept[used], final[used].astype(np.float32), float(final[-1]))


def _learn_task(settings: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, rows = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            rows += [np.frombuffer(b, np.uint32) for b in batch.column("features").to_pylist()]
        model = learn(np.array(labels, float), rows, settings)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(np.append(model.features.astype(np.int64), -1)),
            "weight": pa.array(np.append(model.weights, np.float32(model.bias)), pa.float32())})
    return run


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", settings: Settings = Settings(),
        max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Learn from the labelled texts: ``labels`` has the key and label (0 or 1).

    About ``max_rows`` labelled rows are used at most, thinned by a hash of the key; one
    task learns from their features.  Rows without a label or key are left out, and null
    texts count as empty.  Without any labelled text every score is low.
    """
    labels = labels.where(F.col("label").isNotNull()).select(F.col(key).alias("_key"), F.col("label").cast("int"))
    share = max_rows / max(max_rows, labels.count())
    spot = F.pmod(F.xxhash64("_key", F.lit("sample")), F.lit(1 << 30))
    chosen = labels.where(spot < F.lit(int(share * (1 << 30))))
    rows = (documents.select(F.col(key).alias("_key"), "text")
            .join(F.broadcast(chosen), "_key").select("label", "text"))
    found = rows.mapInArrow(_feature_task, StructType([StructField("label", IntegerType()),
                                                       StructField("features", BinaryType())]))
    result = (found.repartition(1).sortWithinPartitions(F.xxhash64("features"))
              .mapInArrow(_learn_task(settings), StructType([StructField("feature", LongType()),
                                                             StructField("weight", FloatType())])).collect())
    pairs = sorted((r.feature, r.weight) for r in result)
    if not pairs:
        return learn(np.zeros(0), [])
    return Model(np.array([p[0] for p in pairs[1:]], np.uint32), np.array([p[1] for p in pairs[1:]], np.float32),
                 pairs[0][1])


def scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    owner, found = features(data, offsets)
    total = np.full(len(offsets) - 1, model.bias)
    if len(model.features):
        filter_ = np.zeros(1 << 16, bool)
        filter_[model.features >> 16] = True
        maybe = np.flatnonzero(filter_[found >> 16])
        owner, found = distinct(owner[maybe], found[maybe])
        at = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
        same = model.features[at] == found
        total += np.bincount(owner[same], model.weights[at[same]], minlength=len(total))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(documents: DataFrame, model: Model, text_column: str = "text",
          carried: list[str] | None = None) -> DataFrame:
    """Add the toxicity score (0 to 1) of every whole text; null texts score as empty ones."""
    carried = documents.columns if carried is None else carried
    added = StructType([StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in arrow_text.slices(batches, text_column):
            yield arrow_text.with_results(batch, carried, {"score": pa.array(scores(model, data, offsets))})

    return documents.mapInArrow(run, arrow_text.result_schema(documents.schema, carried, added))
