"""Hard negatives against comparing every anchor with every row.  All vectors are made up for the test."""

import math

import numpy as np
import pytest

from roadmart.llm import hard_negatives


def plain(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other)
                        for i, (other, v) in usable.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_equals_all_comparisons(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 200)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 6))
    rows = [(i, (size * (centres[i % 3] + rng.normal(scale=0.4, size=6))).tolist(), int(rng.integers(0, 4))) for i in range(700)]
    rows += [(700 + i, rows[10][1], i % 3) for i in range(40)]  # ties
    rows += [(800, None, 1), (801, [1.0, None], 1), (802, [float("nan")] * 6, 1), (803, [math.inf] * 6, 2), (804, rows[0][1], None),
             (810, [], 1), (820, [0.0] * 6, 2), (830, [size, 0.5 * size], 3)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.hard_negatives(vectors, every=10)
    assert {tuple(r) for r in found.collect()} == plain(rows, 10)
    assert hard_negatives.hard_negatives(vectors.where("false")).count() == 0


def test_search_opens_few_boxes():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8)) * 4
    vectors = np.rint((centres[np.arange(8000) % 40] + rng.normal(scale=0.1, size=(8000, 8))) * 256)
    order = hard_negatives.tiled(vectors, np.arange(8000), [0, 1, 2])
    tree = hard_negatives.Tree(order, np.zeros(8000, int), vectors[order])
    low, high = tree.bounds(vectors[:1])
    search = hard_negatives.Search(tree, 0, 0, vectors[0], low[0], high[0])
    scores = vectors @ vectors[0]
    wanted = sorted((-s, i) for i, s in enumerate(scores) if i)[:5]
    assert search.best(5, True) == [(-s, i) for s, i in wanted]
    assert len(search.scored) < tree.leaves / 4
