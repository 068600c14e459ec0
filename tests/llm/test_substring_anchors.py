"""Each long string belongs to one anchor, so no string is compared around several."""

import numpy as np

from roadmart.llm.substring_dedup import LENGTH, SEED, anchors, shared_parts


def test_every_string_has_one_anchor_inside_it():
    sizes = [700, 99, 100, 350]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.random.default_rng(5).integers(97, 123, offsets[-1]).astype(np.uint8)
    place, _, start, end = anchors(data, offsets)
    strings = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(start, end, strict=True)])
    assert sorted(strings) == [at + k for at, n in zip(offsets, sizes) for k in range(n - LENGTH + 1)]
    assert (end - LENGTH <= place).all() and (place + SEED <= start + LENGTH).all()


def test_surroundings_are_cut_to_what_others_have_too():
    seed, left, right = b"s" * SEED, bytes(range(97, 165)), bytes(range(32, 100))
    raw = [left + seed + right, left + seed + right[:40] + b"\1" * 28, b"\1" * 30 + left[30:] + seed + right[:5], left + seed + right]
    cut, end = shared_parts(np.array([7, 7, 7, 8]), np.full(4, len(left)), raw)
    assert list(cut) == [0, 0, 30, len(left)]
    assert list(end) == [140, 140, 105, len(left) + SEED]
