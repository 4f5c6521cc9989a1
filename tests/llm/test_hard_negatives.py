"""Hard negatives against scoring every pair, on made-up vectors with ties, copies and unusable rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeguard.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


def vectors(width: int) -> list[tuple]:
    rng = random.Random(width)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(3)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(3)) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(30)]
    rows += [(500, None, 1), (501, [math.nan] * width, 1), (502, [math.inf] + [0.0] * (width - 1), 1), (503, [None] * width, 1), (504, [1.0] * width, None),
             (505, [0.0] * width, 2), (None, [1.0] * width, 2)]
    return [(i, v, label, "x", "y") for i, v, label in rows]


def plain(rows, positives: int, negatives: int) -> list[tuple]:
    used = [(i, label, np.array([math.floor(256 * float(np.float32(x))) for x in v])) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in used:
        if i % 20 == 0:
            scored = sorted((-int(v @ w), j, other) for j, other, w in used if j != i)
            near = [(s, j) for s, j, other in scored if other == label][:positives]
            for top, positive in near:
                found = [(s, j) for s, j, other in scored if other != label and 80 * -top <= 100 * -s <= 100 * -top][:negatives]
                out += [(i, positive, rank, j, -top, -s) for rank, (s, j) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 50])
def test_equal_to_scoring_every_pair(spark, monkeypatch, width):
    monkeypatch.setattr(hn, "BLOCK", 100)
    rows = vectors(width)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 20 == 0, positives=4, negatives=3)
    expected = plain(rows, 4, 3)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_bounds_hold_at_every_level():
    rng = np.random.default_rng(1)
    x = rng.integers(-300, 300, (50, 37)).astype(float)
    means, deviations = hn.summaries(x)
    lengths = np.diff([*hn.segment_bounds(37), 37])
    for m, d, n in ((means, deviations, lengths), hn._widened(means, deviations, lengths)):
        assert (np.abs(x @ x.T - (m * n) @ m.T) <= d @ d.T + 1e-6).all()


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
