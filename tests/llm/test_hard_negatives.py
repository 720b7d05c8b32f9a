"""Hard negatives against all inner products in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotline.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<float>, label int, rival string"


def expected(rows) -> set:
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in sound:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, other, v in sound if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:5]
            out |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(hard)}
    return out


def test_negatives_equal_brute_force(spark):
    draw = random.Random(5)
    # Few different components, so that scores tie.
    rows = [(k, [draw.choice([0.25, 0.5, -0.25, 0.75]) for _ in range(6)], draw.randint(0, 3), "own") for k in range(300)]
    rows += [(1000, None, 1, ""), (1001, [1.0, None], 1, ""), (1010, [float("nan")] * 6, 1, ""), (1011, [float("inf")] * 6, 2, ""),
             (1020, [0.5] * 6, None, ""), (1030, [], 2, ""), (1040, [0.5, 0.5], 2, ""), (1050, [-0.5] * 6, 9, "")]
    found = hn.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == expected(rows)


def test_blocks_and_batches_do_not_matter(spark, monkeypatch):
    draw = random.Random(6)
    rows = [(k, [draw.gauss(0, 0.2) for _ in range(8)], k % 3, None) for k in range(200)] * 2
    vectors = spark.createDataFrame(rows, VECTORS)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(hn, "SLICES", 3)
    monkeypatch.setattr(hn, "ROWS_AT_ONCE", 10)
    assert {tuple(r) for r in hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()} == expected(rows[:200])
    assert hn.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("top", [1, 3, 2**8, 2**20, 2**27, 2**29])
def test_packed_products_are_exact(top):
    draw = np.random.default_rng(top)
    anchors, rows = draw.integers(-top, top + 1, (5, 9)), draw.integers(-top // 2, top + 1, (11, 9))
    assert (hn.inner_products(anchors, rows) == anchors @ rows.T).all()
    assert hn.inner_products(anchors[:0], rows).shape == (0, 11)
