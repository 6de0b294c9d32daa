"""Hard negatives against scores of all pairs; all vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from florin.llm.negatives import encode, hard_negatives, intervals


def expected(rows, anchor, positives, negatives):
    held = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in held:
        if not anchor(i):
            continue
        scores = [(-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in held if j != i]
        for score, j, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            fits = sorted(s for s in scores if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score)[:negatives]
            out += [(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, spread, block", [(5, 3, 4096), (64, 40, 20), (70, 40, 7)])
def test_same_as_all_pairs(spark, size, spread, block):
    rng = random.Random(size)
    middles = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(500):
        middle = rng.choice(middles)
        # Few distinct numbers, so that scores tie.
        rows.append((i, rng.randint(0, 3), [round(spread * (m + rng.gauss(0, 1))) / 256 for m in middle]))
    rows += [(600, None, rows[0][2]), (602, 1, None), (604, 1, [None] * size), (606, 1, [math.nan] * size), (608, 2, [math.inf] * size),
             (610, 2, [0.0] * size), (612, 9, rows[0][2]), (614, 3, rows[7][2]), (616, 3, rows[7][2])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(5)
    got = hard_negatives(vectors, F.col("id") % 10 < 2, F.col("label"), block=block)
    assert sorted(tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()) \
        == expected(rows, lambda i: i % 10 < 2, 5, 10)


def test_intervals_hold_the_score():
    rng = np.random.Generator(np.random.PCG64(3))
    whole = np.concatenate((rng.integers(-300, 300, (200, 100)), np.zeros((1, 100), np.int64), np.eye(100, dtype=np.int64) * 9999))
    ids = np.arange(len(whole))
    anchors, rows = encode(ids, ids, whole, 6), encode(ids, ids, whole, 4)
    low, high = intervals(anchors, rows)
    scores = whole @ whole.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high - low)[:200, :200].mean() < 0.5 * np.ptp(scores[:200, :200])    # tight enough to be of use


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(empty, F.lit(True), F.col("label")).count() == 0
