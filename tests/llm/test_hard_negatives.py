"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, positives=5, negatives=10):
    """All results by the definition, in whole numbers."""
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
             if v and None not in v and all(map(math.isfinite, v)) and label is not None and i is not None}
    out = set()
    for anchor, (own, vector) in whole.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in whole.items()
                  if i != anchor and len(v) == len(vector)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if whole[i][0] == own][:positives]:
            inside = [i for i in ranked if whole[i][0] != own
                      and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            out |= {(anchor, positive, rank, i, scores[positive], scores[i])
                    for rank, i in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread, shard_rows, block", [(0.1, 50_000, 5_000), (1.0, 90, 7)])
def test_random_vectors_as_by_scoring_all_pairs(spark, spread, shard_rows, block):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(4, 20)) * 0.2 + 0.1
    rows = [(i, (middles[i % 4] + rng.normal(size=20) * spread).tolist(), int(rng.integers(5)), "x") for i in range(400)]
    rows += [(1000 + i, rows[i // 3][1], i % 5, "x") for i in range(60)]  # equal vectors
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, shard_rows=shard_rows, anchor_block=block)
    assert {tuple(r) for r in found.collect()} == plain(rows)


def test_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, [rng.random() for _ in range(3)], i % 2, "x") for i in range(30)]
    odd = [(40, None, 1, "x"), (50, [0.5, None, 1.0], 1, "x"), (60, [0.5, float("nan"), 1.0], 0, "x"),
           (70, [float("inf"), 0.0, 1.0], 0, "x"), (80, [1.0, 1.0, 1.0], None, "x"), (None, [1.0, 1.0, 1.0], 1, "x"),
           (90, [], 1, "x"), (100, [1.0, 1.0], 1, "x"), (101, [1.0, 1.5], 1, "x"), (110, [0.0, 0.0, 0.0], 0, "x")]
    df = spark.createDataFrame(rows + odd + rows[:5], SCHEMA)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain(rows + odd))
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_bounds_rule_out_most_rows():
    rng = np.random.default_rng(1)
    levels = rng.normal(size=(5000, 1)) * 50
    vectors = np.floor(levels + rng.normal(size=(5000, 32)) * 5)
    shard = hard_negatives.Shard(np.arange(5000), np.zeros(5000), vectors)
    scored = []
    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(len(rows))
            return np.asarray(self)[rows]
    shard.vectors = vectors.view(Counted)
    summaries = [(m[0], d[0]) for m, d in hard_negatives._summaries(vectors[:1])]
    ((rows, scores),) = shard.best(np.arange(5000), vectors[0], summaries, np.array([[-np.inf, np.inf]]), 10)
    exact = vectors @ vectors[0]
    assert scores.tolist() == np.sort(exact)[::-1][:10].tolist()
    assert scored[0] < 500
