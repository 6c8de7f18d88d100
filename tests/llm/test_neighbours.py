"""Nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.llm import neighbours as N


def brute_force(vectors, k):
    out = {}
    usable = {i: np.array(v) for i, v in vectors.items()
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    for i, v in usable.items():
        if i % 10 == 0:
            others = [(-round(float(v @ w / np.sqrt(v @ v) / np.sqrt(w @ w)), 12), j)
                      for j, w in usable.items() if j != i and len(w) == len(v)]
            out[i] = sorted(others)[:k]
    return out


@pytest.mark.parametrize("shard_rows, query_block", [(20_000, 20_000), (150, 7)])
def test_factor_one_is_exact(spark, monkeypatch, shard_rows, query_block):
    monkeypatch.setattr(N, "LEAF", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    vectors = {i: (centres[i % 12] + 0.2 * rng.normal(size=6)).tolist() for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 520)}
    vectors |= {600: None, 610: [0.0] * 6, 620: [1.0, None, 0.0, 0.0, 0.0, 0.0], 630: [float("nan")] * 6,
                640: [float("inf")] + [0.0] * 5, 650: [1.0, 2.0], 651: [2.0, 1.0], 660: []}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {}
    for r in N.nearest(rows, F.col("vec_id") % 10 == 0, shard_rows=shard_rows, query_block=query_block) \
            .orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    assert got == {i: found for i, found in brute_force(vectors, 5).items() if found}


def test_relaxed_pruning_keeps_most(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    units = centres[rng.integers(0, 40, 5000)] + 0.1 * rng.normal(size=(5000, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    tree = N.VantageTree(units, np.arange(5000))
    exact = tree.search(units[:200], np.arange(200), 5).copy()
    relaxed = tree.search(units[:200], np.arange(200), 5, factor=1.5)
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact, relaxed)]) > 0.9


def test_empty(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert N.nearest(rows, F.col("vec_id") % 10 == 0).count() == 0
