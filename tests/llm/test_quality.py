"""Importance resampling on made-up good and bad texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from lotlens.llm import quality as Q


def test_selects_like_the_good_ones(spark):
    rng = random.Random(1)
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    got = {r.doc_id: r for r in Q.resample(docs, labels, share=0.4).collect()}
    assert sum(r.selected for r in got.values()) == 240
    assert np.mean([i % 2 for i, r in got.items() if r.selected]) > 0.98
    assert got == {r.doc_id: r for r in Q.resample(docs.repartition(5), labels, share=0.4).collect()}


def test_draws_in_proportion_to_weights(spark):
    draws = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0.0).otherwise(np.log(3.0)).alias("w"),
                                       Q._gumbel(F.col("id"), 1).alias("g"))
    top = Q.kth_largest(draws.select((F.col("w") + F.col("g")).alias("v")), "v", 500)
    share = draws.where(F.col("w") + F.col("g") >= top).agg(F.avg((F.col("w") > 0).cast("int"))).first()[0]
    assert abs(share - 0.75) < 0.06


def test_kth_largest(spark):
    values = [random.Random(3).gauss(0, 1) ** 9 for _ in range(500)] + [5.0] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 250, 520):
        assert Q.kth_largest(df, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 2), (2, "a b", 3), (2, "a b", 3), (3, "a " * 600_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = spark.createDataFrame([(2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    got = Q.resample(docs, labels).collect()
    assert len(got) == 5 and all(r.log_weight == 0 for r in got if r.doc_id in (None, 1))
    assert Q.resample(docs.limit(0), labels).count() == 0
    assert all(r.log_weight == 0 for r in Q.resample(docs, labels.limit(0)).collect())
