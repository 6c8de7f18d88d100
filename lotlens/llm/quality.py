"""Selects texts that resemble good ones by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted: one over texts labelled
good, one over all texts. The log ratio of a text's chances under both is its importance weight.
Adding Gumbel noise and keeping the largest k draws k texts without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.tables import settle
from lotlens.llm.text_arrays import (LOWER, column_bytes, mix, pieces, row_of, span_hashes, word_bounds)

BUCKETS = 10_000


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hash buckets of all words and pairs of neighbouring words."""
    values, bounds = column_bytes(texts)
    last_row, last_word = -1, np.uint64(0)
    for text, starts, rows in pieces(values, bounds):
        text = LOWER[text]
        begin, end = word_bounds(text, starts)
        if not len(begin):
            continue
        words, row = span_hashes(text)(begin, end), row_of(begin, starts, rows)
        before, before_row = np.r_[last_word, words[:-1]], np.r_[last_row, row[:-1]]
        last_row, last_word = row[-1], words[-1]
        pair = mix(before * np.uint64(3) + words)[before_row == row]
        yield (np.concatenate([row, row[before_row == row]]),
               (np.concatenate([words, pair]) % np.uint64(BUCKETS)).astype(np.int64))


def log_ratios(docs: DataFrame, good: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """For each bucket, the log of its share in good texts over its share in all texts."""
    marked = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")) \
        .join(F.broadcast(good), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            chosen = batch.column("good").to_numpy(zero_copy_only=False)
            for row, bucket in _buckets(batch.column("text")):
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[chosen[row]], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": counts[0], "n_good": counts[1]})

    rows = marked.mapInArrow(count, "bucket long, n long, n_good long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).collect()
    counts = np.ones((2, BUCKETS))
    for r in rows:
        counts[:, r.bucket] += r.n, r.n_good
    if counts[1].sum() == BUCKETS:
        return np.zeros(BUCKETS)
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _gumbel(id_col: Column, seed: int) -> Column:
    """Gumbel noise that a row's id determines, so reruns draw alike."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, col: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a numeric column, found by counting in ever finer bins."""
    low, high = df.agg(F.min(col), F.max(col)).first()
    while low < high:
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(col) - low) / width), F.lit(bins - 1)).alias("bin")
        found = df.where(F.col(col).between(low, high)).groupBy(place) \
            .agg(F.count("*").alias("n"), F.min(col).alias("low"), F.max(col).alias("high")) \
            .orderBy(F.desc("bin")).collect()
        for r in found:
            if k <= r.n:
                low, high = r.low, r.high
                break
            k -= r.n
    return high


def resample(docs: DataFrame, labels: DataFrame, share: float = 0.5, seed: int = 7, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality", sample: int = 10_000) -> DataFrame:
    """``id, log_weight, selected`` for each row; ``share`` of all rows are selected.

    At most ``sample`` texts labelled 1, taken by a hash of their id, make up the model of good texts;
    all texts make up the other. Null and empty texts have weight one (a log weight of zero). Rows that
    repeat an id and text draw alike, so at the limit they are selected together.
    """
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).dropna().distinct() \
        .orderBy(F.xxhash64("id"), "id").limit(sample).withColumn("good", F.lit(True))
    ratios = log_ratios(docs, good, id_col, text_col)

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        total = np.zeros(len(texts))
        for row, bucket in _buckets(texts):
            total += np.bincount(row, ratios[bucket], minlength=len(texts))
        return pa.array(total)

    rows = docs.select(F.col(id_col), weight(F.col(text_col)).alias("log_weight"))
    rows = settle(rows.withColumn("drawn", F.col("log_weight") + _gumbel(F.col(id_col), seed)))
    k = round(share * rows.count())
    if k == 0:
        return rows.select(id_col, "log_weight", F.lit(False).alias("selected"))
    return rows.select(id_col, "log_weight", (F.col("drawn") >= kth_largest(rows, "drawn", k)).alias("selected"))
