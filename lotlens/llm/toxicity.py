"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Grades are ordered: P(grade <= k) = sigmoid(threshold_k - w.x), with one weight vector
for all thresholds. Features are the words of a text and their beginnings, so inflected
forms of a learned stem count too. An L1 penalty leaves a weight only to features that tell
grades apart; everyday words of a long text then add nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.text_arrays import (NOT_LETTER, column_bytes, pieces, row_of, span_hashes,
                                     word_bounds)

#: Lengths in bytes of the word beginnings that are features.
PREFIXES = range(4, 9)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their weights, the grades and the thresholds between them."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def expected(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text."""
        if len(self.grades) == 0:
            return np.zeros(len(texts))
        rows, columns = _present(texts, self.features)
        score = np.bincount(rows, self.weights[columns], minlength=len(texts))
        above = _sigmoid(score[:, None] - self.thresholds)
        return self.grades[0] + above @ np.diff(self.grades)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _feature_pieces(texts: pa.Array):
    """Rows and feature hashes of a column, piece by piece, repeats included."""
    values, bounds = column_bytes(pc.utf8_lower(texts))
    for text, starts, rows in pieces(values, bounds):
        begin, end = word_bounds(text, starts, NOT_LETTER)
        hashes, row = span_hashes(text), row_of(begin, starts, rows)
        yield row, hashes(begin, end)
        for size in PREFIXES:
            longer = end - begin > size
            yield row[longer], hashes(begin[longer], begin[longer] + size)


def _present(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a row and the place of a feature it has."""
    found = [np.zeros(0, dtype=np.int64)]
    if len(features):
        top = np.uint64(44)
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[features >> top] = True
        for row, hashes in _feature_pieces(texts):
            some = maybe[hashes >> top]
            row, hashes = row[some], hashes[some]
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            same = features[at] == hashes
            found.append(np.unique(row[same] * len(features) + at[same]))
    pairs = np.unique(np.concatenate(found))
    return np.divmod(pairs, max(1, len(features)))


def _telling(texts: pa.Array, grades: np.ndarray, least_z: float, most: int) -> np.ndarray:
    """Features whose texts' mean grade is far from the overall mean, by standard errors."""
    seen, sums, counts = np.zeros(0, dtype=np.uint64), np.zeros(0), np.zeros(0)
    centred = grades - grades.mean()
    for at in range(0, len(texts), 500):
        parts = list(_feature_pieces(texts[at:at + 500]))
        if not parts:
            continue
        pairs = np.unique(np.rec.fromarrays([np.concatenate([h for _, h in parts]),
                                             np.concatenate([r for r, _ in parts])]))
        keys, places = np.unique(np.concatenate([seen, pairs.f0]), return_inverse=True)
        worth = np.concatenate([sums, centred[at + pairs.f1]])
        each = np.concatenate([counts, np.ones(len(pairs))])
        seen, sums, counts = keys, np.bincount(places, worth), np.bincount(places, each)
    z = np.abs(sums) / np.sqrt(np.maximum(counts, 1) * max(centred.var(), 1e-12))
    best = np.argsort(-np.where(counts >= 3, z, 0), kind="stable")[:most]
    return np.sort(seen[best[z[best] >= least_z]])


def fit(texts: pa.Array, labels: np.ndarray, penalty: float = 1e-4, steps: int = 800,
        least_z: float = 5.0, most_features: int = 4096) -> SeverityModel:
    """Fit the model to texts with integer grades by accelerated proximal gradient steps."""
    grades = np.unique(labels).astype(float)
    if len(grades) < 2:
        return SeverityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), grades, np.zeros(0))
    level = np.searchsorted(grades, labels)
    features = _telling(texts, labels.astype(float), least_z, most_features)
    rows, columns = _present(texts, features)
    n, p, k = len(labels), len(features), len(grades)
    share = np.clip(np.cumsum(np.bincount(level, minlength=k))[:-1] / n, 1e-6, 1 - 1e-6)
    thresholds = np.log(share / (1 - share))
    spread = np.ones(p)
    for _ in range(30):
        spread = np.bincount(columns, np.bincount(rows, spread[columns], minlength=n)[rows], minlength=p)
        size = np.linalg.norm(spread) or 1.0
        spread /= size
    step = 1 / (0.25 * size / n + 0.25)
    weights = ahead = np.zeros(p)
    cuts = thresholds
    pace = 1.0
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns], minlength=n)
        upper = np.where(level < k - 1, _sigmoid(cuts[np.minimum(level, k - 2)] - score), 1.0)
        lower = np.where(level > 0, _sigmoid(cuts[np.maximum(level - 1, 0)] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(columns, (up - down)[rows], minlength=p) / n
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        pull = np.bincount(level[level < k - 1], up[level < k - 1], minlength=k - 1) \
            - np.bincount(level[level > 0] - 1, down[level > 0], minlength=k - 1)
        cuts = np.maximum.accumulate(cuts + step * pull / n)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weights)
        weights, pace = moved, faster
    used = weights != 0
    return SeverityModel(features[used], weights[used], grades, cuts)


def _fit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of rows ``text, grade`` as one row of its arrays."""
    batches = [*batches]
    texts = pa.chunked_array([b["text"] for b in batches], pa.string()).combine_chunks()
    grades = pa.chunked_array([b["grade"] for b in batches], pa.int32()).to_numpy()
    model = fit(texts, grades)
    arrays = {"features": model.features.view(np.int64), "weights": model.weights, "grades": model.grades,
              "thresholds": model.thresholds}
    yield pa.RecordBatch.from_pydict({name: pa.array([values]) for name, values in arrays.items()})


def fit_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 grade_col: str = "toxic", sample: int = 8000, longest: int = 20_000) -> SeverityModel:
    """Fit on at most ``sample`` labelled texts of at most ``longest`` characters.

    The sample is taken by a hash of the id, so reruns agree. Rows with a null id, text or
    grade are left out. One task fits the model; the driver gets its few weights and no texts.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")) \
        .dropna().distinct().orderBy(F.xxhash64("id"), "id", "grade").limit(2 * sample)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where(F.length("text") <= longest).join(chosen, "id") \
        .orderBy(F.xxhash64("id"), "id", "grade", "text").limit(sample).select("text", "grade")
    schema = "features array<bigint>, weights array<double>, grades array<double>, thresholds array<double>"
    found = rows.coalesce(1).mapInArrow(_fit_rows, schema).first()
    if found is None:
        return fit(pa.array([], pa.string()), np.zeros(0, dtype=np.int32))
    return SeverityModel(np.array(found.features, dtype=np.int64).view(np.uint64), np.array(found.weights, dtype=float),
                         np.array(found.grades, dtype=float), np.array(found.thresholds, dtype=float))


def severity(model: SeverityModel):
    """A column function: expected grade of a text; null and empty texts get the base rate's."""

    @F.arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        return pa.array(model.expected(texts))

    return expected


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text", **fitting) -> DataFrame:
    """``id, severity, toxic`` for each row: expected grade, and whether it reaches ``limit``.

    Without labels of two grades every text has the one grade there is, or zero.
    """
    model = fit_labelled(docs, labels, id_col, text_col, **fitting)
    return docs.select(F.col(id_col), severity(model)(F.col(text_col)).alias("severity")) \
        .withColumn("toxic", F.col("severity") >= limit)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", **fitting) -> DataFrame:
    """``docs`` without the rows whose expected grade reaches ``limit``."""
    model = fit_labelled(docs, labels, id_col, text_col, **fitting)
    return docs.where(severity(model)(F.col(text_col)) < limit)
