"""Nearest neighbours by cosine, with a vantage-point tree for each shard of the vectors.

Unit vectors' chord distance is a metric that falls as the cosine grows, so the triangle
inequality rules out whole branches. ``factor`` relaxes it: a branch is searched only if it could hold
something nearer than the k-th distance found so far, divided by ``factor``. One is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
SHARD_ROWS = 20_000
QUERY_BLOCK = 20_000
#: Cosines closer than this are held to be ties until the final scores.
TIE = 1e-12


class VantageTree:
    """A tree over unit vectors: each node parts its vectors by distance from one of them."""

    def __init__(self, units: np.ndarray, ids: np.ndarray):
        self.units, self.ids = units, ids
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        # the row farthest from the first parts the rest well, and reruns choose it again
        pivot = self.units[rows[np.argmin(self.units[rows] @ self.units[rows[0]])]]
        away = _distance(self.units[rows] @ pivot)
        radius = np.median(away)
        inside = away <= radius
        if inside.all():
            return rows
        return pivot, radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, factor: float = 1.0) -> np.ndarray:
        """Rows of the ``k`` nearest vectors of each query, its own id left out; -1 where there are fewer."""
        self._queries, self._own, self._factor = queries, own_ids, factor
        self._cosines = np.full((len(queries), k), -np.inf)
        self._rows = np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self._rows

    def _reach(self, which: np.ndarray) -> np.ndarray:
        worst = self._cosines[which, -1]
        return np.where(np.isinf(worst), np.inf, _distance(worst - 10 * TIE) / self._factor)

    def _visit(self, node, which: np.ndarray) -> None:
        if not len(which):
            return
        if isinstance(node, np.ndarray):
            for at in range(0, len(node), LEAF):
                self._compare(node[at:at + LEAF], which)
            return
        pivot, radius, inner, outer = node
        away = _distance(self._queries[which] @ pivot)
        inside = away <= radius
        self._visit(inner, which[inside])
        self._visit(outer, which[~inside])
        crosses = np.abs(away - radius) <= self._reach(which)
        self._visit(outer, which[inside & crosses])
        self._visit(inner, which[~inside & crosses])

    def _compare(self, rows: np.ndarray, which: np.ndarray) -> None:
        cosines = np.round(self._queries[which] @ self.units[rows].T, 12)
        cosines[self._own[which][:, None] == self.ids[rows]] = -np.inf
        better = cosines.max(axis=1) >= self._cosines[which, -1]
        which, cosines = which[better], cosines[better]
        if not len(which):
            return
        k = self._rows.shape[1]
        cosines = np.hstack([self._cosines[which], cosines])
        found = np.hstack([self._rows[which], np.broadcast_to(rows, (len(which), len(rows)))])
        order = np.lexsort((self.ids[found], -cosines), axis=-1)[:, :k]
        self._cosines[which] = np.take_along_axis(cosines, order, axis=1)
        found = np.take_along_axis(found, order, axis=1)
        self._rows[which] = np.where(np.isinf(self._cosines[which]), -1, found)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _vectors(table: pa.Table) -> np.ndarray:
    values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = SHARD_ROWS,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest cosine for each row that ``queries`` selects.

    A row is no neighbour of its own id; ties go to the smaller id. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without id, and vectors meet only those of
    their own length. Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so only
    those are searched. Every shard meets every block of queries in a task of its own.
    """
    rows = vectors.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), queries.alias("asks"),
                F.transform(F.col(vector_col), lambda x: x.cast("double") + 0.0).alias("v")) \
        .where(_usable(F.col("v"))).withColumn("length", F.size("v"))
    equal = Window.partitionBy("v").orderBy("id")
    found_in = rows.select("id", "v", "length").distinct() \
        .withColumn("turn", F.row_number().over(equal)).where(F.col("turn") <= k + 1)
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + counts[0] // shard_rows, 1 + counts[1] // query_block

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.select("id", "v", "length", F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    keys = ["length", "shard", "block"]
    index = spread(found_in, "shard", shards, "block", blocks).groupBy(keys)
    asked = spread(rows.where("asks").dropDuplicates(["id"]), "block", blocks, "shard", shards).groupBy(keys)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(shard) and len(block):
            vectors, ids = _vectors(shard), shard["id"].to_numpy()
            asking, asking_ids = _vectors(block), block["id"].to_numpy()
            lengths, asking_lengths = (np.sqrt(np.einsum("ij,ij->i", m, m)) for m in (vectors, asking))
            tree = VantageTree(vectors / lengths[:, None], ids)
            found = tree.search(asking / asking_lengths[:, None], asking_ids, k, factor)
            query, _ = np.nonzero(found >= 0)
            row = found[found >= 0]
            dots = np.einsum("ij,ij->i", asking[query], vectors[row])
            out = {"query_id": asking_ids[query], "id": ids[row],
                   "score": dots / (asking_lengths[query] * lengths[row])}
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()),
                                               ("score", pa.float64())]))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return index.cogroup(asked).applyInArrow(search, "query_id long, id long, score double") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
