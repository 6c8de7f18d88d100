"""Mines hard negatives: rows of another label that score nearly as high with an anchor as its own kind does.

Scores are inner products of integer vectors. Every vector is cut into segments, and each segment's mean and deviation
are kept. For two vectors, the product of their segments' means, plus or minus the product of their deviations, bounds
what the segments add to the score. So most rows are ruled out by one segment, fewer by four, and only what is left after
sixteen is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.tables import settle

SEGMENTS = (1, 4, 16)
SHARD_ROWS = 50_000
ANCHOR_BLOCK = 5_000
#: Bounds are wider by this share, as they are sums of rounded numbers.
SLACK = 1e-9


def _summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each number of segments, the segments' means and deviations, both times the root of their length."""
    out = []
    for count in SEGMENTS:
        cuts = np.unique(np.linspace(0, vectors.shape[1], count + 1).astype(int))
        size = np.diff(cuts)
        sums = np.add.reduceat(vectors, cuts[:-1], axis=1)
        squares = np.add.reduceat(vectors ** 2, cuts[:-1], axis=1)
        out.append((sums / np.sqrt(size), np.sqrt(np.maximum(squares - sums ** 2 / size, 0))))
    return out


class Shard:
    """Some rows, with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.summaries = _summaries(vectors)
        self.sizes = np.sqrt((vectors ** 2).sum(axis=1))

    def best(self, rows: np.ndarray, anchor: np.ndarray, summaries: list, bands: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each band of scores (lowest, highest), the ``k`` best of ``rows`` within it: row numbers and scores.

        Rows stay in a band as long as they may reach it and may still beat its ``k``-th best: that row scores no less
        than the ``k``-th highest lower bound of those that are in the band for sure.
        """
        width = self.sizes * np.sqrt((anchor ** 2).sum()) * SLACK
        for (means, deviations), (mean, deviation) in zip(self.summaries, summaries):
            middle, spread = means[rows] @ mean, deviations[rows] @ deviation + width[rows]
            low, high = middle - spread, middle + spread
            stay = np.zeros(len(rows), dtype=bool)
            for lowest, highest in bands:
                sure = low[(low >= lowest) & (high <= highest)]
                floor = max(lowest, np.partition(sure, -k)[-k]) if len(sure) >= k else lowest
                stay |= (high >= floor) & (low <= highest)
            rows = rows[stay]
        scores = self.vectors[rows] @ anchor
        order = np.lexsort((self.ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        inside = [np.flatnonzero((scores >= lowest) & (scores <= highest))[:k] for lowest, highest in bands]
        return [(rows[i], scores[i]) for i in inside]


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1)


def _search(shards: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor, band, id, score``: the ``k`` best rows of each shard for each band of each anchor.

    Looks among rows of the anchor's own label, or among all others.
    """

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"anchor": [], "band": [], "id": [], "score": []}
        if len(rows) and len(asked):
            shard = Shard(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows))
            vectors = _matrix(asked)
            summaries = _summaries(vectors)
            of_label = {label: np.flatnonzero((shard.labels == label) == same_label)
                        for label in np.unique(asked["label"].to_numpy())}
            for i, (anchor, label, bands) in enumerate(zip(*(asked[c].to_pylist() for c in ("id", "label", "bands")))):
                candidates = of_label[label]
                own = [(means[i], deviations[i]) for means, deviations in summaries]
                limits = np.array([(band["lowest"], band["highest"]) for band in bands])
                found = shard.best(candidates[shard.ids[candidates] != anchor], vectors[i], own, limits, k)
                for band, (at, scores) in zip(bands, found):
                    out["anchor"] += [anchor] * len(at)
                    out["band"] += [band["band"]] * len(at)
                    out["id"] += shard.ids[at].tolist()
                    out["score"] += scores.astype(np.int64).tolist()
        return pa.table(out, schema=pa.schema([(c, pa.int64()) for c in out]))

    keys = ["length", "shard", "block"]
    best = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return shards.groupBy(keys).cogroup(anchors.groupBy(keys)) \
        .applyInArrow(search, "anchor long, band long, id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", shard_rows: int = SHARD_ROWS, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Vectors are scored as ``floor(scale * x)``, exactly while a vector's squares add up to less than 2**53. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores. For each of them, the
    ``negatives`` best rows of other labels are listed whose score is ``least_percent`` to ``most_percent`` of the
    positive's. Ties go to the smaller id. Rows with a null id, label or vector, an empty vector or null or non-finite
    components take no part; of rows that share an id, the smallest counts; vectors meet only those of their own length. Every shard of rows
    meets every block of anchors in a task of its own.
    """
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = settle(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(value) > 0) & finite) \
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
                F.coalesce(anchors, F.lit(False)).alias("asks")) \
        .groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")) \
        .select("id", "row.*", F.size("row.v").alias("length")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + counts[0] // shard_rows, 1 + counts[1] // anchor_block

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        columns = [F.col(c).alias(c) for c in df.columns]  # tells the two sides apart
        return df.select(*columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))))

    def best(bands: DataFrame, k: int, same_label: bool) -> DataFrame:
        return _search(spread(rows, "shard", shards, "block", blocks), spread(bands, "block", blocks, "shard", shards),
                       k, same_label)

    asked = rows.where("asks")
    any_score = F.struct(F.lit(0).cast("long").alias("band"), F.lit(float("-inf")).alias("lowest"),
                         F.lit(float("inf")).alias("highest"))
    own_kind = settle(best(asked.withColumn("bands", F.array(any_score)), positives, True)
                      .select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    least, most = F.col("positive_score") * least_percent, F.col("positive_score") * most_percent
    band = F.struct(F.col("positive_id").alias("band"),
                    ((least + F.pmod(-least, F.lit(100))) / 100).alias("lowest"),
                    ((most - F.pmod(most, F.lit(100))) / 100).alias("highest"))
    bands = own_kind.groupBy("anchor").agg(F.collect_list(band).alias("bands"))
    others = best(asked.join(bands, asked["id"] == bands["anchor"]), negatives, False) \
        .select("anchor", F.col("band").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                F.col("score").alias("negative_score"))
    return others.join(own_kind, ["anchor", "positive_id"]) \
        .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
