"""Connected components of a graph that is only held in distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.tables import settle


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them.

    With ``larger`` only neighbours larger than the node are moved, else only the
    smaller ones and the node itself. Alternating both keeps the components and ends
    with every node tied to the smallest node of its component.
    """
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = links.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.select("node", "least"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links(a, b)``.

    The component is its smallest node. Nodes are integers; links may repeat and
    point either way. The number of passes grows with the logarithm of the longest
    chain, and a node with very many links is combined before the shuffle.
    """
    links = settle(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
        links = settle(_stars(_stars(links, larger=True), larger=False))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(links.select("b", "b").distinct())
