"""Connected components of a graph of links, as repeated native joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored


def _lowest_neighbour(links: DataFrame, upwards: bool) -> DataFrame:
    """Hang neighbours of each node on the lowest of them: the higher ones, or the lower ones and the node."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upwards:
        both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = both.join(lowest, "node")
    if upwards:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            lowest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of a link but the smallest.

    ``links`` has ``a`` and ``b``. Every round halves the distances to the smallest node, and the rounds end when every
    node hangs on it directly. Rounds are written to the shared folder, so that plans stay short
    and lost executors cost one step. Minima are taken before the shuffle, so a node with very many links is no burden.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        links = stored(_lowest_neighbour(_lowest_neighbour(links, True), False))
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
