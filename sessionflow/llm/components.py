"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.common import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every linked node.

    ``links`` has long columns ``a`` and ``b``, in either order, repeats allowed.
    Links are turned into stars by two alternating steps: every node hands its
    larger neighbours to its smallest one, then every node hands its smaller
    neighbours to the smallest of them. The number of turns grows with the
    logarithm of the nodes. Each turn is written to the shared folder.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a")).distinct()
        small = large.join(_smallest_neighbour(large), "a")
        handed = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(handed.union(small.select("a", F.col("least").alias("b"))).distinct(), "links")
