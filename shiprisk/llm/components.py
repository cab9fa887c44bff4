"""Connected components of a graph of links, as repeated joins and minimums on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the links ``a``, ``b``.

    Each round first ties every node's larger neighbours to its smallest neighbour, then its smaller ones
    (large-star and small-star). The number of links never grows, a component ends as a star around its
    smallest node, and the rounds needed grow with the logarithm of its size. Links are written to the
    checkpoint folder after every round, so a lost executor costs one round at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a")
        links = _to_smallest(large.select(F.col("b").alias("a"), F.col("low").alias("b"))).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")
        ).select("l.*").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every link with ``low``, the smallest of its node ``a`` and that node's neighbours.

    The minimum is summed up per task before it is shuffled, then written and joined back. Spark splits a
    join of two written sides by itself where a node has very many neighbours.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).checkpoint()
    return links.join(low, "a")
