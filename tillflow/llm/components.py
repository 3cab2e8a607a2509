"""Connected components of links that may be too many for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Maps linked nodes to the smallest node they reach: (node, root), for all nodes but the roots.

    ``links`` has bigint columns a and b.  Rounds of two steps hang every node
    under the smallest node in its neighbourhood until only stars are left, in a
    number of rounds that grows with the logarithm of the nodes.  Minima are
    pre-aggregated, so a node with very many links does not meet in one task.
    """
    edges = stored(_ordered(links), "links")
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = _ordered(edges)
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        hung = edges.join(least, "a")
        edges = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
        edges = stored(_ordered(edges), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its greater to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes, equal for equal sets."""
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
