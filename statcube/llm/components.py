"""Connected components of links between rows, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) -> ``node``, ``component``: the smallest node that links lead to.

    Each round hangs the larger neighbours of every node, and then the smaller ones,
    on its smallest neighbour. Chains shorten by half or more, so the rounds grow with
    the logarithm of the longest chain. Rounds are written to the shared folder. Nodes
    without links to others, and nulls, are left out.
    """
    edges = stored(_down(links), "components")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _down(_rehung(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_down(smaller.unionByName(least.select("a", F.col("least").alias("b")))), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _rehung(both: DataFrame) -> DataFrame:
    """Each link with the smallest of node ``a`` and its neighbours."""
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def _state(edges: DataFrame) -> tuple:
    """A number of links and checksum that change whenever the links do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
