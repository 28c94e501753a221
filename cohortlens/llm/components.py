"""Connected components of a graph whose links lie in a table, by star contraction.

Each round hangs all neighbours of a node on the smallest of them, first the larger neighbours and
then the smaller ones. The graph shrinks to one star per component within a number of rounds that
grows with the logarithm of the longest chain. Every step is a grouped minimum and a join, so a node
with very many links is summed up before the shuffle and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def _hang(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, "node").where(F.col("other") != F.col("low")).select(F.col("other").alias("node"), F.col("low").alias("other"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return _hang(both.where("other > node"), smallest).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return _hang(links, smallest).unionByName(smallest.select("node", F.col("low").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Links from a node to itself and links with a null end say nothing and are left out.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before = None
    while True:
        stars = materialize(stars, "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = _small_star(_large_star(stars))
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
