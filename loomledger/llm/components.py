"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the lowest of itself and its ``b``; stored, so that a join with a much-linked node can be split."""
    return materialize(links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its lowest node.

    Alternates two star operations: nodes hang
    their larger neighbours, then their smaller ones, on the lowest node they
    see, which ends after logarithmically many passes in practice. Every pass
    is stored in the shared checkpoint folder, so lineage stays short.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.where("a <> b").distinct())
        lowest = _lowest(larger)
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        links = materialize(smaller.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        state = now
