"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.session import ensure_checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``, both bigint).

    ``root`` is the smallest node of the component. Nodes are rewired in turns
    to the smallest neighbour (large star, then small star) until nothing
    changes, which takes about log(n) turns. Each turn is a grouped minimum,
    which is reduced before its shuffle, and a join that adaptive execution
    can split for a hot node. Turns end in a reliable checkpoint, so a lost
    executor never costs more than one turn. Links with a NULL end or from a
    node to itself are ignored; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = mark
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
