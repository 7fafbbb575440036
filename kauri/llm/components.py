"""Connected components of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.llm.groups import settle


def _to_lowest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the lowest of itself and its neighbours ``b``, joined to its links.

    The minimum is pre-aggregated before the shuffle, and a node with very many
    links is split by the join, so no task has to hold one node's links.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_lowest(both).where("b > a and b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    met = _to_lowest(links)
    return (met.select("a", F.col("low").alias("b"))
            .union(met.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: every linked node with the lowest node it can reach.

    ``links`` has two bigint columns; direction, repeats and self-links don't
    matter. Alternates the large-star and small-star steps, which replace
    links by links to lower nodes until every component is one star. Nodes
    without a link to another node are absent. No links give an empty result.
    """
    first, second = (F.col(c).cast("long") for c in links.columns)
    links = settle(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                   .where("a > b").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = settle(_small_star(_large_star(links)))
