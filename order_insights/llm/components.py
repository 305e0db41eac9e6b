"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) the smallest node it can reach: ``node``, ``component``.

    Each round first links every node's larger neighbours to its smallest one, then every node's smaller neighbours to
    their smallest one. Links never grow in number, and long chains shrink by halves. It ends when a round changes
    nothing; the links then join every node to its component's smallest.
    """
    links = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(spark, large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = stored(spark, small.where("a <> b").distinct(), "links")
        state = [x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for x in (links, after)]
        if state[0] == state[1]:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = after
