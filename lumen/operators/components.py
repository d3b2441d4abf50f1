"""Connected components of a graph given as links.

Two rewrites alternate until nothing changes: every greater neighbour of a
node is hung on the least node around it, then every smaller one.  They keep
components intact and leave one star per component, after about as many turns as the
logarithm of the longest chain.  The least neighbour is an aggregate with partial sums before the
shuffle; handing it back is a join that adaptive execution splits where one
node has very many links.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.sources.sinks import write_table


def _hang(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``least``, the least of u and all its neighbours v."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that has another neighbour; component is its least node.

    Nodes may be of any type that has an order.  ``work`` is a folder for the links between
    the turns, each written once.
    """
    spark = links.sparkSession
    turn, before = 0, None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        path = os.path.join(work, f"links-{turn}")
        write_table(links, path)
        links = spark.read.parquet(path)
        # the same links as a turn ago: every component is a star
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        turn, before = turn + 1, now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        below = _hang(hung)
        links = (below.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(below.select("u", F.col("least").alias("v"))).where("u <> v").distinct())
