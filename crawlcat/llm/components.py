"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlcat.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of node ids.  Alternating steps join each node's larger,
    then its smaller neighbours to the smallest one, until every component is a star.
    That takes a number of rounds that grows with the logarithm of the size.  Each step
    uses a grouped minimum and a join, so a node with many links needs no task of its own.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct(),
        "links",
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == mark or not now[0]:
            return edges
        mark = now
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = stored(
            both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct(),
            "larger-neighbours",
        )
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(smaller.union(least).distinct(), "smaller-neighbours")
