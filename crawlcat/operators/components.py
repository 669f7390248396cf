"""Groups of things that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlcat.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, head): each linked thing with the smallest thing it is linked with, directly or not.

    ``links`` has two columns.  Each round gives every thing the smallest head
    among its neighbours, then follows heads to their own heads, until nothing
    changes.  Only grouped minima and joins are used, so a thing with many
    links needs no task of its own.
    """
    a, b = links.columns
    one_way = links.select(F.col(a).alias("member"), F.col(b).alias("other")).where("member != other")
    edges = materialize(one_way.union(one_way.select("other", "member")).distinct())
    heads = materialize(edges.groupBy("member").agg(F.min("other").alias("least")).select(
        "member", F.least("member", "least").alias("head")
    ))
    while True:
        near = edges.join(heads.select(F.col("member").alias("other"), "head"), "other").select("member", "head")
        # A head hears of smaller heads through its members, so whole groups merge at once.
        told = near.join(heads.withColumnRenamed("head", "old"), "member").select(F.col("old").alias("member"), "head")
        lower = near.union(told).union(heads).groupBy("member").agg(F.min("head").alias("head"))
        jump = lower.select(F.col("member").alias("head"), F.col("head").alias("next"))
        followed = materialize(lower.join(jump, "head").select("member", F.col("next").alias("head")))
        changed = followed.join(heads, ["member", "head"], "left_anti")
        if changed.isEmpty():
            return heads
        heads = followed
