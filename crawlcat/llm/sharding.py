"""Stable sharding of a corpus by jump consistent hashing.

A row's key alone decides its shard.  Appending a shard moves only the rows
that the new shard takes, about ``1 / shards`` of them, and no ring or lookup
table is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.sources.tables import read_table


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key, by jump consistent hashing.

    From shard b the key jumps to ``floor((b + 1) / u)``, where u in (0, 1] is
    a hash of (key, b), and it stays at the last shard below ``shards``.  The
    jumps don't depend on ``shards``, so a larger count only continues them.
    A key makes about ln(shards) jumps; the fold leaves room for far more.
    A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    steps = min(shards, 80 + 8 * math.ceil(math.log(shards + 1)))

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        target = F.least(F.floor((at + 1) / draw), F.lit(shards).cast("long"))
        return F.when(at >= shards, state).otherwise(
            F.struct(at.alias("shard"), target.alias("next"))
        )

    begin = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), begin, jump)
    return folded["shard"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, blocks: int | None = None) -> DataFrame:
    """Give each row its shard and a gapless slot in it, in the order of key blocks.

    Adds ``shard``, ``slot`` and ``grown_shard`` (the shard if there were one
    more); columns of these names are replaced.  Slots count up from 0 in
    each shard.  A shard is numbered in ``blocks`` independent blocks of keys
    (default: the number of shuffle partitions), each placed after the rows of
    the blocks before it, so no task numbers a whole shard.  Rows with
    equal keys share a shard and get different slots; one task numbers them,
    so ``key`` should be an id, not a column with few values.
    """
    spark = df.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks))
    placed = df.withColumns(
        {
            "shard": jump_shard(F.col(key), shards),
            "grown_shard": jump_shard(F.col(key), shards + 1),
            "__block": block,
        }
    )
    # One row for each shard and block at most, whatever the input's size.
    before = F.expr("sum(n) over (partition by shard order by __block) - n")
    starts = (
        placed.groupBy("shard", "__block").agg(F.count("*").alias("n"))
        .select("shard", "__block", before.alias("__start"))
    )
    number = F.expr(f"row_number() over (partition by shard, __block order by `{key}`) - 1")
    return (
        placed.withColumn("slot", number.cast("long"))
        .join(F.broadcast(starts), ["shard", "__block"])
        .withColumn("slot", F.col("slot") + F.col("__start"))
        .drop("__block", "__start")
    )


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write rows as Parquet, one folder ``shard=<n>`` for each shard.

    A shard may have several files; rows are in slot order inside each file.
    """
    placed = assign_shards(df, key, shards)
    (
        placed.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard, slot, stored size and checksum of every document.

    A null text counts as empty: 8 bytes in size, checksum 0.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
    )
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
