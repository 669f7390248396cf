"""Ordered scans per group that stay parallel when one group is huge.

A plain ``Window.partitionBy(listing)`` puts a whole listing in one task, and
one listing may hold a large share of all pages.  These helpers cut each
group's order into fixed-size blocks of the leading order column, scan
inside each block (bounded windows), scan the per-block summaries (one row
per block, so far fewer rows), and join the block offsets back.  The result
is exactly the sequential scan.

Blocks pay only for long groups.  Where most groups are short, nearly every
row is a block of its own, and :func:`by_length` scans them whole instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 4096

# Most rows of a group that one task scans alone.
WHOLE_GROUP_ROWS = 1_000_000

# Groups are counted together in this many buckets, so the counts stay few for any number of groups.
_BUCKETS = 1 << 14

_UNBOUNDED = Window.unboundedPreceding


def _block(order_lead: str, block_size: int) -> Column:
    return F.floor(F.col(order_lead) / F.lit(block_size)).cast("long")


def by_length(
    df: DataFrame,
    part: Sequence[str],
    job: Callable[[DataFrame, int | None], DataFrame],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """``job(rows, block_size)`` over all groups of ``df``, which is read twice.

    Groups that one task can scan are brought together once and given with None as
    block size, so all that the job does within a group moves no more rows.  Only
    groups that may have more than ``WHOLE_GROUP_ROWS`` rows are scanned in blocks.
    """
    bucket = F.pmod(F.xxhash64(*part), F.lit(_BUCKETS))
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    crowded = [row["bucket"] for row in counts.where(F.col("rows") > WHOLE_GROUP_ROWS).collect()]
    if not crowded:
        return job(df.repartition(*part), None)
    short = job(df.where(~bucket.isin(crowded)).repartition(*part), None)
    return short.unionByName(job(df.where(bucket.isin(crowded)), block_size))


def running_sum(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    block_size: int | None = BLOCK_SIZE,
) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` per ``part`` in ``order``.

    ``order[0]`` must be a non-negative integer column; it defines the blocks.
    Without a block size each group is scanned whole.  Rows with a null in
    ``part`` are left out.
    """
    part = list(part)
    if block_size is None:
        whole = Window.partitionBy(*part).orderBy(*order).rowsBetween(_UNBOUNDED, 0)
        return df.dropna(subset=part).withColumn(out, F.sum(value.cast("long")).over(whole))
    d = df.withColumn("_blk", _block(order[0], block_size)).withColumn("_v", value.cast("long"))
    w_in = Window.partitionBy(*part, "_blk").orderBy(*order).rowsBetween(_UNBOUNDED, 0)
    local = d.withColumn("_local", F.sum("_v").over(w_in))
    totals = d.groupBy(*part, "_blk").agg(F.sum("_v").alias("_bt"))
    w_blk = Window.partitionBy(*part).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    offsets = totals.select(
        *part, "_blk", F.coalesce(F.sum("_bt").over(w_blk), F.lit(0)).alias("_off")
    )
    return (
        local.join(offsets, [*part, "_blk"])
        .withColumn(out, F.col("_local") + F.col("_off"))
        .drop("_blk", "_v", "_local", "_off")
    )


def first_run_end(
    df: DataFrame,
    part: Sequence[str],
    order_col: str,
    is_empty: Column,
    run_length: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Per group, the first ``order_col`` value where ``run_length`` consecutive
    rows (in ``order_col`` order) with ``is_empty`` true end.

    Returns (part..., stop) only for groups where such a run exists.
    """
    part = list(part)
    d = df.select(
        *part,
        F.col(order_col).alias("_o"),
        _block(order_col, block_size).alias("_blk"),
        F.when(is_empty, 0).otherwise(1).alias("_nz"),
    )
    w_in = Window.partitionBy(*part, "_blk").orderBy("_o").rowsBetween(_UNBOUNDED, 0)
    d = d.withColumn("_island", F.sum("_nz").over(w_in))
    w_isl = Window.partitionBy(*part, "_blk", "_island").orderBy("_o").rowsBetween(_UNBOUNDED, 0)
    d = d.withColumn("_local_run", F.sum(1 - F.col("_nz")).over(w_isl))

    blocks = d.groupBy(*part, "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_nz").alias("_nzs"),
        # Empty rows after the block's last non-empty row.
        F.max_by("_local_run", "_o").alias("_trail"),
    )
    w_prev = Window.partitionBy(*part).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w_prev), F.lit(0)))
    last_busy = F.last(
        F.when(F.col("_nzs") > 0, F.struct("_before", "_n", "_trail")), ignorenulls=True
    ).over(w_prev)
    blocks = blocks.withColumn("_lb", last_busy).withColumn(
        "_carry",
        F.when(F.col("_lb").isNull(), F.col("_before")).otherwise(
            F.col("_lb._trail") + F.col("_before") - F.col("_lb._before") - F.col("_lb._n")
        ),
    )
    runs = d.join(blocks.select(*part, "_blk", "_carry"), [*part, "_blk"]).withColumn(
        "_run",
        F.when(F.col("_island") == 0, F.col("_carry") + F.col("_local_run")).otherwise(
            F.col("_local_run")
        ),
    )
    return (
        runs.where((F.col("_nz") == 0) & (F.col("_run") >= run_length))
        .groupBy(*part)
        .agg(F.min("_o").alias("stop"))
    )


def next_value(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    block_size: int | None = BLOCK_SIZE,
) -> DataFrame:
    """Add ``out`` = ``value`` (never null) of the row after this one per ``part`` in ``order``, or null.

    ``order[0]`` must be an integer column; it defines the blocks.  Without a
    block size each group is scanned whole.  Rows with a null in ``part`` or
    ``order[0]`` are left out.
    """
    part = list(part)
    if block_size is None:
        whole = Window.partitionBy(*part).orderBy(*order)
        return df.dropna(subset=[*part, order[0]]).withColumn(out, F.lead(value).over(whole))
    d = df.withColumn("_blk", _block(order[0], block_size)).withColumn("_v", value)
    w_in = Window.partitionBy(*part, "_blk").orderBy(*order)
    heads = d.groupBy(*part, "_blk").agg(F.min_by("_v", F.struct(*order)).alias("_head"))
    w_blk = Window.partitionBy(*part).orderBy("_blk")
    heads = heads.select(*part, "_blk", F.lead("_head").over(w_blk).alias("_later"))
    return (
        d.withColumn("_next", F.lead("_v").over(w_in))
        .join(heads, [*part, "_blk"])
        .withColumn(out, F.coalesce("_next", "_later"))
        .drop("_blk", "_v", "_next", "_later")
    )
