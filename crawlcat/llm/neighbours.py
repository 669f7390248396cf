"""Exact search for the largest inner products, over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it.  Sorted by that
key, vectors form annuli around the pivots.  A query visits annuli by what they can
offer at best, which the triangle inequality bounds, and stops when no annulus left
can reach its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.llm.rows import stored
from crawlcat.sources.tables import read_table

#: Vectors that pivots and first thresholds are taken from; every vector is indexed.
SAMPLE = 4096
PIVOTS = 64
#: Queries that go to the tasks at a time.
QUERY_BLOCK = 20_000
#: Vectors in an annulus, and vectors that a task searches at a time.
ANNULUS = 1024
SHELF = 100_000


def quantise(batch: pa.RecordBatch, column: str, scale: float) -> np.ndarray:
    """Vectors of a batch as whole numbers, ``floor(scale * x)``, one row each."""
    lists = batch.column(column)
    flat = np.asarray(lists.flatten(), np.float64)
    return np.floor(scale * flat).reshape(batch.num_rows, -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, scale: float) -> DataFrame:
    """``(cell, distance, id, vector)`` in order of pivot and distance.

    Rows are dealt by ranges of that order, ids included, so neither a crowded
    pivot nor a vector with many copies ends up in one task.
    """

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = quantise(batch, "vector", scale)
                away = _distances(rows, pivots)
                cell = away.argmin(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
                columns = [cell.astype(np.int32), away[np.arange(len(rows)), cell], batch.column("id"), lists]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "distance", "id", "vector"])

    keyed = vectors.mapInArrow(key, "cell int, distance double, id long, vector array<double>")
    return keyed.repartitionByRange("cell", "distance", "id").sortWithinPartitions("cell", "distance", "id")


class Search:
    """The best ``k`` vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.floor, self.k = ids, queries, floor, k
        self.norms = (queries * queries).sum(1)
        self.away = _distances(queries, pivots)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, cell: np.ndarray, distance: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search vectors that are sorted by cell and distance."""
        turn = np.flatnonzero(np.diff(cell)) + 1
        edges = np.unique(np.concatenate([[0], turn, [len(cell)], np.arange(0, len(cell), ANNULUS)]))
        near, far = distance[edges[:-1]], distance[edges[1:] - 1]
        longest = np.maximum.reduceat((vectors * vectors).sum(1), edges[:-1])
        # A vector at distance r from a pivot is at least |d - r| from a query at distance d.
        to_pivot = self.away[:, cell[edges[:-1]]]
        gap = np.maximum(np.maximum(to_pivot - far, near - to_pivot), 0)
        best = (self.norms[:, None] + longest - gap * gap) / 2
        best += 1e-9 * (self.norms[:, None] + longest) + 0.5  # scores are whole numbers; allow for rounding
        order = np.argsort(-best, axis=1)
        live = np.arange(len(self.ids))
        for step in range(len(near)):
            annulus = order[live, step]
            open_ = best[live, annulus] >= np.maximum(self.scores[live, -1], self.floor[live])
            live, annulus = live[open_], annulus[open_]
            if not len(live):
                return
            by = np.argsort(annulus, kind="stable")
            for part in np.split(by, np.flatnonzero(np.diff(annulus[by])) + 1):
                a, b = edges[annulus[part[0]]], edges[annulus[part[0]] + 1]
                self._merge(live[part], ids[a:b], vectors[a:b])

    def _merge(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Merge an annulus into the results; equal scores go to the smaller id."""
        by_id = np.argsort(ids)
        ids, vectors = ids[by_id], vectors[by_id]
        scores = inner_products(self.queries[rows], vectors)
        scores[ids == self.ids[rows][:, None]] = -np.inf  # a query isn't its own neighbour
        if len(ids) > self.k:
            # Stable, so within equal scores the smaller ids stay.
            limit = np.partition(scores, len(ids) - self.k, axis=1)[:, -self.k, None]
            spare = self.k - (scores > limit).sum(1)
            ties = scores == limit
            keep = (scores > limit) | (ties & (np.cumsum(ties, axis=1) <= spare[:, None]))
            at = np.nonzero(keep)[1].reshape(len(rows), self.k)
        else:
            at = np.broadcast_to(np.arange(len(ids)), scores.shape)
        scores = np.concatenate([self.scores[rows], np.take_along_axis(scores, at, 1)], axis=1)
        found = np.concatenate([self.found[rows], ids[at]], axis=1)
        best = np.lexsort((found, -scores))[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)

    def results(self) -> pa.RecordBatch:
        row, column = np.nonzero((self.scores >= self.floor[:, None]) & np.isfinite(self.scores))
        columns = [self.ids[row], self.found[row, column], self.scores[row, column].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact as long as they fit 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 1 << 53:
        return a @ b.T
    return (a.astype(np.int64) @ b.T.astype(np.int64)).astype(np.float64)


def nearest(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every query with all other rows.

    Components count as ``floor(scale * x)``.  ``is_query`` is a condition on the input's
    columns.  Returns query_id, rank (from 1), vec_id and score; equal scores are ranked
    by id.  Vectors that are null, empty or hold null or non-finite components take no part.
    A query is compared with the vectors of its own length; each length has its own index.
    Queries go to the tasks in blocks of about QUERY_BLOCK.

    Repeated rows each take a rank.  Rows with a query's own id are never among its
    neighbours.  An id that asks with several vectors asks with the smallest one.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad))
    usable = usable.select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("total"), F.count_if("asks").alias("asking"))
    parts = [
        _nearest_of_length(usable.where(F.size("vector") == length), length, total, asking, k, scale)
        for length, total, asking in lengths.where("asking > 0 and total > 1").orderBy("length").collect()
    ]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, parts) if parts else none


def _nearest_of_length(usable: DataFrame, length: int, total: int, asking: int, k: int, scale: float) -> DataFrame:
    """``nearest`` for ``total`` vectors of one length, of which ``asking`` are queries."""
    spark = usable.sparkSession
    schema = "query_id long, vec_id long, score long"

    def taken(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = rows.select("id", "vector").toArrow().combine_chunks().to_batches()
        if not found:
            return np.zeros(0, np.int64), np.zeros((0, length))
        return np.asarray(found[0].column("id")), quantise(found[0], "vector", scale)

    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(total))
    sample_ids, sample = taken(usable.where(draw < SAMPLE))
    pivots = sample[:PIVOTS] if len(sample) else np.zeros((1, length))
    index = stored(build_index(usable.select("id", "vector"), pivots, scale), "pivot-index")
    blocks = -(-asking // QUERY_BLOCK)
    parts = []
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block
        ids, queries = taken(usable.where(F.col("asks") & mine).groupBy("id").agg(F.min("vector").alias("vector")))
        shared = spark.sparkContext.broadcast((ids, queries, _floors(ids, queries, sample_ids, sample, k), pivots, k))
        part = index.mapInArrow(_searcher(shared), schema)
        parts.append(part if blocks == 1 else stored(_ranked(part, k), "neighbours").drop("rank"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return _ranked(found, k)


def _floors(ids: np.ndarray, queries: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Scores that each query's k-th result reaches for sure: its k-th best within the sample."""
    floors = np.full(len(ids), -np.inf)
    if len(sample) > k:
        for at in range(0, len(ids), 1000):
            scores = inner_products(queries[at : at + 1000], sample)
            scores[sample_ids == ids[at : at + 1000, None]] = -np.inf
            floors[at : at + 1000] = np.partition(scores, len(sample) - k, axis=1)[:, -k]
    return floors


def _searcher(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value[:4], shared.value[4])
        shelf: list[pa.RecordBatch] = []

        def visit() -> None:
            rows = pa.Table.from_batches(shelf).combine_chunks().to_batches()[0]
            columns = (np.asarray(rows.column(c)) for c in ("cell", "distance", "id"))
            search.visit(*columns, quantise(rows, "vector", 1.0))
            shelf.clear()

        for batch in batches:
            if batch.num_rows:
                shelf.append(batch)
            if sum(b.num_rows for b in shelf) >= SHELF:
                visit()
        if shelf:
            visit()
        yield search.results()

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-scoring neighbours of every embedding whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
