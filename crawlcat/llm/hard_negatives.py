"""Hard negatives for contrastive training, scored by table lookups.

A candidate's components are stored as bit planes: one byte holds the same bit of
eight components.  For each anchor and each eight dimensions a table has the sum of
the anchor's components for all 256 bytes.  A plane's share of the inner product is
then one lookup for each byte, and planes are added with shifts, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlcat.llm.rows import stored

#: Candidates and anchors that meet in one cell of the search grid.
CELL_ROWS = 16_384
CELL_ANCHORS = 16_384
#: Anchors whose tables are in memory at a time, and candidates scored at a time.
TABLES = 256
SLICE = 2_048
#: Components are cut to this size, so that percentages of scores of up to 1,000 dimensions fit 64 bits.
LARGEST = float(1 << 23)

_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables ``[group, byte, anchor]``: sums of an anchor's components whose bits are set in the byte."""
    count, width = anchors.shape
    groups = np.zeros((-(-width // 8) * 8, count), np.int64)
    groups[:width] = anchors.T
    sums = np.zeros((len(groups) // 8, 256, count), np.int64)
    for bit in range(8):
        # Bytes below 2^(bit + 1) are those below 2^bit with and without the new component.
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[bit::8, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes ``[plane, row, group]`` of whole numbers in two's complement, the sign's plane first."""
    most = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1)
    planes = [vectors >> bit & 1 for bit in range(most.bit_length(), -1, -1)]
    return np.packbits(np.array(planes, np.uint8), axis=2, bitorder="little")


def lookup_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``[row, anchor]`` from subset sums and bit planes."""
    largest = max(int(tables.max(initial=0)), -int(tables.min(initial=0))) * len(tables)
    kind = np.int32 if largest << len(planes) < 1 << 31 else np.int64
    tables = tables.astype(kind)
    scores = np.zeros((planes.shape[1], tables.shape[2]), kind)
    for at, plane in enumerate(planes):
        part = np.zeros_like(scores)
        for table, byte in zip(tables, plane.T):
            part += table[byte]
        scores = part * -1 if at == 0 else scores * 2 + part  # the first plane is the sign's
    return scores.astype(np.int64)


def usable_rows(df: DataFrame, is_anchor: Column, id: str, vector: str, label: str, scale: float) -> DataFrame:
    """``(id, label, vector, asks)`` with whole components ``floor(scale * x)``, one row for each id."""
    x = F.col(vector).cast("array<double>")
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    cut = lambda v: F.greatest(F.least(v * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    row = F.struct(
        F.col(label).cast("string").alias("label"),
        F.transform(x, lambda v: F.floor(cut(v)).cast("int")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    usable = df.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(x, bad))
    return usable.select(F.col(id).cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _grid(rows: DataFrame, anchors: DataFrame, total: int, asking: int) -> DataFrame:
    """Anchors and rows dealt to the cells of a grid, so that each pair meets in exactly one cell.

    A cell gets its anchors first.  Both sides are copied a number of times that grows
    with the other side, and a cell's size stays the same at any scale.
    """
    down, across = -(-total // CELL_ROWS) or 1, -(-asking // CELL_ANCHORS) or 1
    part = lambda parts: F.pmod(F.xxhash64("id", F.lit("cell")), F.lit(parts))
    steps = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asking_rows = anchors.withColumns({"asks": F.lit(True), "column": part(across)}).withColumn("row", steps(down))
    asked_rows = rows.withColumns({"asks": F.lit(False), "row": part(down)}).withColumn("column", steps(across))
    both = asking_rows.unionByName(asked_rows, allowMissingColumns=True)
    cell = (F.col("row") * across + F.col("column")).cast("int")
    dealt = both.withColumn("cell", cell).drop("row", "column").repartitionById(down * across, "cell")
    return dealt.sortWithinPartitions("cell", F.desc("asks"), "id")


class Best:
    """The ``k`` best rows so far for each wish; a wish is an anchor with a range of scores."""

    def __init__(self, k: int, wishes: int):
        self.k = k
        self.scores = np.full((wishes, k), -np.iinfo(np.int64).max)
        self.ids = np.full((wishes, k), np.iinfo(np.int64).max)

    def offer(self, wishes: slice, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Merge candidates ``[row, wish]`` into the results; equal scores go to the smaller id."""
        low = self.scores[wishes, -1]
        row, wish = np.nonzero(fits & (scores >= low))
        if not len(row):
            return
        wish_all = np.concatenate([wish, np.repeat(np.arange(len(low)), self.k)])
        score_all = np.concatenate([scores[row, wish], self.scores[wishes].ravel()])
        id_all = np.concatenate([ids[row], self.ids[wishes].ravel()])
        order = np.lexsort((id_all, -score_all, wish_all))
        start = np.searchsorted(wish_all[order], np.arange(len(low)))
        best = order[start[:, None] + np.arange(self.k)]
        self.scores[wishes], self.ids[wishes] = score_all[best], id_all[best]


def _searcher(k: int, same_label: bool):
    """Find each wish's ``k`` best rows of the anchor's own label, or of other labels, in every cell."""

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch.column("vector")
        return np.asarray(lists.flatten(), np.int64).reshape(batch.num_rows, -1)

    def result(wishes: pa.RecordBatch, best: Best) -> pa.RecordBatch:
        wish, column = np.nonzero(best.ids < np.iinfo(np.int64).max)
        columns = [wishes.column(c).take(pa.array(wish)) for c in ("id", "positive_id", "positive_score")]
        columns += [pa.array(best.ids[wish, column]), pa.array(best.scores[wish, column])]
        return pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    def search(wishes: pa.RecordBatch, best: Best, rows: pa.RecordBatch) -> None:
        ids = np.asarray(rows.column("id"))
        both = pa.chunked_array([rows.column("label"), wishes.column("label")]).combine_chunks().dictionary_encode()
        labels, wanted = np.split(np.asarray(both.indices), [rows.num_rows])
        planes = bit_planes(vectors(rows))
        for at in range(0, wishes.num_rows, TABLES):
            part = wishes.slice(at, TABLES)
            asks, which = np.unique(np.asarray(part.column("id")), return_index=True)
            scores = lookup_scores(subset_sums(vectors(part.take(pa.array(which)))), planes)
            scores = scores[:, np.searchsorted(asks, np.asarray(part.column("id")))]
            alike = labels[:, None] == wanted[at : at + TABLES]
            fits = alike & (ids[:, None] != np.asarray(part.column("id"))) if same_label else ~alike
            fits &= (scores >= np.asarray(part.column("low"))) & (scores <= np.asarray(part.column("high")))
            best.offer(slice(at, at + part.num_rows), scores, ids, fits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, wishes, best = None, [], {}, {}
        for batch in batches:
            cells = np.asarray(batch.column("cell"))
            keys = np.stack([cells, np.asarray(batch.column("asks").cast(pa.int32()))])
            turns = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            for start, end in zip([0, *turns], [*turns, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    yield from (result(wishes[n], best[n]) for n in wishes)
                    cell, asked, wishes, best = cells[start], [], {}, {}
                if keys[1, start]:
                    asked.append(part)
                    continue
                if asked:
                    wishes = by_length(pa.Table.from_batches(asked).combine_chunks().to_batches()[0])
                    best, asked = {n: Best(k, w.num_rows) for n, w in wishes.items()}, []
                for n, rows in by_length(part).items():
                    for at in range(0, rows.num_rows if n in wishes else 0, SLICE):
                        search(wishes[n], best[n], rows.slice(at, SLICE))
        yield from (result(wishes[n], best[n]) for n in wishes)

    return run


def by_length(batch: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    """Rows of a batch by the length of their vectors."""
    lengths = np.asarray(batch.column("vector").value_lengths())
    return {int(n): batch.filter(pa.array(lengths == n)) for n in np.unique(lengths)}


def _best(found: DataFrame, k: int, *wish: str) -> DataFrame:
    """The ``k`` best of what the cells found for each wish, with ``rank``."""
    rank = F.expr(f"row_number() over (partition by {', '.join(wish)} order by score desc, id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: float = 256.0,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Rows of other labels that score high, but not too high, against an anchor.

    A row's score is its inner product with the anchor, components taken as ``floor(scale * x)``.
    An anchor's positives are its best ``positives`` rows of the same label.  For each positive
    come the best ``negatives`` rows of other labels with a score from ``least`` to ``most``
    percent of the positive's.  Equal scores are ranked by id.  ``is_anchor`` is a condition
    on the input's columns.  Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    Rows that share an id count as one, the one with the smallest label and vector.
    An anchor is compared with vectors of its own length.  Components are cut to +-2^23.
    Other columns of the input are ignored.
    """
    rows = stored(usable_rows(df, is_anchor, id, vector, label, scale), "labelled-vectors")
    anchors = rows.where("asks")
    total, asking = rows.count(), anchors.count()
    anyone = anchors.withColumns({"positive_id": F.lit(None).cast("long"), "positive_score": F.lit(None).cast("long")})
    widest = anyone.withColumns({"low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)})
    near = _grid(rows, widest, total, asking).mapInArrow(_searcher(positives, True), _FOUND)
    positive = stored(
        _best(near, positives, "anchor_id").selectExpr("anchor_id as id", "id as positive_id", "score as positive_score"),
        "positives",
    )
    # The least and largest whole scores within the two percentages.
    low, high = F.col("positive_score") * least, F.col("positive_score") * most
    bounds = positive.withColumns(
        {"low": F.ceil((low + F.pmod(-low, F.lit(100))) / 100), "high": F.floor((high - F.pmod(high, F.lit(100))) / 100)}
    )
    wishes = anchors.join(bounds, "id").where("low <= high")
    far = _grid(rows, wishes, total, asking * positives).mapInArrow(_searcher(negatives, False), _FOUND)
    return _best(far, negatives, "anchor_id", "positive_id").selectExpr(
        "anchor_id", "positive_id", "rank", "id as negative_id", "positive_score", "score as negative_score"
    )
