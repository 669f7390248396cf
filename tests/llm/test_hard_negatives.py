"""Hard negatives against plain inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlcat.llm import hard_negatives as H


@pytest.mark.parametrize("width, largest", [(1, 3), (8, 1), (13, 300), (64, H.LARGEST)])
def test_lookups_give_inner_products(width, largest):
    rng = np.random.default_rng(width)
    anchors, rows = (rng.integers(-largest, largest, (n, width), endpoint=True) for n in (9, 33))
    found = H.lookup_scores(H.subset_sums(anchors), H.bit_planes(rows))
    assert (found == rows @ anchors.T).all()


def plain(rows, anchors, positives, negatives):
    """The same search, one pair at a time."""
    out = []
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for a in (r for r in rows if r[0] in anchors):
        others = sorted((-score(a, r), r[0], r[1]) for r in rows if r[0] != a[0] and len(r[2]) == len(a[2]))
        for p, positive, _ in [o for o in others if o[2] == a[1]][:positives]:
            fits = [o for o in others if o[2] != a[1] and 30 * -p <= 100 * -o[0] <= 90 * -p][:negatives]
            out += [(a[0], positive, i, o[1], -p, -o[0]) for i, o in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [H.CELL_ROWS, 40])
def test_search_matches_plain_loops(spark, monkeypatch, cell):
    monkeypatch.setattr(H, "CELL_ROWS", cell)
    monkeypatch.setattr(H, "CELL_ANCHORS", cell // 4)
    monkeypatch.setattr(H, "TABLES", 7)
    monkeypatch.setattr(H, "SLICE", 16)
    random.seed(5)
    # Few values, so many scores tie; some vectors are shorter.
    rows = [(i, random.randrange(3), [float(random.randrange(-2, 5)) for _ in range(random.choice([9, 9, 9, 4]))]) for i in range(200)]
    odd = [(300, None, [1.0] * 9), (310, 1, None), (320, 1, [None] + [1.0] * 8), (330, 1, [float("nan")] * 9), (None, 1, [1.0] * 9)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:50] + odd], "vec_id long, label int, embedding array<float>, id string, low int")
    found = H.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=1.0)
    assert sorted(map(tuple, found.collect())) == plain(rows, range(0, 200, 10), 3, 4)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert H.hard_negatives(frame, F.col("vec_id") >= 0).count() == 0


def test_smallest_row_of_a_repeated_id_counts(spark):
    rows = [(0, 1, [1.0]), (1, 1, [4.0]), (2, 2, [2.0]), (2, 3, [9.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = H.hard_negatives(frame, F.col("vec_id") == 0, scale=1.0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 4, 2)]
