"""Jobs over the archive of saved data files, against plain loops over the same files."""

from __future__ import annotations

import hashlib
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crawlcat.operators import scan
from crawlcat.operators.components import linked_groups
from crawlcat.plans import employers

HEAD = b"fiscal year,employer,region,approvals,denials\n"


def _save(spark, folder, rows):
    """Made-up data files: (file_id, url, day saved, content)."""
    table = [(i, url, f"/f/{i}.csv", datetime(2024, 1, day), content) for i, url, day, content in rows]
    df = spark.createDataFrame(table, "file_id long, url string, path string, saved_at timestamp_ntz, content binary")
    df.write.parquet(f"{folder}/data_files.parquet")
    return folder


def _state(files):
    latest = {f.url: (f.file_id, bytes(f.content), rows) for f, rows in files if rows is not None}
    totals = defaultdict(lambda: [0, 0])
    for rows in {content: rows for _, content, rows in latest.values()}.values():
        for year, employer, _, approvals, denials in rows:
            totals[year, employer][0] += approvals or 0
            totals[year, employer][1] += denials or 0
    return {key: tuple(sums) for key, sums in totals.items()}


@pytest.fixture(params=["sf01", "odd_dir", "made_up"])
def data(request, spark, scratch):
    if request.param != "made_up":
        return request.getfixturevalue(request.param)
    many = b"".join(b"2020,E%d,R,1,1\n" % i for i in range(5))
    return _save(spark, scratch, [
        (1, "u", 1, HEAD + many),
        (2, "u", 2, b"<html>down</html>"),
        (3, "u", 3, HEAD + many[:30]),  # two of five groups
        (4, "u", 4, HEAD),
        (5, "u", 5, HEAD + many[:60]),  # four of five
        (6, "u", 6, HEAD + many[:45]),  # three of four
        (7, "u", 6, HEAD + many[15:]),  # saved at the same moment
        (8, "v", 6, HEAD + many),
        (9, "v", 7, HEAD),
        (10, "w", 8, HEAD + many),
        (11, "x", 8, b""),
        (12, "x", 9, HEAD + many[:30]),
        (13, "v", 10, HEAD + many),
        (14, "y", 10, HEAD + many.replace(b",1,1\n", b",,1\n")),
        (15, "w", 11, HEAD + many.replace(b"R,1", b"R,2")),
    ])


def test_whole_groups_leave_out_the_rows_that_blocks_leave_out(spark):
    rows = [("a", 1, 5), ("a", 9, 7), (None, 2, 3), ("b", 4, None), ("b", 5, 2), ("a", 3, 2), ("a", 3, 2)]
    df = spark.createDataFrame(rows, "part string, day int, value long")
    undated = df.union(spark.createDataFrame([("a", None, 1)], df.schema))
    for size in (None, 2):
        sums = scan.running_sum(df, ["part"], ["day"], F.col("value"), "out", size).collect()
        assert Counter((r.part, r.day, r.out) for r in sums) == Counter(
            [("a", 1, 5), ("a", 3, 7), ("a", 3, 9), ("a", 9, 16), ("b", 4, None), ("b", 5, 2)]
        )
        later = scan.next_value(undated, ["part"], ["day"], F.col("day"), "out", size).collect()
        assert Counter((r.part, r.day, r.out) for r in later) == Counter(
            [("a", 1, 3), ("a", 3, 3), ("a", 3, 9), ("a", 9, None), ("b", 4, 5), ("b", 5, None)]
        )


def _linked(a, b):
    if a == b:
        return a != ""
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        (pair, *more) = [(x, y) for x, y in zip(a, b) if x != y]
        return not more and pair[0].isalpha() and pair[1].isalpha()
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short and long[i].isalpha() for i in range(len(long)))


def _groups(names):
    """Names with all names that links connect them to."""
    core = {n: "".join(c for c in unicodedata.normalize("NFD", n) if c.isalpha() or c.isdecimal()) for n in names}
    group = {n: {n} for n in names}
    for a, b in combinations(names, 2):
        if group[a] is not group[b] and _linked(core[a], core[b]):
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return group


def test_names_one_letter_apart(spark):
    names = [
        "ACME WORKS", "ÁCME-WORKS", "ACME WORKZ", "ACMEE WORKZ", "ACME WORKS 1", "ACME WORKS 2", "ACMEWORK",
        "ACMEWOR", "ABC", "ABD", "A.B.C", "--", "...", "ACME W0RKS", "CAME WORKS",
    ]
    totals = spark.createDataFrame([(n, 1) for n in names], "employer string, approvals long")
    got = {r.name: r.employer for r in employers.group_names(totals).collect()}
    assert got == {n: min(g) for n, g in _groups(names).items()}
    assert got["ACMEWORK"] == got["ACMEE WORKZ"] and got["ACMEWOR"] == "ACMEWOR" and got["--"] != got["..."]


def test_linked_groups_of_a_long_chain(spark):
    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(99)]
    links = spark.createDataFrame(chain + [(200, 201), (7, 7)], "a long, b long")
    got = {r.member: r["head"] for r in linked_groups(links).collect()}
    assert got == {i * 37 % 101: 0 for i in range(100)} | {200: 200, 201: 200}
    assert linked_groups(links.limit(0)).count() == 0
