"""Versions published together, the monthly run, audits that publish, exports, coverage, digests."""

from __future__ import annotations

import hashlib
import json
import os

from crawlcat.operators import classify
from crawlcat.plans import audit, monthly, report
from crawlcat.sources import files
from crawlcat.sources.tables import read_table


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long")


def _values(df):
    return sorted(r.n for r in df.collect())


def test_sorted_export_round_trip(spark, odd_dir):
    rows = report.sorted_export(spark, odd_dir).collect()
    for document, table, key in (("catalog", "catalog_entries", "url"), ("index", "checksum_index", "checksum")):
        lines = sorted((r.position, r.key, json.loads(r.line)) for r in rows if r.document == document)
        want = sorted((r.asDict() for r in read_table(spark, odd_dir, table).collect()), key=lambda r: r[key].encode())
        assert [p for p, _, _ in lines] == list(range(1, len(want) + 1))
        assert [k for _, k, _ in lines] == [r[key] for r in want]
        for (_, _, got), row in zip(lines, want):
            assert got == {c: v.isoformat() if c == "download_date" else v for c, v in row.items() if c != "ordinal"}


def test_vocabulary_in_blocks_finds_the_same(spark, monkeypatch):
    texts = spark.createDataFrame([("abc",), ("bcd",)], "t string")
    words = spark.createDataFrame([("a",), ("bc",), ("cd",), ("x",)], "w string")
    whole = sorted(map(tuple, classify.contains_join(texts, "t", words, "w").collect()))
    monkeypatch.setattr(classify, "BROADCAST_WORDS", 1)
    assert sorted(map(tuple, classify.contains_join(texts, "t", words, "w").collect())) == whole
    assert whole == [("abc", "a"), ("abc", "bc"), ("bcd", "bc"), ("bcd", "cd")]


def test_large_files_are_hashed_in_blocks(spark, scratch):
    bodies = {"small file": b"x" * 10, "large file": b"y" * 9_000_000}
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(body)
    got = {os.path.basename(r.path): r.content_sha256 for r in files.content_digest(spark, scratch, 100).collect()}
    assert got == {name: hashlib.sha256(body).hexdigest() for name, body in bodies.items()}
