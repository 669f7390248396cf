"""JSON exports of the catalog and checksum index, and reading them back."""

from __future__ import annotations

import json
import os

from crawlcat.plans import report
from crawlcat.sources import exports
from crawlcat.sources.tables import read_table


def test_catalog_export_round_trip(spark, sf001, scratch):
    target = os.path.join(scratch, "metadata.json")
    doc = report.write_catalog(spark, sf001, target=target).first().json
    with open(target, encoding="utf-8") as fh:
        on_disk = json.load(fh)
    assert list(on_disk) == sorted(on_disk) and on_disk == json.loads(doc)
    cols = ["url", "filename", "download_date", "checksum", "size_bytes"]
    back = exports.read_catalog_json(spark, target)
    want = read_table(spark, sf001, "catalog_entries").select(*cols)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_checksum_index_round_trip(spark, sf001, scratch):
    target = os.path.join(scratch, "checksums.json")
    report.write_checksum_index(spark, sf001, target=target)
    back = exports.read_checksum_index_json(spark, target)
    want = read_table(spark, sf001, "checksum_index").select("checksum", "url")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_absent_or_corrupt_export_reads_empty(spark, scratch):
    assert exports.read_catalog_json(spark, os.path.join(scratch, "none.json")).count() == 0
    bad = os.path.join(scratch, "bad.json")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write('{"https://x.org/a.csv": {"filename": "a.csv"')  # made-up truncated export
    assert exports.read_catalog_json(spark, bad).count() == 0
    assert exports.read_checksum_index_json(spark, bad).count() == 0
