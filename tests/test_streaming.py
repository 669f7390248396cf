"""Incremental runs: exactly-once ingest, all-time first sightings, per-batch catalog versions."""

from __future__ import annotations

import os

from crawlcat.plans import hub
from crawlcat.sources.tables import CRAWLED_PAGES_SCHEMA, read_table
from crawlcat.streaming import incremental


def test_page_ingest_is_exactly_once_across_reruns(spark, sf001, scratch):
    first = incremental.stream_page_ingest(spark, sf001, work=scratch).count()
    again = incremental.stream_page_ingest(spark, sf001, work=scratch)
    total = read_table(spark, sf001, "crawled_pages").count()
    assert first == total == again.count()
    assert again.select("fetch_id").distinct().count() == total


def test_first_seen_stream_equals_distinct_links(spark, sf001, scratch):
    got = incremental.stream_first_seen(spark, sf001, work=scratch)
    urls = [r.url for r in got.collect()]
    want = {r.url for r in hub.absolutize_rfc(spark, sf001).select("url").distinct().collect()}
    assert len(urls) == len(set(urls))
    assert set(urls) == want
    rerun = incremental.stream_first_seen(spark, sf001, work=scratch)
    assert rerun.count() == len(urls)


def test_addresses_seen_in_an_earlier_batch_never_come_again(spark, scratch):
    source, landed = os.path.join(scratch, "source"), os.path.join(scratch, "landed")
    os.makedirs(source)
    bodies = [["a.csv", "b.csv", "a.csv"], ["b.csv", "c.csv"], [], ["a.csv", "c.csv", "d.zip"]]
    for i, names in enumerate(bodies):
        page = (i, 7, i, "http://x.test/p", None, 200, True, "".join(f"<a href={n}>t</a>" for n in names))
        spark.createDataFrame([page], CRAWLED_PAGES_SCHEMA).coalesce(1).write.parquet(f"{landed}/{i}")
    settings = dict(spark.sparkContext.getConf().getAll()), spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    found = None
    for i, expected in enumerate([{"a.csv": 0, "b.csv": 0}, {"c.csv": 1}, {}, {"d.zip": 3}]):
        part = next(f for f in os.listdir(f"{landed}/{i}") if f.endswith(".parquet"))
        os.link(f"{landed}/{i}/{part}", f"{source}/{i}.parquet")
        before = set(found.collect()) if found else set()
        found = incremental.first_seen_urls(spark, source, f"{scratch}/sink", f"{scratch}/ckpt")
        new = {r.url.rsplit("/", 1)[1]: r.fetch_id for r in set(found.collect()) - before}
        assert (new, found.count()) == (expected, len(before) + len(expected))
    assert settings == (dict(spark.sparkContext.getConf().getAll()), spark.conf.get("spark.sql.streaming.stateStore.providerClass"))
