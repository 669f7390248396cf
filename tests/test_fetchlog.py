"""Fetch-log analytics: content changes across blocks, shared content."""

from __future__ import annotations

import random

from crawlcat.plans import fetchlog


def test_changes_are_the_same_for_any_block_size(spark):
    rnd = random.Random(3)
    rows = []
    for seq in range(1, 600):
        url = "hot" if rnd.random() < 0.5 else f"u{rnd.randrange(20)}"
        rows.append((seq, url, f"c{rnd.randrange(3)}"))
    df = spark.createDataFrame(rows, "fetch_seq long, url string, checksum string")
    want = {}
    last = {}
    for seq, url, c in rows:
        n, chg = want.get(url, (0, 0))
        want[url] = (n + 1, chg + (1 if url in last and last[url] != c else 0))
        last[url] = c
    for block in (7, 64, 1 << 16):
        got = {r.url: (r.fetches, r.changes) for r in fetchlog.content_changes_of(df, block).collect()}
        assert got == want, block
