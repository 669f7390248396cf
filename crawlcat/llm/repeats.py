"""Exact removal of long repeated passages, judged by suffix arrays.

A byte goes if some string of ``length`` bytes that covers it also starts earlier
in the corpus.  Equal strings must meet in one task for that.  Each string
is therefore keyed by its minimiser, the smallest hash among its short substrings;
neighbouring strings mostly share it, so a document gives one row for dozens of bytes.
Rows with equal content need no closer look: all but the first repeat it.  Most such
copies are settled where they are read, so a passage that a third of all documents
share sends on one row for each few hundred thousand, not one for each document.  Where
one minimiser has several contents, their bytes are gathered and sorted as suffixes.
Where it has very many, each string's first place is found by aggregation instead, so
no task gathers all copies of a string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.llm.rows import documents, map_rows, slices, stored

#: Bytes in a string that counts as repeated.
LENGTH = 100
#: Bytes in the substrings that minimisers are chosen from.
GRAM = 24
#: Contents of one minimiser beyond which its strings are aggregated one by one.
CROWDED = 20_000
#: Runs of strings in which copies are looked for before any shuffle.
HELD = 500_000
#: Bytes that are sorted at a time.
CHUNK = 2_000_000

_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    steps = np.full((2, size), [[base], [inverse]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class RollingHash:
    """Hashes of any substrings of a text, from running sums modulo 2**64."""

    def __init__(self, data: np.ndarray, base: int):
        self.up, self.down = _powers(base, 1 << max(len(data), 1 << 16).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.down[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(_MIX)
        return value ^ value >> np.uint64(29)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def contents(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of strings with one minimiser: (minimiser, hash of the run's bytes, start, strings, twice).

    A run's bytes are those that its strings cover.  ``twice`` tells that they hold the
    minimiser more than once; only then can a string repeat within the run.
    """
    strings = len(data) - length + 1
    if strings < 1:
        return (np.zeros(0, np.int64),) * 5
    text = np.frombuffer(data, np.uint8).astype(np.uint64)
    gram = min(GRAM, length)
    at = np.arange(len(text) - gram + 1)
    # The low bits hold the position, counted up and counted down: the first and the last place.
    low = np.uint64((1 << 20) - 1)
    place, value = at.astype(np.uint64) & low, RollingHash(text, _BASE)(at, at + gram) & ~low
    first = _sliding_least(value | place, length - gram + 1)
    last = _sliding_least(value | low - place, length - gram + 1)
    least = first & ~low
    start = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    count = np.diff(np.concatenate([start, [strings]]))
    if count.max() > length:  # periodic text: cut long runs
        pieces = -(-count // length)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, rest = np.repeat(start, pieces) + nth * length, np.repeat(count, pieces) - nth * length
        count = np.minimum(rest, length)
    twice = (first[start] & low) != low - (last[start + count - 1] & low)
    content = RollingHash(text, _MIX)(start, start + count + length - 1)
    return least[start].view(np.int64), content.view(np.int64), start, count, twice


def settle_copies(
    doc: np.ndarray, minimiser: np.ndarray, content: np.ndarray, start: np.ndarray, strings: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Mark the runs whose content also starts earlier among these runs; adds a column ``copy``.

    Copies in a row become one run.  They have nothing left to meet, so they get their
    document in place of the minimiser.
    """
    order = np.lexsort((start, doc, content))
    group = np.concatenate([[0], np.cumsum(np.diff(content[order]) != 0)])
    first = order[np.searchsorted(group, group)]
    copy = np.zeros(len(doc), bool)
    copy[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    joined = copy[1:] & copy[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + strings[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~joined]))
    strings = np.add.reduceat(strings, heads)
    doc, minimiser, content, start, twice, copy = (c[heads] for c in (doc, minimiser, content, start, twice, copy))
    return doc, np.where(copy, doc, minimiser), content, start, strings, twice, copy


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array by two-stage sorting, in order of the first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly.  Every other
    suffix is larger than its successor, so a scan of the buckets in order, one for
    each first byte, meets the successors in order and puts it in its place.
    """
    n = len(data)
    step = np.sign(np.diff(data.astype(np.int16)))
    decided = np.append(np.flatnonzero(step), n - 1)
    rising = np.append(step, -1)[decided[np.searchsorted(decided, np.arange(n))]] > 0
    direct = np.flatnonzero(rising)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]
    by_first = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for first in range(256):
        wave = np.concatenate(waiting[first]) if waiting[first] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):  # runs of one byte wait for their own bucket
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == first]
        bucket.append(by_first[first])
        done = np.concatenate(bucket)
        order.append(done)
        before = done[done > 0] - 1
        before = before[data[before] > first]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def later_strings(
    pieces: list[bytes], doc: np.ndarray, start: np.ndarray, length: int = LENGTH
) -> tuple[np.ndarray, np.ndarray]:
    """(piece number, position in its document) of strings that also start earlier in some piece."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(pieces), np.uint8)
    order = sort_suffixes(data, length)
    piece = np.searchsorted(begins, order, "right") - 1
    whole = order + length <= begins[piece] + sizes[piece]
    order, piece = order[whole], piece[whole]
    # Common prefixes of neighbours: equal strings stand in a row.
    same = np.ones(max(len(order) - 1, 0), bool)
    words = sum(data[i : len(data) - 7 + i].astype(np.uint64) << np.uint64(8 * i) for i in range(8))
    for at in [*range(0, length - 8, 8), length - 8]:
        word = words[order + at]
        same &= word[1:] == word[:-1]
    group = np.concatenate([[0], np.cumsum(~same)]) if len(order) else order
    place = order - begins[piece] + start[piece]
    by = np.lexsort((place, doc[piece], group))
    group, piece, place = group[by], piece[by], place[by]
    first = np.searchsorted(group, group)
    later = (doc[piece] != doc[piece[first]]) | (place != place[first])
    return piece[later], place[later]


def _ranges(doc: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes covered by strings, as (doc, start, end); strings in a row become one range."""
    by = np.lexsort((place, doc))
    doc, place = doc[by], place[by]
    turn = np.flatnonzero((np.diff(doc) != 0) | (np.diff(place) > 1)) + 1
    edges = np.concatenate([[0], turn, [len(doc)]])
    return doc[edges[:-1]], place[edges[:-1]], place[edges[1:] - 1] + length


def repeated_ranges(df: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, start, end)`` byte ranges to remove, overlapping ones included.

    ``df`` has a ``doc`` (long) and a ``text``.  Strings are judged on the whole input:
    an earlier start is one in a smaller doc, or earlier in the same doc.
    """

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(runs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            columns = settle_copies(*map(np.concatenate, zip(*runs)))
            names = ["doc", "minimiser", "content", "start", "strings", "twice", "copy"]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        held, size = [], 0
        for batch in batches:
            for doc, text in (row for part in slices(batch) for row in zip(*(c.to_pylist() for c in part.columns))):
                runs = contents((text or "").encode("utf-8", "surrogatepass"), length)
                if len(runs[0]) and doc is not None:
                    held.append((np.full(len(runs[0]), doc), *runs))
                    size += len(runs[0])
                if size >= HELD:
                    yield settle(held)
                    held, size = [], 0
        if held:
            yield settle(held)

    runs = df.select("doc", "text").mapInArrow(
        key, "doc long, minimiser long, content long, start long, strings long, twice boolean, copy boolean"
    )
    group, place = "partition by copy, minimiser", "order by doc, start"
    judged = stored(
        runs.repartition("copy", "minimiser")
        .withColumn("nth", F.expr(f"rank() over ({group}, content {place})"))
        .withColumn("differ", F.expr(f"min(content) over ({group}) < max(content) over ({group})"))
        .withColumn("firsts", F.expr(f"count_if(nth = 1) over ({group})"))
        .withColumn("copy", F.expr("copy or nth > 1"))
        .where("copy or differ or twice"),
        "repeated-contents",
    )
    copies = judged.where("copy").select("doc", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    crowded = judged.where((~F.col("copy")) & (F.col("firsts") > CROWDED))
    if not crowded.isEmpty():
        copies = copies.union(_later_in_crowds(df, crowded, length))
    open_ = judged.where((~F.col("copy")) & (F.col("firsts") <= CROWDED)).groupBy("doc").agg(
        F.collect_list(F.struct("minimiser", "start", "strings")).alias("runs")
    )

    def start():
        def cut(doc, text, runs):
            data = text.encode("utf-8", "surrogatepass")
            for run in runs:
                a, n = run["start"], run["strings"]
                yield run["minimiser"], doc, a, data[a : a + n + length - 1]

        return cut

    texts = df.select("doc", "text").join(open_, "doc")
    pieces = map_rows(texts, "key long, doc long, start long, piece binary", start)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: pa.Table) -> pa.RecordBatch:
            doc, start = (rows.column(c).to_numpy() for c in ("doc", "start"))
            piece, place = later_strings(rows.column("piece").to_pylist(), doc, start, length)
            found = _ranges(doc[piece], place, length) if len(piece) else (np.zeros(0, np.int64),) * 3
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["doc", "start", "end"])

        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t is not None])
            if held.num_rows and held.nbytes > CHUNK:  # keep the last key, which may go on
                keys = held.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield compare(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield compare(held)

    sorted_ = pieces.repartition("key").sortWithinPartitions("key")
    return copies.union(sorted_.mapInArrow(judge, "doc long, start long, end long"))


def _later_in_crowds(df: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``(doc, start, end)`` of the strings in ``runs`` that also start earlier in some run."""
    by_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))

    def start():
        def cut(doc, text, runs):
            data = text.encode("utf-8", "surrogatepass")
            for run in runs:
                for at in range(run["start"], run["start"] + run["strings"]):
                    yield hashlib.blake2b(data[at : at + length], digest_size=16).digest(), doc, run["start"], at

        return cut

    texts = df.select("doc", "text").join(by_doc, "doc")
    strings = stored(map_rows(texts, "key binary, doc long, run long, start long", start), "crowded-strings")
    place = F.struct("doc", "start")
    firsts = strings.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = strings.join(firsts.select("key", "first"), "key").where(place != F.col("first"))
    # A run has at most ``length`` strings, so any two of them touch.
    return later.groupBy("doc", "run").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("run")


def merge_ranges(ranges: list, size: int) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes within a text of ``size`` bytes."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted((r["start"], min(r["end"], size)) for r in ranges or ()):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        elif a < b:
            merged.append((a, b))
    return merged


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(key, n_bytes, kept, spans)``: each text's size, the bytes that stay, and the removed runs.

    Texts count as UTF-8; a null text is empty.  Runs are (start, end) byte positions.
    A cut may fall inside a character, so ``kept`` is binary.
    """
    rows = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    ranges = repeated_ranges(rows, length)
    by_doc = ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def start():
        def cut(doc, text, ranges):
            data = (text or "").encode("utf-8", "surrogatepass")
            spans = merge_ranges(ranges, len(data))
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            return [(doc, len(data), kept, [{"start": a, "end": b} for a, b in spans])]

        return cut

    schema = f"`{key}` long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    return map_rows(rows.join(by_doc, "doc", "left"), schema, start)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes or more that occur earlier are removed."""
    found = remove_repeats(documents(spark, data_dir))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
