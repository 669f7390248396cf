"""Benchmark passages in a training corpus, found with an FM-index for each shard.

Documents and benchmark items are sequences of lower-cased words.  A shard
of documents is indexed as one sequence of word numbers: suffix array,
Burrows-Wheeler transform in a wavelet matrix, and sampled suffix positions.
All benchmark phrases are searched backward at once, their occurrences are
located through the samples, and overlapping occurrences merge into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crawlcat.llm.rows import documents, schema_of, to_batch
from crawlcat.session import materialize
from crawlcat.sources.tables import read_table

#: Words in a row that count as a benchmark passage.
WINDOW = 10
#: Benchmark text, in characters, that goes to the tasks at a time.
BLOCK_CHARS = 16_000_000
#: Document text, in bytes, in one index (a longer document gets its own).
SHARD_BYTES = 4_000_000

# ASCII letters lower-cased; every other ASCII character but digits separates words.
_FOLD = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
    for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class FMIndex:
    """A full-text index over runs of positive symbols, separated by zeros.

    The sequence must begin and end with a zero.  Zeros are told apart by
    position, so suffixes differ within a run at the latest and searches never
    cross one.
    """

    def __init__(self, seq: np.ndarray, sample: int = 8):
        self.n = len(seq)
        order = self._sort_suffixes(seq)
        self.before = seq[order - 1]  # the Burrows-Wheeler transform
        top = int(seq.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(seq, minlength=top))])
        # Wavelet matrix: for each bit, how many zeros stand before each place.
        self.zeros = []
        level = self.before
        self.bits = range((top - 1).bit_length() - 1, -1, -1)
        for bit in self.bits:
            is_zero = (level >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(is_zero, dtype=np.int32)]))
            level = np.concatenate([level[is_zero], level[~is_zero]])
        kept = (order % sample == 0) | (self.before == 0)  # a walk back ends at its run's start
        self.sampled = np.concatenate([[0], np.cumsum(kept, dtype=np.int32)])
        self.positions = order[kept]

    @staticmethod
    def _sort_suffixes(seq: np.ndarray) -> np.ndarray:
        """Sort suffixes by ranks of doubling length."""
        n, zero = len(seq), seq == 0
        rank = np.where(zero, np.cumsum(zero) - 1, seq + zero.sum()).astype(np.int64)
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: max(n - step, 0)] = rank[step:] + 1
            key = rank * (n + int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            ranks = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if ranks[-1] == n - 1:
                return order
            rank = np.empty(n, np.int64)
            rank[order] = ranks
            step *= 2

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        start, end = np.zeros_like(place), place
        for bit, zeros in zip(self.bits, self.zeros):
            one = (symbol >> bit & 1) == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; phrases are right-aligned rows."""
        live = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.n, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            symbol = phrases[live, -back]
            more = lengths[live] >= back
            low = np.where(more, self.first[symbol] + self.rank(symbol, low), low)
            high = np.where(more, self.first[symbol] + self.rank(symbol, high), high)
            found = low < high
            live, low, high = live[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return np.repeat(live, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a sampled one, counting steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(self.sampled[rows + 1] == self.sampled[rows])
        while len(walking):
            at = rows[walking]
            symbol = self.before[at]
            rows[walking] = at = self.first[symbol] + self.rank(symbol, at)
            steps[walking] += 1
            walking = walking[self.sampled[at + 1] == self.sampled[at]]
        return self.positions[self.sampled[rows]] + steps


@dataclass
class Phrases:
    """Benchmark windows as numbered words, with the item of each."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[str | None]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        windows, lengths, items = [], [], []
        for item, text in rows:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
            for at in range(max(len(ids) - window + 1, min(len(ids), 1))):
                part = ids[at : at + window]
                windows.append([0] * (window - len(part)) + part)
                lengths.append(len(part))
                items.append(item)
        return cls(vocabulary, np.array(windows, np.int64).reshape(-1, window), np.array(lengths, np.int64), items)


def search_shard(texts: list[str | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text: its word count, merged spans of benchmark words, and the items found.

    Only runs of benchmark words that are long enough for some phrase enter
    the index; nothing else can match.
    """
    numbers, sizes = [], []
    number = phrases.vocabulary.get
    for text in texts:
        found = [number(w, 0) for w in words(text)]
        sizes.append(len(found))
        numbers += found
        numbers.append(0)
    seq = np.array([0, *numbers], np.int64)
    begins = np.concatenate([[1], np.cumsum(np.array(sizes, np.int64) + 1) + 1])
    zeros = np.flatnonzero(seq == 0)
    shortest = phrases.lengths.min(initial=1 << 30)
    long = np.flatnonzero(np.diff(zeros) > shortest)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    if len(long):
        inside = np.zeros(len(seq) + 1, np.int64)
        np.add.at(inside, zeros[long], 1)  # from the zero before each run to its last word
        np.add.at(inside, zeros[long + 1], -1)
        kept = np.append(np.flatnonzero(np.cumsum(inside)[:-1]), zeros[long[-1] + 1])
        which, at = FMIndex(seq[kept]).search(phrases.windows, phrases.lengths)
        start = kept[at]
        edges = np.zeros(len(seq) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + phrases.lengths[which], -1)
        hit = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8)])
        turns = np.flatnonzero(np.diff(hit))
        for a, b in turns.reshape(-1, 2).tolist():
            doc = int(np.searchsorted(begins, a, "right")) - 1
            spans[doc].append((a - int(begins[doc]), b - int(begins[doc])))
        docs = np.searchsorted(begins, start, "right") - 1
        for doc, phrase in np.unique(np.stack([docs, which], axis=1), axis=0).tolist():
            if phrases.items[phrase] is not None:
                items[doc].add(phrases.items[phrase])
    return [(n, s, sorted(i)) for n, s, i in zip(sizes, spans, items)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def find_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add what each document shares with the benchmark; other columns stay.

    ``n_words`` counts the document's words, ``spans`` are the word ranges (end
    exclusive) inside occurrences of ``window`` benchmark words in a row, and
    ``items`` are the ids, as sorted text, of the items they come from.  An
    item of fewer words counts whole.  ``cuts`` are the spans as character ranges.
    Columns of these names are replaced.
    Null and empty texts have no words; a null item id hits words but isn't listed.

    The benchmark reaches the tasks in blocks of about BLOCK_CHARS characters.
    With more than one block, documents are written to the checkpoint folder
    between the passes, so a task never holds more than one block.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    df = df.drop("n_words", "spans", "cuts", "items")
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        phrases = Phrases.of([tuple(r) for r in benchmark.where(mine).collect()], window)
        df = _search_documents(df if block == 0 else materialize(df), phrases, text)
    return df


def _search_documents(df: DataFrame, phrases: Phrases, text: str) -> DataFrame:
    spark = df.sparkSession
    ranges = "array<struct<start: int, end: int>>"
    found = schema_of(spark, f"n_words long, spans {ranges}, cuts {ranges}, items array<string>")
    again = "n_words" in df.columns
    fields = df.schema if again else type(df.schema)(df.schema.fields + found.fields)
    arrow, added = to_arrow_schema(fields), to_arrow_schema(found)
    shared = spark.sparkContext.broadcast(phrases)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text).to_pylist()
        rows = search_shard(texts, shared.value)
        if again:
            old = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            rows = [
                (n, _merged(s + [(x["start"], x["end"]) for x in spans]), sorted({*i, *items}))
                for (n, s, i), (spans, items) in zip(rows, old)
            ]
        named = lambda spans: [{"start": a, "end": b} for a, b in spans]
        rows = [(n, named(s), named(character_ranges(t, s)), i) for t, (n, s, i) in zip(texts, rows)]
        columns = batch.columns[: len(arrow) - len(added)] + to_batch(rows, added).columns
        return pa.RecordBatch.from_arrays(columns, schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.compute.cumulative_sum(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0))
            cuts = np.flatnonzero(np.diff(np.asarray(size) // SHARD_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a < b:
                    yield search(batch.slice(a, b - a))

    return df.mapInArrow(run, fields)


_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def character_ranges(text: str | None, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges of a text as character ranges, from the first word's start to the last one's end."""
    if not spans:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [(at[a][0], at[b - 1][1]) for a, b in spans]


def remove_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same documents without their benchmark passages; ``n_chars`` is brought up to date."""
    names = documents.columns
    found = find_passages(documents.withColumnsRenamed({n: f"__{n}" for n in names}), benchmark, "__text")
    whole, hit = F.col("__text"), F.size("cuts") > 0
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["end"]))
    ends = F.concat(F.transform("cuts", lambda c: c["start"]), F.array(F.length(whole)))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(whole, a + 1, b - a)), "")
    changed = {"text": kept, "n_chars": F.length(kept)}
    return found.select(
        *[
            (F.when(hit, changed[n].cast(documents.schema[n].dataType)).otherwise(old) if n in changed else old).alias(n)
            for n, old in ((n, F.col(f"__{n}")) for n in names)
        ]
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    rows = documents(spark, data_dir).select("doc_id", "text")
    found = find_passages(rows, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
