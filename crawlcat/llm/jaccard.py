"""Documents that share most of their word shingles, by a grouped prefix join.

Each document is a set of shingles in one order for the whole corpus, rare ones first.
Two sets can only be alike if their prefixes, a known share of each set, have a shingle
in common.  Documents whose prefix and size are identical form one group; groups are
paired by the shingles of their prefixes, and only then are their members compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh64_intdigest

from crawlcat.llm.components import connected_components
from crawlcat.llm.rows import documents, map_rows, slices, stored

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE = 4
PERCENT = 85
#: Counters of shingle frequencies.  They only decide the order, so collisions cost time, not results.
COUNTERS = 1 << 20
_BLOCK = 1 << 12
#: Bits that mark texts to be read again.  More texts than they can tell apart cost time, not results.
MARKS = 1 << 26
_MARK_BLOCK = 1 << 18

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = re.compile(rb"[\x20\t-\r]")
_PIECE = 1 << 20


def _word_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashes of a text's words; a long text is split in pieces, so few words are objects at a time."""
    raw = text.encode("utf-8", "surrogatepass").translate(_LOWER)
    at = 0
    while at < len(raw):
        gap = _SPACE.search(raw, at + _PIECE)
        end = gap.start() if gap else len(raw)
        words = raw[at:end].split()
        yield np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        at = end


def shingle_set(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    Words are separated by ASCII white space, A-Z are lower-cased.  A text of fewer words is
    one shingle, one without words has none.
    """
    words = np.concatenate([np.zeros(0, np.uint64), *_word_hashes(text or "")])
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return np.unique(mixed)


def shingle_frequencies(df: DataFrame, text: str, width: int) -> np.ndarray:
    """Frequency classes of all shingles: a fixed number of counters, whatever the corpus' size.

    Every task counts the documents that hold a shingle of each counter.  The tasks' counts are added
    up in blocks of counters on the executors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                for value in part.column(0):
                    counts[_counter(shingle_set(value.as_py(), width))] += 1
        yield from packed(dict(enumerate(counts.reshape(-1, _BLOCK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from packed(sums)

    def packed(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, counts in blocks.items():
            if counts.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [counts.tobytes()]})

    schema = "block int, counts binary"
    sums = df.select(text).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    total = np.zeros((COUNTERS // _BLOCK, _BLOCK), np.int64)
    for row in sums.collect():  # COUNTERS numbers in all
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return (4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def prefix_length(size: int, percent: int) -> int:
    """Elements of a set of which a similar set must have one, in any order common to both."""
    return size - -(-percent * size // 100) + 1


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """Bits, at least half as many as elements, each the parity of the elements that fall on it.

    Two sets differ in at least as many elements as their bits differ.  The number of bits is a
    power of two from 256 on.
    """
    count = max(256, 1 << (len(hashes) // 2).bit_length())
    odd = np.bincount((hashes & np.uint64(count - 1)).astype(np.int64), minlength=count) & 1
    return np.packbits(odd.astype(np.uint8))


@F.pandas_udf(LongType())
def differing_bits(a: pd.Series, b: pd.Series) -> pd.Series:
    """Bits in which two ``parity_bits`` differ, the longer ones folded to the length of the others."""

    def differing(x: bytes, y: bytes) -> int:
        short = min(len(x), len(y))
        x, y = (np.bitwise_xor.reduce(np.frombuffer(v, np.uint8).reshape(-1, short)) for v in (x, y))
        return int(np.bitwise_count(x ^ y).sum())

    return pd.Series([differing(x, y) for x, y in zip(a, b)], dtype="int64")


def _long(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def shingle_prints(df: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """What the join needs of each document.

    ``size`` of its set, ``node`` (the set's digest), ``bits`` (its parity bits), ``prefix``, ``grp``
    (digest of size and prefix) and ``row`` (hash of key and text).
    """
    shared = df.sparkSession.sparkContext.broadcast(shingle_frequencies(df, text, width))

    def start():
        classes = shared.value

        def each(k: object, t: str | None, row: int) -> list[tuple]:
            hashes = shingle_set(t, width)
            if not len(hashes):
                return [(k, row, 0, None, None, None, None)]
            order = np.lexsort((hashes, classes[_counter(hashes)]))
            prefix = hashes[order[: prefix_length(len(hashes), percent)]]
            group = _long(xxh3_64_intdigest(prefix.tobytes(), len(hashes)))
            node = xxh3_128_digest(hashes.tobytes())
            return [(k, row, len(hashes), node, group, parity_bits(hashes).tobytes(), prefix.view(np.int64).tolist())]

        return each

    kind = dict(df.dtypes)[key]
    schema = f"`{key}` {kind}, row long, size long, node binary, grp long, bits binary, prefix array<long>"
    return map_rows(df.select(key, text, F.xxhash64(key, text)), schema, start)


def _shared_tokens(groups: DataFrame) -> DataFrame:
    """``(token, pos, size, grp)`` of every prefix shingle that several groups have.

    Rows are sorted by shingle over all tasks; a row stays if a neighbour has its shingle.  A task
    can't see past its own rows, so it keeps its first and last shingle in any case.  The
    sort splits a frequent shingle over several tasks.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, repeats = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            token = np.asarray(rows.column("token"))
            like_next = token[1:] == token[:-1]
            like_last = np.concatenate([[repeats], like_next])
            yield rows.slice(0, len(token) - 1).filter(pa.array(like_next | like_last[:-1]))
            held, repeats = rows.slice(len(token) - 1), like_last[-1]
        if held is not None:
            yield held

    entries = groups.select("grp", "size", F.posexplode("prefix").alias("pos", "token")).select("token", "pos", "size", "grp")
    dealt = entries.repartitionByRange("token", "grp").sortWithinPartitions("token")
    return dealt.mapInArrow(repeated, "token long, pos int, size long, grp long")


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Common elements that similar sets of sizes ``a`` and ``b`` have at least."""
    return F.ceil((a + b) * percent / (100 + percent))


def _may_match(size_a: Column, pos_a: Column, size_b: Column, pos_b: Column, percent: int) -> Column:
    """Whether sizes, and what is left behind a common shingle, allow two sets to be similar."""
    near = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    return near & (F.least(size_a - pos_a, size_b - pos_b) >= _least_overlap(size_a, size_b, percent))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b)``: nodes of the pairs whose shingle sets are similar.  ``texts`` has ``row`` and ``text``."""
    sizes = F.col("a.size"), F.col("b.size")
    allowed = sizes[0] + sizes[1] - 2 * _least_overlap(*sizes, percent)
    alike = pairs.withColumn("differing", differing_bits("a.bits", "b.bits")).where(F.col("differing") <= allowed)
    a, b = F.struct("a.node", "a.row"), F.struct("b.node", "b.row")
    links = stored(alike.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "candidate-pairs")
    ends = links.select(F.explode(F.array("a", "b")).alias("end"), F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    sets = _shingle_sets(texts, ends.select("end.row").distinct(), width)
    # Both sets of each pair.
    both = ends.withColumn("row", F.col("end.row")).join(sets, "row").groupBy("a", "b").agg(F.collect_list("hashes").alias("sets"))
    common = F.size(F.array_intersect(F.col("sets")[0], F.col("sets")[1]))
    union = F.size(F.col("sets")[0]) + F.size(F.col("sets")[1]) - common
    return stored(both.where(common * 100 >= union * percent).select("a", "b"), "links")


def _shingle_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(row, hashes)`` of the texts whose ``row`` is wanted, and of a few others.

    Marks of the wanted rows, a fixed number of bits, spare most other texts the way through a shuffle.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in batch.column(0).to_pylist():
                blocks.setdefault(at // _MARK_BLOCK, np.zeros(_MARK_BLOCK, bool))[at % _MARK_BLOCK] = True
        for block, marks in blocks.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "marks": [np.packbits(marks).tobytes()]})

    at = F.pmod("row", F.lit(MARKS))
    packed = wanted.select(at.alias("at")).repartition(F.floor(F.col("at") / _MARK_BLOCK)).mapInArrow(pack, "block int, marks binary")
    marks = np.zeros((MARKS // _MARK_BLOCK, _MARK_BLOCK // 8), np.uint8)
    for found in packed.collect():  # MARKS bits in all
        marks[found.block] = np.frombuffer(found.marks, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(marks.ravel())

    def start():
        marks = shared.value

        def each(row: int, text: str) -> list[tuple]:
            at = row % MARKS
            marked = marks[at >> 3] >> (7 - (at & 7)) & 1
            return [(row, shingle_set(text, width).view(np.int64).tolist())] if marked else []

        return each

    return map_rows(texts.select("row", "text"), "row long, hashes array<long>", start).dropDuplicates(["row"])


def similar_documents(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """``(key, size, component)``: shingles of each document, and the smallest key that links lead to.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``
    percent.  Null texts and texts without words have size 0 and no links.  Equal sets are compared
    once; rows that share a key are judged each by its own text.  Null keys are never a component's
    smallest unless it has no other.  Sets are compared by 64-bit hashes of their shingles.

    Not all links are looked up: each group of candidates is first compared with the member that
    has the fewest rare shingles, and later only members of different components are compared.
    """
    prints = stored(shingle_prints(df, key, text, shingle, percent), "shingle-prints")
    filled = prints.where("size > 0")
    groups = filled.select("grp", "size", "prefix").dropDuplicates(["grp", "size"])
    members = stored(
        filled.groupBy("node", "grp", "size").agg(
            F.min(key).alias("least"), F.min("row").alias("row"), F.min("bits").alias("bits")
        ),
        "shingle-sets",
    )
    tokens = stored(_shared_tokens(groups), "shared-shingles")
    texts = df.where(F.col(text).isNotNull()).select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    # First comparison: every member with one of its own group, and with one of the group that
    # has fewest rarer shingles before a common one.
    hubs = tokens.groupBy("token").agg(F.min(F.struct("pos", "size", "grp")).alias("hub"))
    near = _may_match(F.col("size"), F.col("pos"), F.col("hub.size"), F.col("hub.pos"), percent)
    star = tokens.join(hubs, "token").where(near).select("grp", F.col("hub.grp").alias("hub")).distinct()
    one = members.groupBy("grp").agg(F.min(F.struct("node", "row", "size", "bits")).alias("b")).withColumnRenamed("grp", "hub")
    rows = members.select("grp", F.struct("node", "row", "size", "bits").alias("a"))
    own = members.select("grp", F.col("grp").alias("hub")).distinct()
    pairs = rows.join(star.union(own).distinct(), "grp").join(one, "hub").where("a.node != b.node")
    first = _similar_pairs(pairs, texts, shingle, percent)
    # Second comparison: members of groups that share a shingle but aren't in one component yet.
    roots = connected_components(first)
    placed = stored(
        members.join(roots, "node", "left").select("node", "row", "grp", "size", "bits", F.coalesce("root", "node").alias("root")),
        "first-components",
    )
    whole = placed.groupBy("grp").agg(F.min("root").alias("root"), F.max("root").alias("last"), F.count("*").alias("n"))
    whole = whole.select("grp", "n", F.when(F.col("root") == F.col("last"), F.col("root")).alias("root"))
    of_token = stored(tokens.join(whole, "grp"), "placed-shingles")
    of_hub = hubs.select("token", F.col("hub.grp").alias("grp")).join(whole, "grp").select("token", F.col("root").alias("main"))
    apart = of_token.join(of_hub, "token").where(F.col("root").isNull() | ~F.col("root").eqNullSafe(F.col("main")))
    x, y = apart.alias("x"), of_token.alias("y")
    near = _may_match(F.col("x.size"), F.col("x.pos"), F.col("y.size"), F.col("y.pos"), percent)
    other = F.coalesce(F.col("x.root") != F.col("y.root"), F.lit(True)) & (F.col("x.grp") != F.col("y.grp"))
    across = x.join(y, F.col("x.token") == F.col("y.token")).where(near & other)
    across = across.select(F.least("x.grp", "y.grp").alias("grp"), F.greatest("x.grp", "y.grp").alias("hub"))
    split = whole.where("root is null").select("grp", F.col("grp").alias("hub"))
    rows = placed.select("grp", "root", F.struct("node", "row", "size", "bits").alias("a"))
    others = placed.select(F.col("grp").alias("hub"), F.col("root").alias("root_b"), F.struct("node", "row", "size", "bits").alias("b"))
    pairs = rows.join(across.union(split).distinct(), "grp").join(others, "hub").where("root != root_b")
    pairs = pairs.where((F.col("grp") != F.col("hub")) | F.expr("a.node < b.node"))
    second = _similar_pairs(pairs, texts, shingle, percent)
    found = connected_components(first.union(second))
    member = members.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least")
    smallest = member.groupBy("root").agg(F.min("least").alias("component"))
    of_node = stored(member.join(smallest, "root").select("node", "component"), "components")
    empty = prints.where("size = 0").select(key, "size", F.col(key).alias("component"))
    return filled.join(of_node, "node").select(key, "size", "component").union(empty)


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and component of similar documents, for every document."""
    found = similar_documents(documents(spark, data_dir))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
