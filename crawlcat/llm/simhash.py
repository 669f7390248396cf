"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Structured bit masks decide in which buckets a fingerprint stands.  They
guarantee that every two fingerprints within the radius share a bucket, so the
search is exact, not probable.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crawlcat.llm.components import connected_components
from crawlcat.llm.rows import documents, map_rows, stored

#: Words in a shingle, and the largest number of bits in which linked fingerprints differ.
SHINGLE = 3
RADIUS = 3

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space, A-Z are lower-cased.  A text of
    fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words)) - 1
    spans = map(slice, starts[: len(words) - width].tolist(), ends[width:].tolist())
    hashes = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(42))
    h = np.fromiter(hashes, np.uint64, len(words) - width)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(h), 1 << 16):
        part = h[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(h)).tobytes(), "big")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` bits agree under one of them.

    Bit i gets a non-zero vector of radius + 1 binary digits; the mask of a vector v
    holds the bits whose vector has an odd product with v.  The vectors of ``radius``
    differing bits can't span the space, so some v is orthogonal to all of them
    and its mask leaves out every differing bit.
    """
    tables = (1 << radius + 1) - 1
    vector = [i % tables + 1 for i in range(64)]
    return [sum(1 << i for i in range(64) if (vector[i] & v).bit_count() % 2) for v in range(1, tables + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``radius`` bits, each once.

    Fingerprints meet in the tables of ``covering_masks``, so no pair is missed.
    A pair that meets in several tables is reported by the first.
    """
    masks = [F.lit(_signed(m)) for m in covering_masks(radius)]
    entries = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(m) for m in masks])).alias("table", "bucket")
    left = prints.select(F.col("fingerprint").alias("a"), entries)
    right = prints.select(F.col("fingerprint").alias("b"), entries)
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(m) == 0, i) for i, m in enumerate(masks)])
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= radius)
    return left.join(right, ["table", "bucket"]).where(near & (first == F.col("table"))).select("a", "b")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``(key, fingerprint, component)`` of every document.

    Documents are linked where their fingerprints differ in at most ``radius``
    bits; ``component`` is the smallest key that links lead to.  Documents of one
    fingerprint enter the search once.  Null and empty texts share fingerprint 0.
    """
    kind = dict(df.dtypes)[key]
    prints = stored(
        map_rows(
            df.select(key, text),
            f"`{key}` {kind}, fingerprint long",
            lambda: lambda k, t: [(k, _signed(fingerprint(t, shingle)))],
        ),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(distinct, radius))
    # Fingerprints are the nodes; the smallest key of a component comes from all of them.
    member = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first").alias("component"))
    of_print = stored(member.join(smallest, "root").select("fingerprint", "component"), "components")
    return prints.join(of_print, "fingerprint").select(key, "fingerprint", "component")


def keep_one_of_each(df: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest ``doc_id`` stays.

    Columns are unchanged.  Every row is judged by its own text, whatever other rows share its id:
    equal ids don't tie different texts together, a null id comes after all others, and
    of rows with the same id and text one stays.
    """
    id = F.col("doc_id")
    row = F.struct(id.isNull().alias("nameless"), id.alias("id"), F.xxhash64("text").alias("text"))
    found = near_duplicates(df.select(row.alias("row"), "text"), "row")
    judged = stored(found.groupBy("row", "component").agg(F.count("*").alias("n")), "near-copies")
    repeated = judged.where("row = component and n > 1").select(F.col("row").alias("__row"))
    others = judged.where("row != component or n > 1").select(F.col("row").alias("__row"))
    named = df.withColumn("__row", row)
    kept = named.join(others, "__row", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(named.join(repeated, "__row", "left_semi").dropDuplicates(["__row"]))
    return kept.select(*df.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
