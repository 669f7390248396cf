"""Language identification that weighs a text against where it comes from.

Letter trigrams give each text a likelihood under every language, and under
"no known language".  Declared language, host, domain and address suffix add
what texts from the same place usually are: grouped sums of the text
evidence, each level smoothed toward the next wider one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlcat.llm.rows import documents, map_rows
from crawlcat.session import materialize, scratch_path
from crawlcat.sources.tables import read_table

#: Language code of a text in no known language.
UNKNOWN = "und"
BUCKETS = 1 << 16
#: Labelled rows of each language that the trigram model is fitted on, about.
SAMPLE_ROWS = 5_000
#: Weight of one trigram: neighbours overlap, so they aren't independent.
TEMPER = 0.3
#: Texts of the wider level that one level of place counts for.
SMOOTHING = 20.0

# ASCII characters other than letters become spaces; letters are lower-cased before.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's letter trigrams (UTF-8 bytes, words padded with a space)."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.zeros(0, np.uint32)
    code = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    mixed = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def fit_trigrams(
    df: DataFrame, label: str, text: str = "text", key: str = "doc_id", sample: int = SAMPLE_ROWS
) -> tuple[list[str], np.ndarray]:
    """Languages, and log-likelihoods of each trigram bucket under each of them.

    Fitted on about ``sample`` labelled rows of each language, picked by a hash, and on
    all rows of languages with fewer.  A row marked UNKNOWN has no label.  The last
    language is UNKNOWN, under which all trigrams are equally likely.
    """
    labelled = df.where(F.col(label) != UNKNOWN).select(
        F.col(label).cast("string").alias("language"), F.col(text).alias("text"), F.xxhash64(key, text).alias("draw")
    )
    # The least draw is always in, so a language of many copies of one row has one too.
    sizes = labelled.groupBy("language").agg(F.count("*").alias("rows"), F.min("draw").alias("least"))
    picked = (F.pmod("draw", "rows") < sample) | (F.col("draw") == F.col("least"))

    def start():
        def each(language, text):
            buckets, counts = np.unique(trigrams(text), return_counts=True)
            return zip([language] * len(buckets), buckets.tolist(), counts.tolist())

        return each

    counts = map_rows(
        labelled.join(F.broadcast(sizes), "language").where(picked).select("language", "text"),
        "language string, bucket int, n long",
        start,
    )
    rows = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows.language.unique())
    seen = np.full((BUCKETS, len(languages) + 1), 0.05)
    if len(rows):
        np.add.at(seen, (rows.bucket, np.searchsorted(languages, rows.language)), rows.n)
    seen[:, -1] = 1.0
    return [*languages, UNKNOWN], np.log(seen / seen.sum(axis=0)).astype(np.float32)


def text_evidence(df: DataFrame, table: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text by ``likelihood``: its tempered log-likelihood under each language."""
    shared = df.sparkSession.sparkContext.broadcast(table)
    others = [c for c in df.columns if c != text]

    def start():
        table = shared.value

        def each(text, *row):
            grams, total = trigrams(text), np.zeros(table.shape[1])
            for at in range(0, len(grams), 1 << 18):
                total += table[grams[at : at + (1 << 18)]].sum(axis=0, dtype=np.float64)
            return [(*row, (TEMPER * total).tolist())]

        return each

    fields = T.StructType([*df.select(*others).schema, T.StructField("likelihood", T.ArrayType(T.DoubleType()))])
    return map_rows(df.select(text, *others), fields, start)


def _posterior(likelihood: Column) -> Column:
    """Softmax of an array of log-likelihoods."""
    shifted = F.transform(likelihood, lambda x: F.exp(F.greatest(x - F.array_max(likelihood), F.lit(-700.0))))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def _sums(df: DataFrame, keys: list[str], size: int, source: str) -> DataFrame:
    total = F.array(*[F.sum(F.get(source, F.lit(i))) for i in range(size)])
    return df.groupBy(*keys).agg(total.alias(source))


def _shares(counts: Column, wider: Column) -> Column:
    """Language shares of a place, smoothed with SMOOTHING texts shared as the wider level is."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, w: (n + SMOOTHING * w) / total)


def identify(scored: DataFrame, languages: list[str], places: list[str], declared: str | None = None) -> DataFrame:
    """Fuse text likelihoods with the evidence of place and declaration.

    ``scored`` has a ``likelihood`` array from ``text_evidence``.  ``places``
    names columns from widest to narrowest, such as suffix, domain and host; a
    null place is a place of its own.  ``declared`` names the declared language.
    Adds ``language``, ``confidence`` (its posterior probability) and
    ``text_language`` (by the text alone).  A text without letters is UNKNOWN,
    whatever its place says.
    """
    size = len(languages)
    scored = materialize(scored)  # read for the grouped sums and again for the answer
    has_text = F.exists("likelihood", lambda x: x != 0)
    votes = scored.where(has_text).withColumn("votes", _posterior(F.col("likelihood")))
    overall = _sums(votes, [], size, "votes").first()[0]
    counted = [(n or 0.0) + 1.0 for n in overall]
    prior = F.array(*[F.lit(n / sum(counted)) for n in counted])

    out = scored.withColumn("place", prior).withColumn("stated", prior)
    by_place = None
    for depth in range(1, len(places) + 1):
        keys = places[:depth]
        level = _sums(votes, keys, size, "votes")
        if by_place is None:
            level = level.withColumn("place", _shares(F.col("votes"), prior))
        else:
            level = _join_nulls(level, by_place, keys[:-1]).withColumn("place", _shares(F.col("votes"), F.col("place")))
        by_place = level.select(*keys, "place")
    if by_place is not None:
        out = _join_nulls(out.drop("place"), by_place, places)
    if declared:
        stated = _sums(votes, [declared], size, "votes")
        stated = stated.select(declared, _shares(F.col("votes"), prior).alias("stated"))
        out = _join_nulls(out.drop("stated"), stated, [declared])

    place, stated = (F.coalesce(F.col(c), prior) for c in ("place", "stated"))
    evidence = [
        F.get("likelihood", F.lit(i)) + F.log(F.get(place, F.lit(i))) + F.log(F.get(stated, F.lit(i)) / F.get(prior, F.lit(i)))
        for i in range(size)
    ]
    names = F.array(*map(F.lit, languages))
    best = lambda scores: F.get(names, (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))
    return (
        out.withColumn("posterior", _posterior(F.array(*evidence)))
        .withColumn("language", F.when(has_text, best(F.col("posterior"))).otherwise(UNKNOWN))
        .withColumn("confidence", F.when(has_text, F.array_max("posterior")).otherwise(1.0))
        .withColumn("text_language", F.when(has_text, best(F.col("likelihood"))).otherwise(UNKNOWN))
        .drop("posterior", "place", "stated", "likelihood")
    )


def _join_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys match each other."""
    right = right.select(*[F.col(k).alias(f"__{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[f"__{k}"]) for k in keys))
    return left.join(right, same, "left").drop(*[f"__{k}" for k in keys])


def identify_documents(df: DataFrame, *others: str) -> DataFrame:
    """Language of each document from its text and its source; ``others`` are columns to keep.

    The trigram model learns from the ``lang`` marks.  ``accepted`` is false for texts in
    no known language.  Without any marks no language is known, and all are accepted.
    """
    languages, table = fit_trigrams(df, "lang")
    scored = text_evidence(df.select("text", "source", "lang", *others), table)
    accepted = F.lit(languages == [UNKNOWN]) | (F.col("language") != UNKNOWN)
    return identify(scored, languages, ["source"], "lang").withColumn("accepted", accepted)


def keep_known_languages(df: DataFrame) -> DataFrame:
    """The documents whose text is in a known language, columns unchanged.

    What goes are texts without letters and texts unlike every language of the corpus.
    Each row is judged by itself, whether or not its id is null or repeated.
    """
    # Text, source and mark decide the language, so they name the rows to drop.
    deciding = {"__text": F.sha2("text", 256), "__source": F.col("source"), "__lang": F.col("lang")}
    found = identify_documents(df.withColumn("__text", deciding["__text"]), "__text").where(~F.col("accepted"))
    path = scratch_path(df.sparkSession, "unknown-language")
    # Once written, its size is known, so a short list is broadcast.
    found.select("__text", F.col("source").alias("__source"), F.col("lang").alias("__lang")).distinct().write.parquet(path)
    unknown = df.sparkSession.read.parquet(path)
    same = reduce(lambda a, b: a & b, (value.eqNullSafe(unknown[name]) for name, value in deciding.items()))
    return df.join(unknown, same, "left_anti")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language, confidence and acceptance of every document."""
    found = identify_documents(documents(spark, data_dir), "doc_id")
    return found.select("doc_id", "language", "confidence", "text_language", "accepted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, declared language, host, domain and suffix.

    The trigram model learns from the ``lang`` marks of the documents table.
    """
    languages, table = fit_trigrams(documents(spark, data_dir), "lang")
    html = F.coalesce(F.col("html"), F.lit(""))
    host = F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = read_table(spark, data_dir, "pages").select(
        F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*+>|&#?\w+;", " ").alias("text"),
        "page_id",
        "url",
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1)).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    found = identify(text_evidence(pages, table), languages, ["suffix", "domain", "host"], "declared")
    return found.select("page_id", "url", "declared", "language", "confidence", "text_language")
