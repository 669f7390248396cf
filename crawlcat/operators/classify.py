"""Keyword classification of links against the taxonomy table.

The taxonomy is a configuration table of a few dozen keywords.  When its
row count is at most ``MAX_LITERAL_KEYWORDS`` (checked by counting it), the
ordered category list is one native expression per link row: one
``contains`` test per keyword, no join and no shuffle.  A larger taxonomy is
joined by shared character n-grams, and the (link, category) pairs are folded
back into an ordered list with one shuffle keyed by the link.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters by which texts and words meet, and the largest vocabulary that is broadcast.
GRAM = 3
BROADCAST_WORDS = 100_000

# Largest taxonomy (in keyword rows) compiled into a literal expression.
MAX_LITERAL_KEYWORDS = 2_000


def keyword_table(rules: DataFrame) -> DataFrame:
    """(category, category_rank, keyword_lc) with keywords lower-cased, blanks kept."""
    return rules.select(
        "category", "category_rank", F.lower(F.col("keyword")).alias("keyword_lc")
    ).dropDuplicates(["category", "keyword_lc"])


def _grams(text: F.Column, size: int) -> F.Column:
    """Distinct substrings of ``size`` characters."""
    if size == 0:
        return F.when(text.isNotNull(), F.array(F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def words_by_gram(words: DataFrame, word: str) -> DataFrame:
    """``words`` with ``_gram``: of each word's n-grams the one that fewest words have.

    Words shorter than ``GRAM`` characters are their own n-gram.
    """
    text = F.col(word)
    own = F.when(F.length(text) >= GRAM, _grams(text, GRAM)).otherwise(F.array(text))
    grams = words.where(text.isNotNull()).select(word).distinct().select(word, F.explode(own).alias("_gram"))
    shared = grams.groupBy("_gram").agg(F.count("*").alias("_words"))
    rarest = grams.join(shared, "_gram").groupBy(word).agg(F.min(F.struct("_words", "_gram")).alias("_rarest"))
    return words.join(rarest, word).select(*words.columns, "_rarest._gram")


def contains_join(texts: DataFrame, text: str, words: DataFrame, word: str) -> DataFrame:
    """Rows of ``texts`` with each row of ``words`` whose ``word`` occurs in ``text``.

    An equi-join: a text meets only the words whose rarest n-gram it contains, and those
    are looked up in full.  So the cost follows the texts' length and the matches, not
    texts times words.  A vocabulary of up to ``BROADCAST_WORDS`` rows is broadcast.
    """
    size = F.least(F.length(word), F.lit(GRAM)).alias("size")
    counted = words.where(F.col(word).isNotNull()).groupBy(size).count().collect()
    keyed = words_by_gram(words, word)
    if sum(row["count"] for row in counted) <= BROADCAST_WORDS:
        keyed = F.broadcast(keyed)
    grams = [_grams(F.col(text), row["size"]) for row in counted] or [F.array().cast("array<string>")]
    met = texts.withColumn("_gram", F.explode(F.flatten(F.array(*grams)))).join(keyed, "_gram")
    return met.where(F.contains(F.col(text), F.col(word))).drop("_gram")


def probe(links: DataFrame) -> F.Column:
    """The lower-cased text in which keywords are looked up."""
    return F.lower(F.concat_ws(" ", F.col("text"), F.col("href")))


def match_pairs(links: DataFrame, rules: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per (link key, category) where a keyword is a substring of text+' '+href.

    ``links`` must have the ``key`` columns plus ``text`` and ``href``.
    """
    texts = links.select(*key, probe(links).alias("_s"))
    pairs = contains_join(texts, "_s", keyword_table(rules), "keyword_lc")
    return pairs.groupBy(*key, "category").agg(F.min("category_rank").alias("category_rank"))


def ordered_taxonomy(rules: DataFrame) -> list[tuple[str, list[str]]] | None:
    """[(category, lower-cased keywords)] in rank order, or None when too large to inline."""
    kw = keyword_table(rules)
    if kw.count() > MAX_LITERAL_KEYWORDS:
        return None
    cats: dict[str, tuple[int, list[str]]] = {}
    for r in kw.collect():
        rank, words = cats.setdefault(r.category, (r.category_rank, []))
        cats[r.category] = (min(rank, r.category_rank), words)
        words.append(r.keyword_lc)
    ordered = sorted(cats.items(), key=lambda kv: (kv[1][0], kv[0]))
    return [(cat, sorted(words)) for cat, (_, words) in ordered]


def categories_expr(text: F.Column, taxonomy: list[tuple[str, list[str]]]) -> F.Column:
    """Ordered array of the categories with a keyword contained in ``text``."""
    if not taxonomy:
        return F.array().cast("array<string>")
    hits = []
    for cat, words in taxonomy:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(text, F.lit(w))
        hits.append(F.when(cond, F.lit(cat)))
    return F.array_compact(F.array(*hits))


def any_category(text: F.Column, taxonomy: list[tuple[str, list[str]]]) -> F.Column:
    """True when ``text`` contains a keyword of any category.

    Spark moves a filter below the columns it reads and works them out again for each
    mention.  One pattern mentions ``text`` once, where a test per keyword would parse
    a link's markup once per keyword.
    """
    words = [word for cat, words in taxonomy if cat is not None for word in words if word is not None]
    return text.rlike("|".join(map(re.escape, words))) if words else F.lit(False)


def with_categories(
    links: DataFrame, rules: DataFrame, key: tuple[str, ...], matched_only: bool = False
) -> DataFrame:
    """``links`` plus ``categories`` (ordered by rank; empty when none) and ``primary``.

    ``key`` must identify a link row.  A small taxonomy is applied as a
    literal expression (narrow, no shuffle); a large one by the join form.
    With ``matched_only`` links without a category are left out.
    """
    taxonomy = ordered_taxonomy(rules)
    if taxonomy is not None:
        if matched_only:
            links = links.where(any_category(probe(links), taxonomy))
        cats = categories_expr(probe(links), taxonomy)
        return links.withColumn("categories", cats).withColumn(
            "primary", F.get(F.col("categories"), 0)
        )
    ranked = match_pairs(links, rules, key).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("category_rank", "category"))).alias("_ranked")
    )
    cats = F.coalesce(F.col("_ranked.category"), F.array().cast("array<string>"))
    return (
        links.join(ranked, list(key), "inner" if matched_only else "left")
        .withColumn("categories", cats)
        .withColumn("primary", F.get(F.col("categories"), 0))
        .select(*links.columns, "categories", "primary")
    )
