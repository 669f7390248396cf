"""Totals per real employer: spellings of one name brought together.

Publishers write one employer as "ACME, INC." in one release and "ACME INC"
in the next, or mistype a letter.  Names that differ only so form a group,
and figures are added up per group.

All jobs take ``(spark, data_dir)`` and return a DataFrame.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.operators.components import linked_groups
from crawlcat.plans import releases
from crawlcat.session import materialize, scratch_path
from crawlcat.sources import store

EMPLOYER_GROUPS = "employer_groups"

# Shorter names have too many real neighbours one letter away.
MIN_LETTERS = 8

# Stands for a replaced letter; names' cores hold letters and digits only.
_ANY_LETTER = "*"


def _core(name: str) -> str:
    return "".join(
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    )


def name_core(name: Column) -> Column:
    """A name's letters and digits, without accents, blanks and punctuation."""

    @F.pandas_udf("string")
    def core(names):
        return names.map(_core, na_action="ignore")

    return core(name)


def _without_letter(core: Column, mark: str) -> Column:
    """``core`` with each of its letters in turn replaced by ``mark``."""
    changed = F.transform(
        F.sequence(F.lit(1), F.length(core)),
        lambda i: F.when(
            F.substring(core, i, F.lit(1)).rlike(r"\p{L}"),
            F.concat(F.substring(core, F.lit(1), i - 1), F.lit(mark), F.substring(core, i + 1, F.length(core))),
        ),
    )
    return F.array_distinct(F.array_compact(changed))


def near_cores(cores: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``cores`` (core) one changed, added or missing letter apart.

    Cores that become equal when one letter is masked differ in that letter
    only, so each is linked with the smallest of them instead of with all.  A
    core that becomes another by leaving out a letter is linked with that one.
    """
    long = cores.where(F.length("core") >= MIN_LETTERS)
    masked = long.select("core", F.explode(_without_letter(F.col("core"), _ANY_LETTER)).alias("mask"))
    least = masked.groupBy("mask").agg(F.min("core").alias("b"))
    replaced = masked.join(least, "mask").where(F.col("core") != F.col("b")).select(F.col("core").alias("a"), "b")
    shorter = long.select("core", F.explode(_without_letter(F.col("core"), "")).alias("b"))
    missing = shorter.join(long.select(F.col("core").alias("b")), "b").select(F.col("core").alias("a"), "b")
    return replaced.union(missing).distinct()


def group_names(totals: DataFrame) -> DataFrame:
    """(name, employer): each name in ``totals`` with its group's name, the one with most approvals."""
    names = materialize(
        totals.groupBy(F.col("employer").alias("name"))
        .agg(F.sum("approvals").alias("approvals"))
        .withColumn("core", name_core(F.col("name")))
    )
    cores = names.select("core").where(F.col("core") != "").distinct()
    heads = linked_groups(near_cores(cores)).withColumnRenamed("member", "core")
    # Names without letters and digits stay alone: their own text, marked, is their group.
    own = F.when(F.col("core") == "", F.concat(F.lit(_ANY_LETTER), "name")).otherwise(F.col("core"))
    grouped = names.join(heads, "core", "left").select("name", "approvals", F.coalesce("head", own).alias("head"))
    chosen = grouped.groupBy("head").agg(F.min(F.struct(-F.col("approvals"), "name")).alias("best"))
    return grouped.join(chosen, "head").select("name", F.col("best.name").alias("employer"))


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which employer each name in the data files is counted under."""
    return group_names(releases.employer_year_totals(spark, data_dir))


def merged_employer_totals(spark: SparkSession, data_dir: str, *, store_root: str | None = None) -> DataFrame:
    """Totals per fiscal year and real employer.

    The names of each group are published under ``store_root`` for review, by
    default in a new store in the shared work folder.
    """
    totals = materialize(releases.employer_year_totals(spark, data_dir))
    groups = materialize(group_names(totals))
    store.publish(groups, store_root or scratch_path(spark, "store"), EMPLOYER_GROUPS)
    merged = (
        totals.withColumnRenamed("employer", "name")
        .join(groups, "name")
        .groupBy("fiscal_year", "employer")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("approvals").alias("approvals"), F.sum("denials").alias("denials"))
    )
    return merged.withColumn("approval_rate", releases.approval_rate())
