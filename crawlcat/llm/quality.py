"""Text quality scores from a sparse ensemble of rules.

Statistics of each text (shares of symbols, capitals, repeated words and the
like) are plain Spark columns.  A small forest is fitted on labelled rows, every
path in its trees becomes a rule (a conjunction of thresholds), and a lasso
logistic regression keeps the few rules that matter.  The kept rules are
compiled into one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.llm.rows import documents
from crawlcat.session import materialize
from crawlcat.sources.tables import read_table

#: Labelled rows that rules and weights are fitted on, about.
SAMPLE_ROWS = 20_000
#: A score from here on counts as good.
THRESHOLD = 0.7

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"
_DIGITS = "0123456789"
_SYMBOLS = "#$%&*+/<=>@\\^_`{|}~"
_STOPS = ".,;:?!"


def statistics(df: DataFrame, key: str) -> DataFrame:
    """``key`` and the statistics of each row's ``text``; all are 0 for a null or empty text.

    Each text is cut into words and lines once.  Capitals, digits and signs are counted
    in what is left without all other characters, which is a small part of most texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    unspaced = reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), " \n\t", text)
    others = f"[^{re.escape(_CAPITALS + _DIGITS + _SYMBOLS + _STOPS)}]+"
    parts = df.select(
        F.col(key),
        F.length(text).alias("length"),
        (F.length(text) - F.length(unspaced)).alias("spaces"),
        F.regexp_replace(text, others, "").alias("marks"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    length, marks, words, lines = (F.col(name) for name in ("length", "marks", "words", "lines"))
    per = lambda n, total: F.when(total > 0, n / total).otherwise(0.0)
    share = lambda chars: per(F.length(marks) - F.length(F.translate(marks, chars, "")), length)
    stats = {
        "log_length": F.log1p(length.cast("double")),
        "capitals": share(_CAPITALS),
        "digits": share(_DIGITS),
        "symbols": share(_SYMBOLS),
        "stops": share(_STOPS),
        "exclamations": share("!"),
        "spaces": per(F.col("spaces"), length),
        "distinct_words": per(F.size(F.array_distinct(words)), F.size(words)),
        "word_length": per(length, F.size(words)),
        "distinct_lines": per(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_words": per(F.size(words), F.size(lines)),
    }
    return parts.select(F.col(key), *[column.cast("double").alias(name) for name, column in stats.items()])


#: (statistic, whether it must lie above, threshold)
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score as a Spark expression over the statistics' columns."""
        parts = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, parts, F.lit(self.intercept))))


def holds(rule: tuple[Condition, ...]) -> Column:
    tests = (F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in rule)
    return reduce(lambda a, b: a & b, tests)


_BRANCH = re.compile(r"^(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)")


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path from the root to a node of a printed decision tree, as a rule."""
    rules, path = [], []
    for line in description.splitlines():
        if m := _BRANCH.match(line):
            while path and path[-1][0] >= len(m[1]):
                path.pop()
            path.append((len(m[1]), (names[int(m[2])], m[3] == ">", float(m[4]))))
            rules.append(tuple(condition for _, condition in path))
    return rules


def fit_rules(
    labelled: DataFrame, label: str, names: list[str], trees: int = 20, depth: int = 3, lasso: float = 0.002
) -> RuleEnsemble:
    """Fit a rule ensemble on rows with statistics and a 0/1 label.

    With no rows, or rows of one class only, there is nothing to tell apart:
    every text then scores that class's smoothed share.
    """
    rows = labelled.select(F.col(label).cast("double").alias("label"), *names)
    good, total = rows.agg(F.sum("label"), F.count("label")).first()
    good = good or 0.0
    if good in (0.0, total):
        share = (good + 1) / (total + 2)
        return RuleEnsemble(math.log(share / (1 - share)), ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7)
    printed = [tree.toDebugString for tree in forest.fit(vectors).trees]
    rules = list(dict.fromkeys(rule for text in printed for rule in tree_rules(text, names)))
    if not rules:
        return RuleEnsemble(math.log(good / (total - good)), ())
    flags = rows.select("label", F.array(*[holds(r).cast("double") for r in rules]).alias("flags"))
    vectors = flags.select("label", array_to_vector("flags").alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60).fit(vectors)
    weighted = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(model.intercept, tuple((rule, w) for rule, w in weighted if w != 0.0))


def score_quality(
    df: DataFrame, labels: DataFrame, label: str, usable: Column, key: str = "doc_id", sample: int = SAMPLE_ROWS
) -> DataFrame:
    """Score every text; returns key, score and the statistics.

    The ensemble is fitted on about ``sample`` rows of ``labels`` where ``usable``
    holds, picked by a hash of the key.  Only statistics of the text enter a score.
    """
    rows = materialize(statistics(df, key))
    stats = rows.columns[1:]
    known = labels.where(usable & F.col(label).isNotNull()).select(key, label)
    total = max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(total)) < sample)
    training = materialize(rows.join(picked, key).repartition(4, key))
    ensemble = fit_rules(training, label, stats)
    return rows.select(key, ensemble.score().alias("score"), *stats)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out.

    A quarter of the documents, by a checksum of the id, is held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels")
    scored = score_quality(documents(spark, data_dir), labels, "quality", ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
