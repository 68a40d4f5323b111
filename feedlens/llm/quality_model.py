"""Quality classifier made of a sparse set of rules.

A small random forest is grown over statistics of labelled texts. Every path in
its trees is a rule, a conjunction of comparisons such as "few symbols and few
repeated words". A logistic regression with an L1 penalty gives most rules the
weight 0; the rest become one Spark column expression, so scoring runs inside
the scan that computes the statistics.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import shared_root
from feedlens.llm.tables import SPACES, documents, held_out, labels

#: Labelled texts used for the fit at most.
TRAIN_ROWS = 20_000
TREES = 8
DEPTH = 3
L1_PENALTY = 0.002
THRESHOLD = 0.3


class RuleModel(NamedTuple):
    """Rules as SQL conditions over the statistics, their weights, and the bias."""

    rules: dict[str, float]
    bias: float

    def score(self) -> Column:
        """Probability of good quality, from the columns of :func:`statistics`."""
        total = F.lit(self.bias)
        for rule, weight in self.rules.items():
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _left(text: Column, unwanted: str) -> Column:
    """Number of characters of ``text`` after removing what a pattern matches."""
    return F.length(F.regexp_replace(text, unwanted, "")).cast("double")


def statistics() -> dict[str, Column]:
    """Statistics of the columns ``text``, ``words`` and ``lines``."""
    text = F.col("text")
    characters = F.greatest(F.length(text), F.lit(1))
    words = F.greatest(F.size("words"), F.lit(1))
    return {
        "n_words": F.size("words").cast("double"),
        "word_length": F.length(text) / words,
        "distinct_words": F.size(F.array_distinct("words")) / words,
        "distinct_lines": F.size(F.array_distinct("lines")) / F.size("lines"),
        "symbols": _left(text, r"[^#*$%&|<>{}=_~^]+") / characters,
        "exclamations": _left(text, r"[^!?]+") / characters,
        "capitals": _left(text, r"[^\p{Lu}]+") / characters,
        "digits": _left(text, r"[^0-9]+") / characters,
        "stops": _left(text, r"[^.,;:]+") / characters,
    }


def text_statistics(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of every row; a null text is empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
            .withColumn("words", F.split("text", f"[{SPACES}]+"))
            .withColumn("lines", F.split("text", "\n"))
            .select("doc_id", *[c.alias(name) for name, c in statistics().items()]))


def _paths(node, names: list[str], so_far: tuple[str, ...] = ()) -> list[str]:
    """The condition of every node below a tree's root."""
    rules = [" and ".join(so_far)] if so_far else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, at = names[split.featureIndex()], repr(float(split.threshold()))
        rules += _paths(node.leftChild(), names, (*so_far, f"{name} <= {at}D"))
        rules += _paths(node.rightChild(), names, (*so_far, f"{name} > {at}D"))
    return rules


def fit(rows: DataFrame) -> RuleModel:
    """Fit on ``rows`` of statistics with a ``label`` of 0 or 1.

    With labels of one kind only there are no rules and every score is their share.
    """
    rows = rows.withColumn("label", F.col("label").cast("double"))
    good, count = rows.agg(F.sum("label"), F.count("*")).first()
    good = good or 0
    if good in (0, count):
        return RuleModel({}, math.log((good + 0.5) / (count - good + 0.5)))
    names = list(statistics())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5,
                                    featureSubsetStrategy="onethird")
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = sorted({r for t in grown.trees for r in _paths(t._call_java("rootNode"), names)})
    held = rows.select("label", *[F.expr(r).cast("double").alias(f"rule{i}")
                                  for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=L1_PENALTY, maxIter=50).fit(held)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-9}
    return RuleModel(weights, float(lasso.intercept))


def rate_quality(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    Fits on the labelled rows outside the held-out fifth of ids, at most
    ``TRAIN_ROWS``; ``marks`` has ``doc_id`` and ``quality`` (null: not used).
    Null and empty texts are scored as texts without words.
    """
    shared_root(docs.sparkSession)
    rows = text_statistics(docs, id_col, text_col).checkpoint()
    chosen = (marks.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    model = fit(rows.join(F.broadcast(chosen), "doc_id").coalesce(8).cache())
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by rules fitted on the labelled ones."""
    return rate_quality(documents(spark, base), labels(spark, base))
