"""Exact stratified samples and the seeded train/test split."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from feedlens.operators.sampling import exact_stratified_sample, hash_split
from feedlens.plans import corpus
from feedlens.sources.tables import corpus as corpus_table

COLS = ["target", "ids", "date", "flag", "user", "text"]


def _half_even(x: float) -> int:
    return int(Decimal(str(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_membership(spark, sf001, folder):
    base = sf001.rsplit("/", 1)[0] + "/" + folder
    rows = corpus_table(spark, base)
    n = {r["target"]: r["count"] for r in rows.groupBy("target").count().collect()}
    sample = corpus.stratified_sample(spark, base)
    got = {r["target"]: r["count"] for r in sample.groupBy("target").count().collect()}
    assert got.get(0, 0) == _half_even(0.5 * n.get(0, 0))
    assert got.get(4, 0) == _half_even(0.2 * n.get(4, 0))
    assert set(got) <= {0, 4}
    population = Counter(tuple(r) for r in rows.select(COLS).collect())
    drawn = Counter(tuple(r) for r in sample.select(COLS).collect())
    assert not drawn - population  # every row drawn is an input row, never more often
    again = Counter(tuple(r) for r in corpus.stratified_sample(spark, base).select(COLS).collect())
    assert again == drawn


@pytest.mark.parametrize("n,fraction,expected", [(5, 0.5, 2), (7, 0.5, 4), (3, 0.2, 1),
                                                  (0, 0.5, 0), (1, 0.5, 0)])
def test_half_even_sizes_on_small_strata(spark, n, fraction, expected):
    # Made-up rows for the test: n identical copies of one row.
    rows = spark.createDataFrame([(1, "same", i) for i in range(n)],
                                 "stratum int, text string, pos long")
    sample = exact_stratified_sample(rows, "stratum", {1: fraction}, 42, ["pos"], bucket_bits=4)
    assert sample.count() == expected


def test_sample_spread_over_many_buckets(spark):
    rows = spark.range(10_000).select(F.col("id"), (F.col("id") % 3).alias("s"))
    sample = exact_stratified_sample(rows, "s", {0: 0.5, 1: 0.25, 2: 0.0}, 7, ["id"])
    got = {r["s"]: r["count"] for r in sample.groupBy("s").count().collect()}
    assert got == {0: 1667, 1: 833}
    assert sample.select("id").distinct().count() == 2500


def test_split_rate_and_reproducibility(spark, sf001):
    split = corpus.train_test_split(spark, sf001)
    labelled = corpus_table(spark, sf001).where(
        F.col("target").isNotNull() & F.col("text").isNotNull()).count()
    assert split.count() == labelled
    n_test = split.where(F.col("split") == "test").count()
    assert abs(n_test - 0.2 * labelled) <= 4 * (0.16 * labelled) ** 0.5
    assert {r[0] for r in split.select("label").distinct().collect()} <= {0, 1}
    again = corpus.train_test_split(spark, sf001)
    assert split.exceptAll(again).count() == 0


def test_split_labels(spark):
    rows = spark.createDataFrame([(t, i) for i, t in enumerate([0, 2, 4])], "target int, i long")
    labelled = hash_split(rows.withColumn("label", (F.col("target") / 4).cast("int")),
                          0.2, 42, ["i"])
    assert {r["target"]: r["label"] for r in labelled.collect()} == {0: 0, 2: 0, 4: 1}


def test_top_terms_cut_with_ties(spark):
    from feedlens.operators.vocabulary import top_terms
    # Made-up term totals: a tie group straddles the cut-off.
    totals = spark.createDataFrame(
        [("a", 5), ("b", 3), ("c", 3), ("d", 3), ("e", 1), ("f", 1)], "term string, tf long")
    got = [(r["term_index"], r["term"], r["tf"]) for r in
           top_terms(totals, 3).orderBy("term_index").collect()]
    assert got == [(0, "a", 5), (1, "b", 3), (2, "c", 3)]
    everything = top_terms(totals, 10).orderBy("term_index").collect()
    assert [r["term"] for r in everything] == ["a", "b", "c", "d", "e", "f"]
