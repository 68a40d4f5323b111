"""The sentiment model: training, evaluation, saving and the scoring reports."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from feedlens.operators import logistic
from feedlens.operators import sentiment as model_ops
from feedlens.plans import sentiment
from feedlens.sources.tables import corpus


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.rsplit("/", 1)[0] + "/sf0.1"


def test_train_evaluate_counts_and_accuracy(spark, sf01):
    row = sentiment.sentiment_train_evaluate(spark, sf01).first()
    labelled = corpus(spark, sf01).where(
        F.col("target").isNotNull() & F.col("text").isNotNull())
    assert row["n_train"] + row["n_test"] == labelled.count()
    split = sentiment.labelled_split(spark, sf01).where(F.col("split") == "test")
    majority = split.groupBy("label").count().agg(F.max("count")).first()[0] / row["n_test"]
    assert row["n_test"] >= 1 and row["accuracy"] > majority


def test_model_is_saved_and_reloaded(spark, sf001):
    model = sentiment.trained_model(spark, sf001)
    path = model_ops.model_location(spark, f"{sf001}/sentiment_corpus.parquet")
    reloaded = model_ops.load_model(path)
    rows = corpus(spark, sf001).where(F.col("text").isNotNull()).select("ids", "text")
    a = model_ops.predict(model, rows).select("ids", "text", "prediction")
    b = model_ops.predict(reloaded, rows).select("ids", "text", "prediction")
    assert a.exceptAll(b).count() == 0


def test_scoring_reports(spark, sf001, scratch_dir):
    scores = sentiment.sentiment_score_corpus(spark, sf001)
    assert scores.count() == corpus(spark, sf001).where(F.col("text").isNotNull()).count()
    assert {r[0] for r in scores.select("prediction").distinct().collect()} <= {0, 1}
    sentiment.append_scores(scores, f"{scratch_dir}/scores", "batch-1")
    sentiment.append_scores(scores, f"{scratch_dir}/scores", "batch-2")
    stored = spark.read.parquet(f"{scratch_dir}/scores")
    assert stored.count() == 2 * scores.count()
    assert stored.select("batch_id", "score_id").distinct().count() == stored.count()
    hourly = sentiment.hourly_sentiment_share(spark, sf001)
    assert hourly.where((F.col("positive_share") < 0) | (F.col("positive_share") > 1)).count() == 0
    by_tag = sentiment.sentiment_by_feed_hashtag(spark, sf001)
    assert by_tag.where(F.col("positive") > F.col("posts")).count() == 0
    archived = sentiment.score_archived_posts(spark, sf001)
    assert archived.count() == archived.select("src_partition", "src_offset").distinct().count()
    terms = sentiment.sentiment_model_top_terms(spark, sf001).collect()
    assert all((r["weight"] > 0) == (r["direction"] == "positive") for r in terms)


def test_scored_text_removes_markup(spark):
    from feedlens.functions.text import scored_text
    # Made-up post markup for the test.
    df = spark.createDataFrame([('<p>I &lt;3 <a href="x">AI</a> &amp;amp; more</p>',)], "c string")
    assert df.select(scored_text(F.col("c"))).first()[0] == " I <3  AI  &amp; more "


def test_classifiers_equal_those_of_spark_ml(spark, monkeypatch):
    """Made-up texts of 200 words, whose blocks lie in several partitions."""
    monkeypatch.setattr(logistic, "BLOCK", 60)
    rows = spark.range(600, numPartitions=3).selectExpr(
        "transform(sequence(0, 11), i -> concat('w', cast(pow(pmod(xxhash64(id, i), 1000) / 1000, 2) * 200 as int)))"
        " as list").selectExpr("array_join(list, ' ') as text",
                               "int(size(filter(list, w -> w < 'w15')) > 5) as label")
    penalties = [0.001, 0.1]
    for found, penalty in zip(model_ops.fit_sentiment_models(rows, penalties), penalties):
        features = found.stages[1].transform(found.stages[0].transform(rows))
        expected = LogisticRegression(maxIter=100, tol=1e-6, regParam=penalty).fit(features)
        assert found.stages[2].coefficients.toArray() == pytest.approx(expected.coefficients.toArray(), abs=1e-5)
        assert found.stages[2].intercept == pytest.approx(expected.intercept, abs=1e-5)
    alike = model_ops.fit_sentiment_model(rows.withColumn("label", F.lit(1)))
    assert model_ops.predict(alike, rows).select("prediction").distinct().collect() == [(1,)]


# Fits a model to made-up texts with 20,000 different words.
FIT = """
import sys
from pyspark.sql import SparkSession
from feedlens.operators.sentiment import fit_sentiment_models
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1] + "/checkpoints")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.dir", sys.argv[1]).getOrCreate())
rows = spark.range(1000).selectExpr("int(id % 3 = 0) as label",
    "concat('w', id % 7, ' ', array_join(transform(sequence(1, 20), i -> concat(id, '-', i)), ' ')) as text")
fit_sentiment_models(rows, [0.0, 0.001, 0.01])
spark.stop()
"""


def test_fit_sends_no_gradients_to_the_driver(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", FIT, scratch_dir], cwd=root, check=True, capture_output=True,
                   env=os.environ | {"PYTHONPATH": root})
    log, = (f for f in os.scandir(scratch_dir) if f.is_file() and not f.name.startswith("."))
    with open(log) as lines:
        tasks = [json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line]
    # the vocabulary and three times the weights take about 1 MB
    assert sum(t["Task Metrics"]["Result Size"] for t in tasks) < 2_500_000
