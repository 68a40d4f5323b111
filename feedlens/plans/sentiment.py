"""Sentiment jobs: train and evaluate on the corpus, then score corpus rows,
topic posts and archived posts with the saved model.

The model is trained once per corpus version and saved below the shared
folder; every scoring job loads it (see :func:`trained_model`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import path_exists, saved, table_path
from feedlens.functions.text import normalised_tags, scored_text
from feedlens.functions.time import hour_start
from feedlens.operators import posts as ops
from feedlens.operators import sentiment as model_ops
from feedlens.operators.topk import top_k
from feedlens.plans.archive import latest_stored
from feedlens.plans.corpus import train_test_split_of
from feedlens.sources.tables import CORPUS, archived_posts, corpus, corpus_with_row_id, feed_records

# Loaded models by application and path: a model belongs to its Spark session.
_MODELS: dict[tuple[str, str], PipelineModel] = {}


def labelled_split(spark: SparkSession, base: str) -> DataFrame:
    """The seeded 80/20 split of labelled rows; the model's label is 1 for a
    positive target (4) and 0 for any other."""
    return (train_test_split_of(corpus_with_row_id(spark, base))
            .withColumn("label", (F.col("target") == 4).cast("int")))


def trained_model(spark: SparkSession, base: str,
                  model_path: str | None = None) -> PipelineModel:
    """The model trained on the 80% training split of the corpus at ``base``.

    Loaded from ``model_path`` (default: a location below the shared folder
    derived from the corpus file) when it exists there; otherwise trained and
    saved there first.
    """
    path = model_path or model_ops.model_location(spark, table_path(base, CORPUS))
    key = (spark.sparkContext.applicationId, path)
    if key in _MODELS:
        return _MODELS[key]
    if path_exists(spark, path):
        model = model_ops.load_model(path)
    else:
        train = labelled_split(spark, base).where(F.col("split") == "train")
        model = model_ops.fit_sentiment_model(train)
        try:
            model_ops.save_model(model, path)
        except Exception:
            # another job saved the same model first: use the stored one
            if not path_exists(spark, path):
                raise
            model = model_ops.load_model(path)
    _MODELS[key] = model
    return model


def sentiment_train_evaluate(spark: SparkSession, base: str) -> DataFrame:
    """Train on the training split (or load the saved model) and report the
    row counts and the accuracy on the held-out 20%, in one aggregation over
    the scored split."""
    model = trained_model(spark, base)
    scored = model_ops.predict(model, labelled_split(spark, base))
    is_test = F.col("split") == "test"
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return scored.agg(F.count(F.when(~is_test, 1)).alias("n_train"),
                      F.count(F.when(is_test, 1)).alias("n_test"),
                      F.avg(F.when(is_test, hit)).alias("accuracy"))


def sentiment_tune_model(spark: SparkSession, base: str,
                         reg_params: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1),
                         folds: int = 3, seed: int = 42,
                         model_path: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the model at each L2 regularisation strength.

    Folds are drawn by text, so copies of a text never train the model that predicts
    them; vocabulary and weights come from the other folds alone. The best strength (the
    larger one of equals) is refitted on all labelled rows and saved at ``model_path``
    (default: beside the untuned model).
    """
    rows = (corpus(spark, base).where(F.col("target").isNotNull() & F.col("text").isNotNull())
            .select("text", (F.col("target") == 4).cast("int").alias("label"),
                    F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(folds)).alias("fold")))
    rows = saved(rows)

    @inheritable_thread_target(spark)
    def counted(fold: int) -> list[tuple[int, int]]:
        inside = F.col("fold") == fold
        return [model_ops.predict(model, rows.where(inside)).agg(
                    F.count(F.lit(1)), F.count(F.when(F.col("prediction") == F.col("label"), 1))).first()
                for model in model_ops.fit_sentiment_models(rows.where(~inside), reg_params)]

    with ThreadPoolExecutor(folds) as threads:  # many short jobs, so the folds run side by side
        results = list(threads.map(counted, range(folds)))
    total = sum(counts[0][0] for counts in results)
    hits = [sum(counts[i][1] for counts in results) for i in range(len(reg_params))]
    best = max(range(len(reg_params)), key=lambda i: (hits[i], reg_params[i]))
    path = model_path or f"{model_ops.model_location(spark, table_path(base, CORPUS))}-tuned"
    if total and not path_exists(spark, path):
        model_ops.save_model(model_ops.fit_sentiment_models(rows, [reg_params[best]])[0], path)
    return spark.createDataFrame(
        [(float(r), total, hits[i] / total if total else None, i == best)
         for i, r in enumerate(reg_params)],
        "reg_param double, n_rows bigint, accuracy double, best boolean")


def sentiment_score_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Every corpus row with a text, scored (training rows included)."""
    rows = corpus(spark, base).where(F.col("text").isNotNull()).select("ids", "text")
    return model_ops.predict(trained_model(spark, base), rows).select(
        "ids", "text", "prediction")


def append_scores(scored: DataFrame, table: str, batch_id: str) -> None:
    """Store ``text, prediction`` in the scores table with a generated id:
    ``batch_id`` names the append, ``score_id`` is unique within it. Repeating a
    batch replaces its own rows."""
    (scored.select(F.lit(batch_id).alias("batch_id"),
                   F.monotonically_increasing_id().alias("score_id"),
                   "text", F.col("prediction").cast("int"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))


def append_scores_jdbc(scored: DataFrame, url: str, table: str,
                       properties: dict[str, str]) -> None:
    """Append ``text, prediction`` to a database scores table whose id column
    is generated by the database; the prediction is cast to an integer."""
    (scored.select("text", F.col("prediction").cast("int").alias("prediction"))
     .write.mode("append").jdbc(url, table, properties=properties))


def scored_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Posts plus ``prediction`` of their plain text (markup removed)."""
    return model_ops.predict(model, posts.withColumn("text", scored_text(F.col("content"))))


def hourly_sentiment_share(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour: keyword records and the share predicted positive."""
    posts = (ops.keyword_posts(ops.parse_records(feed_records(spark, base)))
             .where(F.col("event_ts").isNotNull()))
    scored = scored_posts(trained_model(spark, base), posts)
    return (scored.groupBy(hour_start(F.col("event_ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("prediction") == 1, 1)).alias("positive"))
            .withColumn("positive_share", F.col("positive") / F.col("posts")))


def sentiment_by_feed_hashtag(spark: SparkSession, base: str) -> DataFrame:
    """Per topic hashtag: records carrying it and the share predicted positive."""
    posts = ops.parse_records(feed_records(spark, base)).where(
        F.col("content").isNotNull())
    scored = scored_posts(trained_model(spark, base), posts)
    tags = scored.select("prediction",
                         F.explode(normalised_tags(F.col("hashtags"))).alias("tag"))
    return (tags.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("prediction") == 1, 1)).alias("positive"))
            .withColumn("positive_share", F.col("positive") / F.col("posts")))


def score_archived_posts(spark: SparkSession, base: str) -> DataFrame:
    """A prediction for every archived record (its latest stored version)."""
    archive = latest_stored(archived_posts(spark, base))
    scored = scored_posts(trained_model(spark, base), archive)
    return scored.select("src_partition", "src_offset", "user_id", "posted_at",
                         "prediction")


def sentiment_model_top_terms(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` terms with the largest positive and the largest negative
    weights: ``direction, rank, term, weight``."""
    terms = model_ops.model_terms(spark, trained_model(spark, base))
    positive = top_k(terms.where(F.col("weight") > 0), k,
                     [F.col("weight").desc(), F.col("term")])
    negative = top_k(terms.where(F.col("weight") < 0), k,
                     [F.col("weight").asc(), F.col("term")])
    return (positive.select(F.lit("positive").alias("direction"), "rank", "term", "weight")
            .unionByName(negative.select(F.lit("negative").alias("direction"), "rank",
                                         "term", "weight"))
            .withColumn("rank", F.col("rank").cast("int")))


# The reports of this module, by name.
REPORTS = (
    "sentiment_train_evaluate",
    "sentiment_tune_model",
    "sentiment_score_corpus",
    "hourly_sentiment_share",
    "sentiment_by_feed_hashtag",
    "score_archived_posts",
    "sentiment_model_top_terms",
)
