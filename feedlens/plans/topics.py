"""What the archived posts are about, and whether the corpus model knows their words."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import new_work_dir, saved
from feedlens.functions.text import scored_text, tokens
from feedlens.functions.time import utc_day
from feedlens.operators import posts as ops
from feedlens.operators.vocabulary import term_stats, top_terms
from feedlens.plans.corpus import vocabulary_topk
from feedlens.plans.feed import parsed_posts
from feedlens.sources.tables import archived_posts

KEY = ("src_partition", "src_offset")

#: Terms of the topic model at most, and the least characters of one.
VOCABULARY = 20_000
LEAST_CHARACTERS = 3
TOPIC_TERMS = 10

#: Share of the records that each step of the topic model learns from.
STEP_SHARE = 0.2
#: The larger, the less the first steps count; the default suits thousands of steps.
FIRST_STEPS = 10.0


def plain_words(html: Column) -> Column:
    """Lower-case runs of letters, digits and ``_`` of a post, without markup."""
    return F.regexp_extract_all(F.lower(scored_text(html)), F.lit(r"[\p{L}\p{N}_]+"), 0)


def topic_vocabulary(records: DataFrame, size: int = VOCABULARY) -> list[str]:
    """The most frequent terms that several records share, but not most of them, without
    English function words.

    At most ``size`` terms are brought to the driver.
    """
    half = records.count() / 2
    function_words = StopWordsRemover.loadDefaultStopWords("english")
    shared = term_stats(records).where((F.col("df") >= 2) & (F.col("df") <= half)
                                       & (F.char_length("term") >= LEAST_CHARACTERS)
                                       & ~F.col("term").isin(function_words))
    return [r["term"] for r in top_terms(shared.drop("df"), size).orderBy("term_index").collect()]


def archive_topics(spark: SparkSession, base: str, topics: int = 10, seed: int = 42,
                   topics_table: str | None = None) -> DataFrame:
    """Topics of the archived records: their heaviest terms, and how many records each has.

    A topic model (latent Dirichlet allocation) is fitted on the terms that records share;
    each record belongs to the topic that weighs most in it. Records without such a term
    form topic -1. Each record's topic is written to ``topics_table`` (default: a new
    table below the shared folder).
    """
    records = saved(archived_posts(spark, base).groupBy(*KEY).agg(F.max("content").alias("content"))
                    .select(*KEY, plain_words(F.col("content")).alias("words")))
    vocabulary = topic_vocabulary(records)
    terms = [[] for _ in range(topics)]
    labelled = records.select(*KEY, F.lit(-1).alias("topic"))
    if vocabulary:
        vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words",
                                                          outputCol="features")
        features = saved(vectorizer.transform(records).drop("words").withColumn(
            "usable", F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, b: a + b) > 0))
        model = LDA(k=topics, seed=seed, maxIter=40, subsamplingRate=STEP_SHARE,
                    learningOffset=FIRST_STEPS).fit(features.where("usable"))
        for row in model.describeTopics(TOPIC_TERMS).collect():
            terms[row["topic"]] = [vocabulary[i] for i in row["termIndices"]]
        weights = vector_to_array("topicDistribution")
        heaviest = (F.array_position(weights, F.array_max(weights)) - 1).cast("int")
        labelled = model.transform(features).select(
            *KEY, F.when(F.col("usable"), heaviest).otherwise(-1).alias("topic"))
    table = topics_table or new_work_dir(spark, "archive_topics")
    labelled.write.parquet(table)
    counted = spark.read.parquet(table).groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    described = spark.createDataFrame([*enumerate(terms), (-1, [])], "topic int, terms array<string>")
    return (described.join(counted, "topic", "left").where("topic >= 0 or posts is not null")
            .select("topic", "terms", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def feed_vocabulary_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, how many words of the keyword posts the sentiment corpus knows.

    Words are counted per day and term before they meet the vocabulary, which has a
    bounded number of terms and is broadcast.
    """
    posts = (ops.keyword_posts(parsed_posts(spark, base)).where("event_ts is not null")
             .select(utc_day(F.col("event_ts")).alias("day"),
                     scored_text(F.col("content")).alias("text")))
    posts = saved(posts.select("day", F.filter(tokens("text"), lambda w: w != "").alias("words")))
    totals = posts.groupBy("day").agg(F.count(F.lit(1)).alias("posts"),
                                      F.sum(F.size("words")).alias("words"))
    known = (posts.select("day", F.explode("words").alias("term")).groupBy("day", "term").count()
             .join(F.broadcast(vocabulary_topk(spark, base).select("term")), "term")
             .groupBy("day").agg(F.sum("count").alias("known_words")))
    known_words = F.coalesce("known_words", F.lit(0))
    return totals.join(known, "day", "left").select(
        "day", "posts", "words", known_words.alias("known_words"),
        F.try_divide(known_words, "words").alias("known_share"))


# The reports of this module, by name.
REPORTS = (
    "archive_topics",
    "feed_vocabulary_coverage",
)
