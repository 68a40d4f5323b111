"""Dashboard reports and text statistics over the labelled corpus.

The dashboard counts corpus rows per label, per day, per hashtag and per user
and hour. Rows whose date text does not parse are left out of every report
but the label distribution, as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import shared_root
from feedlens.functions.text import hashtags_in_text, tokens, with_term_counts
from feedlens.functions.time import corpus_wall_time
from feedlens.operators.sampling import exact_stratified_sample, hash_split
from feedlens.operators.topk import top_k
from feedlens.operators.vocabulary import term_stats, term_totals, top_terms
from feedlens.sources.tables import corpus, corpus_with_row_id

SEED = 42
# Stratified sample: half of the negative rows, a fifth of the positive rows.
SAMPLE_FRACTIONS = {0: 0.5, 4: 0.2}
TEST_FRACTION = 0.2
VOCABULARY_SIZE = 262_144
LABEL_NAMES = {0: "Negative", 4: "Positive"}
# Row identity of a stored corpus row: file name and position in the file.
ROW_ID = ("row_file", "row_index")


def with_row_id(df: DataFrame) -> DataFrame:
    """Reduce the stored file path to the part from the table's own name on: a moved
    table draws alike, and files of the same name in other partitions differ."""
    return df.withColumn("row_file", F.regexp_extract(
        "row_file", r"[^/]+\.parquet(?:/.*)?$|[^/]*$", 0))


# --- the dashboard -----------------------------------------------------------

def dated(rows: DataFrame) -> DataFrame:
    """Rows with a parsed wall-clock ``posted_at``; the others are dropped."""
    return (rows.withColumn("posted_at", corpus_wall_time(F.col("date")))
            .where(F.col("posted_at").isNotNull()))


def corpus_row_count_of(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("rows"))


def corpus_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of corpus rows, duplicates and rows with nulls included."""
    return corpus_row_count_of(corpus(spark, base))


def sentiment_distribution_of(rows: DataFrame) -> DataFrame:
    label = F.create_map(*[x for k, v in LABEL_NAMES.items()
                           for x in (F.lit(k), F.lit(v))])
    return (rows.where(F.col("target").isNotNull())
            .groupBy("target").agg(F.count(F.lit(1)).alias("count"))
            .select("target", label[F.col("target")].alias("sentiment"), "count"))


def sentiment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per label value; 0 is Negative, 4 Positive, others unnamed."""
    return sentiment_distribution_of(corpus(spark, base))


def parse_corpus_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each row's date text and its wall-clock time (zone dropped, unapplied)."""
    return corpus(spark, base).select(
        "ids", "date", corpus_wall_time(F.col("date")).alias("posted_at"))


def daily_post_counts_of(rows: DataFrame) -> DataFrame:
    return (dated(rows).groupBy(F.to_date("posted_at").alias("post_date"))
            .agg(F.count(F.lit(1)).alias("count")))


def daily_post_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per calendar day of the wall-clock date."""
    return daily_post_counts_of(corpus(spark, base))


def top_hashtags_of(rows: DataFrame, k: int = 10) -> DataFrame:
    tags = dated(rows).select(F.explode(hashtags_in_text(F.col("text"))).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
    return (top_k(counts, k, [F.col("count").desc(), F.col("hashtag")])
            .select(F.col("rank").cast("int"), "hashtag", "count"))


def top_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags of dated rows, case kept."""
    return top_hashtags_of(corpus(spark, base), k)


def _user_counts(rows: DataFrame) -> DataFrame:
    return (dated(rows).where(F.col("user").isNotNull())
            .groupBy("user").agg(F.count(F.lit(1)).alias("count")))


def top_users_of(rows: DataFrame, k: int = 10) -> DataFrame:
    return (top_k(_user_counts(rows), k, [F.col("count").desc(), F.col("user")])
            .select(F.col("rank").cast("int"), "user", "count"))


def top_users(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most dated rows (ties by user)."""
    return top_users_of(corpus(spark, base), k)


def user_hour_heatmap_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """Rows are counted per user and hour once; the top users follow from that."""
    cells = (dated(rows).where(F.col("user").isNotNull())
             .groupBy("user", F.hour("posted_at").cast("int").alias("hour"))
             .agg(F.count(F.lit(1)).alias("count")))
    per_user = cells.groupBy("user").agg(F.sum("count").alias("n"))
    top = top_k(per_user, k, [F.col("n").desc(), F.col("user")]).select("user")
    # ``top`` holds at most k rows: a proven bound for the broadcast. A semi join would
    # be moved below the counting, which would then run twice.
    return cells.join(F.broadcast(top), "user")


def user_hour_heatmap(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Dated rows per (top user, hour of day)."""
    return user_hour_heatmap_of(corpus(spark, base), k)


def user_hour_pivot(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The heatmap as a matrix: one row per top user, columns h00..h23.

    The 24 hours are given to ``pivot`` so it needs no pass to find them, and
    every column exists even when no row falls in that hour.
    """
    hours = list(range(24))
    wide = (user_hour_heatmap_of(corpus(spark, base), k)
            .groupBy("user").pivot("hour", hours).sum("count").na.fill(0))
    return wide.select("user", *[F.col(str(h)).cast("long").alias(f"h{h:02d}")
                                 for h in hours])


def daily_sentiment_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per day: negative and positive rows and the positive share."""
    per_day = (dated(corpus(spark, base))
               .groupBy(F.to_date("posted_at").alias("post_date"))
               .agg(F.count(F.when(F.col("target") == 0, 1)).alias("negative"),
                    F.count(F.when(F.col("target") == 4, 1)).alias("positive")))
    total = F.col("negative") + F.col("positive")
    return per_day.withColumn(
        "positive_share", F.when(total > 0, F.col("positive") / total))


def corpus_hashtag_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per hashtag: occurrences in negative, in positive and in all rows."""
    tags = corpus(spark, base).select(
        "target", F.explode(hashtags_in_text(F.col("text"))).alias("hashtag"))
    return (tags.groupBy("hashtag")
            .agg(F.count(F.when(F.col("target") == 0, 1)).alias("negative"),
                 F.count(F.when(F.col("target") == 4, 1)).alias("positive"),
                 F.count(F.lit(1)).alias("total")))


# --- samples and splits -------------------------------------------------------

def stratified_sample_of(rows_with_id: DataFrame, seed: int = SEED) -> DataFrame:
    return exact_stratified_sample(with_row_id(rows_with_id), "target",
                                   SAMPLE_FRACTIONS, seed, ROW_ID)


def stratified_sample(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Exactly half of the negative and a fifth of the positive rows, seeded."""
    return stratified_sample_of(corpus_with_row_id(spark, base), seed).select(
        "target", "ids", "date", "flag", "user", "text")


def sampled_dashboard_reports(spark: SparkSession, base: str,
                              seed: int = SEED) -> DataFrame:
    """The dashboard recomputed over the stratified sample, in long form:
    ``report, rank, key, count`` for the label distribution, posts per day,
    top hashtags, top users and the user-by-hour heatmap. ``rank`` is the
    place in the top-k reports and the hour of day in the heatmap (whose
    ``key`` is the user); ``key`` is the label, day, hashtag or user."""
    # Written once to the shared checkpoint folder: the five reports below
    # read the sample instead of drawing it five times.
    shared_root(spark)
    sample = stratified_sample(spark, base, seed).checkpoint()
    parts = [
        sentiment_distribution_of(sample).select(
            F.lit("sentiment_distribution").alias("report"),
            F.lit(None).cast("int").alias("rank"),
            F.coalesce("sentiment", F.col("target").cast("string")).alias("key"),
            "count"),
        daily_post_counts_of(sample).select(
            F.lit("daily_post_counts").alias("report"), F.lit(None).cast("int").alias("rank"),
            F.col("post_date").cast("string").alias("key"), "count"),
        top_hashtags_of(sample).select(
            F.lit("top_hashtags").alias("report"), "rank",
            F.col("hashtag").alias("key"), "count"),
        top_users_of(sample).select(
            F.lit("top_users").alias("report"), "rank", F.col("user").alias("key"),
            "count"),
        user_hour_heatmap_of(sample).select(
            F.lit("user_hour_heatmap").alias("report"), F.col("hour").alias("rank"),
            F.col("user").alias("key"), "count"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def labelled_rows(rows_with_id: DataFrame) -> DataFrame:
    """Rows with a label and a text; ``label`` is target / 4 truncated."""
    return (rows_with_id.where(F.col("target").isNotNull() & F.col("text").isNotNull())
            .withColumn("label", (F.col("target") / 4).cast("int")))


def train_test_split_of(rows_with_id: DataFrame, seed: int = SEED) -> DataFrame:
    return hash_split(labelled_rows(with_row_id(rows_with_id)), TEST_FRACTION, seed,
                      ROW_ID)


def train_test_split(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Labelled rows, each drawn ``test`` with probability 0.2 (seeded)."""
    return train_test_split_of(corpus_with_row_id(spark, base), seed).select(
        "target", "ids", "date", "flag", "user", "text", "label", "split")


# --- text statistics -----------------------------------------------------------

def tokenize_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Each row's text as lower-case tokens (the model's first step)."""
    return corpus(spark, base).select("ids", "text", tokens("text").alias("words"))


def corpus_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Term counts per distinct (ids, text): the sparse model features.

    After the distinct step each row's counts are computed inside the row
    (sorted tokens, runs of equal neighbours), so the only shuffle is the
    distinct one and no row is copied once per token.
    """
    texts = (corpus(spark, base).where(F.col("text").isNotNull())
             .select("ids", "text").distinct())
    counted = with_term_counts(texts, tokens("text"))
    return counted.select("ids", "text", F.inline("term_counts"))


def corpus_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Per term: total occurrences and number of rows holding it."""
    words = corpus(spark, base).select(tokens("text").alias("words"))
    return term_stats(words)


def vocabulary_topk(spark: SparkSession, base: str,
                    k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most frequent terms with their 0-based index."""
    words = corpus(spark, base).select(tokens("text").alias("words"))
    return top_terms(term_totals(words), k)


def corpus_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by two or more rows: rows, distinct rows and distinct texts.

    Copies are first collapsed to one row per distinct row with its count
    (partial aggregation merges them before the shuffle), so an id with very
    many identical copies reaches the per-id step as a handful of rows.
    """
    cols = ["target", "ids", "date", "flag", "user", "text"]
    distinct_rows = corpus(spark, base).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("ids")
            .agg(F.sum("copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct(F.struct("text")).alias("distinct_texts"))
            .where(F.col("rows") >= 2))


# The reports of this module, by name.
REPORTS = (
    "parse_corpus_dates",
    "corpus_row_count",
    "sentiment_distribution",
    "daily_post_counts",
    "top_hashtags",
    "top_users",
    "user_hour_heatmap",
    "user_hour_pivot",
    "daily_sentiment_trend",
    "corpus_hashtag_sentiment",
    "corpus_duplicate_report",
    "stratified_sample",
    "sampled_dashboard_reports",
    "train_test_split",
    "tokenize_corpus",
    "corpus_term_counts",
    "corpus_vocabulary",
    "vocabulary_topk",
)
