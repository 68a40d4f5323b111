"""Reports over the post topic (``feed_messages``).

Each public function takes ``(spark, base)``, where ``base`` is the folder
holding the tables, and returns a DataFrame; the ``*_of`` variants take the
parsed posts instead, so the same logic runs on a stream or on a subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import posts as P
from feedlens.functions.pinning import computed_once
from feedlens.functions.text import normalised_tags
from feedlens.functions.time import hour_start, utc_day, utc_hour
from feedlens.operators import posts as ops
from feedlens.operators.graph import connected_components
from feedlens.operators.topk import top_k, top_k_per_group
from feedlens.sources.tables import feed_records, timeline_statuses


def _plus_hour(c):
    return c + F.expr("INTERVAL 1 HOUR")


def parsed_posts(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_records(feed_records(spark, base))


# --- decoding and filters -------------------------------------------------

def parse_post_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record decoded into the post fields, with its position."""
    return parsed_posts(spark, base)


def keyword_filter_posts(spark: SparkSession, base: str,
                         keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Records whose content contains ``keyword`` (case-sensitive)."""
    return (ops.keyword_posts(parsed_posts(spark, base), keyword)
            .select("partition", "offset", "user_id", "content", "event_ts",
                    "favourites", "reblogs", "hashtags"))


def hashtag_filter_posts(spark: SparkSession, base: str,
                         tag: str = ops.DEFAULT_TAG) -> DataFrame:
    """Records carrying ``tag`` in their hashtags (case-insensitive)."""
    return (ops.tagged_posts(parsed_posts(spark, base), tag)
            .select("partition", "offset", "user_id", "content", "event_ts",
                    "hashtags"))


def dedup_resent_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post; the earliest copy stored supplies position and counters."""
    return (ops.dedup_posts(parsed_posts(spark, base), keep="first")
            .select("user_id", F.col("event_ts").alias("posted_at"), "content",
                    F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), "broker_ts",
                    "favourites", "reblogs", "hashtags"))


# --- hourly and daily counts ----------------------------------------------

def hourly_keyword_counts_of(posts: DataFrame,
                             keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword records per UTC clock hour; copies and late records all count."""
    return (ops.keyword_posts(posts, keyword)
            .where(F.col("event_ts").isNotNull())
            .groupBy(hour_start(F.col("event_ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("window_start", _plus_hour(F.col("window_start")).alias("window_end"),
                    "count"))


def hourly_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    return hourly_keyword_counts_of(parsed_posts(spark, base))


def avg_post_length_of(posts: DataFrame, keyword: str = ops.DEFAULT_KEYWORD,
                       keep_null_user: bool = False) -> DataFrame:
    """Mean content length (code points, markup included) per user of keyword
    records; copies count. A null user forms its own group on request."""
    grouped = (ops.keyword_posts(posts, keyword)
               .groupBy("user_id")
               .agg(F.avg(F.char_length("content")).alias("avg_post_length")))
    if keep_null_user:
        return grouped
    return grouped.where(F.col("user_id").isNotNull())


def avg_post_length(spark: SparkSession, base: str) -> DataFrame:
    return avg_post_length_of(parsed_posts(spark, base))


def closed_hourly_counts_of(posts: DataFrame, lateness_hours: int = 1,
                            keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Hourly keyword counts of the windows that a watermark of the largest
    keyword-post time minus ``lateness_hours`` has closed (batch form)."""
    counts = hourly_keyword_counts_of(posts, keyword)
    max_ts = ops.keyword_posts(posts, keyword).agg(F.max("event_ts")).first()[0]
    if max_ts is None:
        return counts.limit(0)
    horizon = F.lit(max_ts) - F.expr(f"INTERVAL {lateness_hours} HOURS")
    return counts.where(F.col("window_end") <= horizon)


def hourly_counts_deduplicated(spark: SparkSession, base: str,
                               keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Distinct keyword posts per UTC hour: resent copies count once.

    A post's time fixes its window, so distinct (window, post) pairs are the
    distinct posts; partial aggregation removes copies before the shuffle.
    """
    posts = ops.identified_posts(ops.keyword_posts(parsed_posts(spark, base), keyword))
    distinct = (posts.select(hour_start(F.col("event_ts")).alias("window_start"),
                             *ops.POST_KEY)
                .dropDuplicates(["window_start", *ops.POST_KEY]))
    return (distinct.groupBy("window_start").agg(F.count(F.lit(1)).alias("posts"))
            .select("window_start", _plus_hour(F.col("window_start")).alias("window_end"),
                    "posts"))


def late_arrival_stats(spark: SparkSession, base: str,
                       allowance_hours: int = 1) -> DataFrame:
    """Per UTC hour: records, records stored after the window end plus the
    allowance, and the largest broker delay in seconds."""
    posts = parsed_posts(spark, base).where(F.col("event_ts").isNotNull())
    ws = hour_start(F.col("event_ts"))
    delay = (F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    deadline = ws + F.expr(f"INTERVAL {allowance_hours + 1} HOURS")
    return (posts.groupBy(ws.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("broker_ts") > deadline, 1)).alias("late_records"),
                 F.max(delay).alias("max_delay_seconds")))


def keyword_share_hourly(spark: SparkSession, base: str,
                         keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Per UTC hour: records, keyword records and their share."""
    posts = parsed_posts(spark, base).where(F.col("event_ts").isNotNull())
    return (posts.groupBy(hour_start(F.col("event_ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(ops.content_has(keyword), 1)).alias("keyword_records"))
            .withColumn("keyword_share",
                        F.col("keyword_records") / F.col("records")))


def keyword_share_alerts(spark: SparkSession, base: str,
                         keyword: str = ops.DEFAULT_KEYWORD, trailing_hours: int = 24,
                         threshold: float = 3.0) -> DataFrame:
    """Hours whose keyword share stands out from the hours before them.

    Per UTC hour with records: the keyword share, the mean and standard
    deviation of the shares of the hours with records in the preceding
    ``trailing_hours`` hours, the z-score, and ``alert`` when the z-score
    exceeds ``threshold`` (null statistics while fewer than two earlier hours
    exist). The window runs over the hourly table, whose size grows with the
    time span covered, not with the number of posts.
    """
    hourly = keyword_share_hourly(spark, base, keyword).withColumn(
        "_hour", (F.unix_micros("window_start") / F.lit(3_600_000_000)).cast("long"))
    before = (Window.orderBy("_hour")
              .rangeBetween(-trailing_hours, -1))
    stats = (hourly
             .withColumn("trailing_mean", F.avg("keyword_share").over(before))
             .withColumn("trailing_std", F.stddev_samp("keyword_share").over(before)))
    z = (F.col("keyword_share") - F.col("trailing_mean")) / F.col("trailing_std")
    return stats.select(
        "window_start", "records", "keyword_share", "trailing_mean", "trailing_std",
        F.when(F.col("trailing_std") > 0, z).alias("z_score"),
        F.coalesce(F.when(F.col("trailing_std") > 0, z > threshold), F.lit(False))
        .alias("alert"))


def daily_feed_activity(spark: SparkSession, base: str,
                        keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Per UTC day: records, keyword records and distinct active users."""
    posts = parsed_posts(spark, base).where(F.col("event_ts").isNotNull())
    return (posts.groupBy(utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(ops.content_has(keyword), 1)).alias("keyword_records"),
                 F.count_distinct("user_id").alias("active_users")))


def bot_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: records, records by accounts the polled timeline flags as
    bots, and their share.

    Records are counted per account and day first, so the account that writes
    most of them reaches the join as one row per day.
    """
    bots = (timeline_statuses(spark, base).where(F.col("account.bot"))
            .select(F.col("account.id").alias("user_id")).distinct()
            .withColumn("_bot", F.lit(1)))
    posts = parsed_posts(spark, base).where(F.col("event_ts").isNotNull())
    daily = (posts.groupBy("user_id", utc_day(F.col("event_ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (daily.join(bots, "user_id", "left").groupBy("day")
            .agg(F.sum("n").alias("records"),
                 F.coalesce(F.sum(F.col("n") * F.col("_bot")), F.lit(0)).alias("bot_records"))
            .withColumn("bot_share", F.col("bot_records") / F.col("records")))


# --- validation -----------------------------------------------------------

def with_validation(records: DataFrame) -> DataFrame:
    """Records plus ``reason``: the first failed check, or ``ok``."""
    staged = records.select("*", computed_once(P.post_variant(F.col("value"))).alias("_post"))
    return staged.select(
        *records.columns,
        P.validation_reason(F.col("value"), F.col("_post")).alias("reason"))


def quarantine_of(records: DataFrame) -> DataFrame:
    """Records failing validation, with the reason and the decoded text."""
    checked = with_validation(records)
    return (checked.where(F.col("reason") != "ok")
            .select("partition", "offset", "reason",
                    F.when(P.is_utf8(F.col("value")), P.value_text(F.col("value")))
                    .alias("value_text")))


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    return quarantine_of(feed_records(spark, base))


def message_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Records per (UTC day of broker_ts, validation reason)."""
    checked = with_validation(feed_records(spark, base))
    return (checked.groupBy(utc_day(F.col("broker_ts")).alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


# --- users and engagement -------------------------------------------------

def _latest_copies(spark: SparkSession, base: str) -> DataFrame:
    return ops.dedup_posts(parsed_posts(spark, base), keep="last",
                           carry=("broker_ts", "offset", "partition",
                                  "favourites", "reblogs"))


def user_engagement_summary(spark: SparkSession, base: str,
                            keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Per user, over distinct posts: posts, keyword posts, summed counters
    (freshest copy of each post) and mean length.

    The per-user aggregation is partial before its shuffle, so a hot account
    reaches the final task as one row per upstream task.
    """
    posts = _latest_copies(spark, base)
    return (posts.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(ops.content_has(keyword), 1)).alias("keyword_posts"),
                 F.coalesce(F.sum("favourites"), F.lit(0)).cast("long").alias("favourites"),
                 F.coalesce(F.sum("reblogs"), F.lit(0)).cast("long").alias("reblogs"),
                 F.avg(F.char_length("content")).alias("avg_length")))


def top_posts_by_engagement(spark: SparkSession, base: str, k: int = 10,
                            keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """The ``k`` keyword posts with most favourites + reblogs (nulls as 0)."""
    posts = ops.keyword_posts(_latest_copies(spark, base), keyword).withColumn(
        "engagement",
        F.coalesce(F.col("favourites"), F.lit(0)) + F.coalesce(F.col("reblogs"), F.lit(0)))
    ranked = top_k(posts, k, [F.col("engagement").desc(), F.col("user_id"),
                              F.col("event_ts"), F.col("content")])
    return ranked.select(F.col("rank").cast("int"), "user_id",
                         F.col("event_ts").alias("posted_at"), "content",
                         "favourites", "reblogs", F.col("engagement").cast("long"))


def user_hour_heatmap_live(spark: SparkSession, base: str, k: int = 10,
                           keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword records per UTC hour of day of the ``k`` most active users."""
    posts = (ops.keyword_posts(parsed_posts(spark, base), keyword)
             .where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", utc_hour(F.col("event_ts")).alias("hour")))
    cells = posts.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("count"))
    per_user = cells.groupBy("user_id").agg(F.sum("count").alias("n"))
    top = top_k(per_user, k, [F.col("n").desc(), F.col("user_id")]).select("user_id")
    # ``top`` has at most k rows: a proven bound for the broadcast.
    return (cells.join(F.broadcast(top), "user_id", "left_semi")
            .select("user_id", F.col("hour").cast("int"), "count"))


# --- hashtags ---------------------------------------------------------------

def record_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per (record, distinct lower-cased tag)."""
    posts = parsed_posts(spark, base)
    return posts.select("partition", "offset", "event_ts",
                        F.explode(normalised_tags(F.col("hashtags"))).alias("tag"))


def hashtag_hourly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Records carrying each tag per UTC hour."""
    tags = record_tags(spark, base).where(F.col("event_ts").isNotNull())
    return (tags.groupBy(hour_start(F.col("event_ts")).alias("window_start"), "tag")
            .agg(F.count(F.lit(1)).alias("posts")))


def trending_hashtags_daily(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most used tags of each UTC day (ties by tag)."""
    tags = record_tags(spark, base).where(F.col("event_ts").isNotNull())
    daily = (tags.groupBy(utc_day(F.col("event_ts")).alias("day"), "tag")
             .agg(F.count(F.lit(1)).alias("posts")))
    ranked = top_k_per_group(daily, ["day"], k,
                             [F.col("posts").desc(), F.col("tag")])
    return ranked.select("day", F.col("rank").cast("int"), "tag", "posts")


def tag_pairs(tags: DataFrame) -> DataFrame:
    """Unordered pairs (tag_a < tag_b) of distinct tags carried by one record.

    ``tags`` holds one row per record with a ``tags`` array of distinct names.
    The names are sorted once per record in their own pinned projection (a
    generator would sort again for every use); each name then meets those
    after it as a stream of rows, so no row ever holds all pairs of a record.
    """
    ordered = tags.select(computed_once(F.array_sort("tags")).alias("_sorted"))
    firsts = ordered.select("_sorted", F.posexplode("_sorted").alias("_at", "tag_a"))
    later = F.slice("_sorted", F.col("_at") + 2, F.size("_sorted"))
    return firsts.select("tag_a", F.explode(later).alias("tag_b"))


def hashtag_cooccurrence_of(posts: DataFrame) -> DataFrame:
    per_record = posts.select(normalised_tags(F.col("hashtags")).alias("tags"))
    return (tag_pairs(per_record.where(F.size("tags") >= 2))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))


def hashtag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Records carrying both tags, per unordered tag pair."""
    return hashtag_cooccurrence_of(parsed_posts(spark, base))


def hashtag_communities(spark: SparkSession, base: str,
                        min_support: int = 5) -> DataFrame:
    """Connected groups of tags that appear together in ``min_support`` records.

    The community of a tag is the smallest tag of its component; a tag without
    such a partner is a community of its own.
    """
    posts = parsed_posts(spark, base)
    vertices = (posts.select(F.explode(normalised_tags(F.col("hashtags"))).alias("id"))
                .distinct())
    edges = (hashtag_cooccurrence_of(posts)
             .where(F.col("posts") >= min_support)
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    components = connected_components(spark, vertices, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes, "component")
            .select(F.col("id").alias("tag"), F.col("component").alias("community"),
                    "size"))


# --- approximate summaries ----------------------------------------------------

def approx_distinct_users_hourly(spark: SparkSession, base: str,
                                 keyword: str = ops.DEFAULT_KEYWORD,
                                 rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC hour of keyword records.

    The sketch per window has a fixed size, so the state of a streaming version
    does not grow with the number of users.
    """
    posts = (ops.keyword_posts(parsed_posts(spark, base), keyword)
             .where(F.col("event_ts").isNotNull()))
    return (posts.groupBy(hour_start(F.col("event_ts")).alias("window_start"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def approx_post_length_quantiles(spark: SparkSession, base: str,
                                 keyword: str = ops.DEFAULT_KEYWORD,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: keyword records and approximate p50/p90/p99 of their length.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1/accuracy) instead of sorting each day's lengths.
    """
    posts = (ops.keyword_posts(parsed_posts(spark, base), keyword)
             .where(F.col("event_ts").isNotNull()))
    q = F.percentile_approx(F.char_length("content"), [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy(utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("day", "records", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def approx_top_hashtags(spark: SparkSession, base: str, k: int = 10,
                        counters: int = 6000) -> DataFrame:
    """The ``k`` most used tags, counted by a mergeable summary of fixed size.

    Each task tracks at most ``counters`` tags. At the default, a count is off by less
    than a thousandth of all tag occurrences.
    """
    summary = record_tags(spark, base).agg(
        F.call_function("approx_top_k", F.col("tag"), F.lit(k), F.lit(counters)).alias("tags"))
    found = summary.select(F.inline("tags"))
    ranked = top_k(found, k, [F.col("count").desc(), F.col("item")])
    return ranked.select(F.col("rank").cast("int"), F.col("item").alias("tag"),
                         F.col("count").alias("approx_posts"))


# The reports of this module, by name.
REPORTS = (
    "parse_post_messages",
    "keyword_filter_posts",
    "hashtag_filter_posts",
    "dedup_resent_posts",
    "quarantine_bad_messages",
    "message_validation_report",
    "hourly_keyword_counts",
    "hourly_counts_deduplicated",
    "late_arrival_stats",
    "keyword_share_hourly",
    "keyword_share_alerts",
    "daily_feed_activity",
    "bot_share_daily",
    "user_engagement_summary",
    "top_posts_by_engagement",
    "user_hour_heatmap_live",
    "hashtag_hourly_trends",
    "trending_hashtags_daily",
    "hashtag_cooccurrence",
    "hashtag_communities",
    "approx_distinct_users_hourly",
    "approx_post_length_quantiles",
    "approx_top_hashtags",
)
