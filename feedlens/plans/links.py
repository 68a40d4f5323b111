"""Which web pages the posts link to, and how each spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.plans.feed import parsed_posts

HOUR = 3_600_000_000


def link_attribute(tag: Column, name: str) -> Column:
    """The value of a link tag's attribute, empty where it has none."""
    return F.regexp_extract(tag, rf'\s{name}="([^"]*)"', 1)


def linked_pages(html: Column) -> Column:
    """The pages a post links to, each once; links to profiles and hashtags are none."""
    tags = F.regexp_extract_all(html, F.lit("<a [^>]*>"), 0)
    outside = F.filter(tags, lambda t: ~F.contains(link_attribute(t, "class"), F.lit("mention")))
    pages = F.transform(outside, lambda t: F.replace(link_attribute(t, "href"), F.lit("&amp;"), F.lit("&")))
    return F.array_distinct(F.filter(pages, lambda p: p != ""))


def half_reached(accounts: DataFrame) -> DataFrame:
    """``page, half_reached``: when half of a page's accounts had shared it.

    ``accounts`` has a row per page and account with ``first_shared``. Accounts are counted
    per hour first, so that only the hour with the middle one is put in order.
    """
    hour = F.floor(F.unix_micros("first_shared") / HOUR)
    by_hour = Window.partitionBy("page").orderBy("hour")
    middle = (accounts.groupBy("page", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"upto": F.sum("n").over(by_hour),
                            "half": F.ceil(F.sum("n").over(Window.partitionBy("page")) / 2)})
              .where("upto >= half and upto - n < half")
              .select("page", "hour", (F.col("half") - F.col("upto") + F.col("n")).alias("place")))
    by_time = Window.partitionBy("page").orderBy("first_shared")
    return (accounts.withColumn("hour", hour).join(middle, ["page", "hour"])
            .groupBy("page", "place", "first_shared").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("upto", F.sum("n").over(by_time)).where("upto >= place")
            .groupBy("page").agg(F.min("first_shared").alias("half_reached")))


def link_spread_of(posts: DataFrame) -> DataFrame:
    """One row per page that ``posts`` link to: who shared it first, how widely and how fast
    it spread. Resent copies of a post count once."""
    shares = (posts.where("user_id is not null and event_ts is not null and content is not null")
              .select("user_id", "event_ts", F.sha2("content", 256).alias("copy"),
                      F.explode(linked_pages(F.col("content"))).alias("page")).distinct())
    accounts = saved(shares.groupBy("page", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.min("event_ts").alias("first_shared"),
        F.max("event_ts").alias("last_shared")))
    pages = accounts.groupBy("page").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("accounts"),
        F.min(F.struct("first_shared", "user_id")).alias("first"),
        F.max("last_shared").alias("last_shared"))
    return pages.join(half_reached(accounts), "page").select(
        "page", "posts", "accounts", F.col("first.first_shared").alias("first_shared"), "last_shared",
        F.col("first.user_id").alias("first_user"), "half_reached")


def shared_link_spread(spark: SparkSession, base: str) -> DataFrame:
    """How the pages that posts of the topic link to spread over its accounts."""
    return link_spread_of(parsed_posts(spark, base))


# The reports of this module, by name.
REPORTS = ("shared_link_spread",)
