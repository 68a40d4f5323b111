"""Operators on topic records and parsed posts.

All of them are plain DataFrame transforms and work unchanged on a batch
table and on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import posts as P
from feedlens.functions.pinning import computed_once

DEFAULT_KEYWORD = "AI"
DEFAULT_TAG = "DataScience"

PARSED_COLUMNS = ("partition", "offset", "broker_ts", "user_id", "content",
                  "ts_text", "event_ts", "favourites", "reblogs", "hashtags")


def parse_records(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode each record's value into the post fields; nothing is dropped.

    A null, non-UTF-8, truncated or non-object value gives all post fields
    null; a field of the wrong JSON type is null while the others survive.
    The JSON is parsed once per record (first projection, pinned so filters on
    decoded fields cannot inline the parse), the fields are read from the
    parsed value (second projection). Filters on raw record columns should be
    applied before decoding, where they still reach the scan.
    """
    extra = ["value"] if keep_value else []
    staged = records.select("partition", "offset", "broker_ts", *extra,
                            computed_once(P.post_variant(F.col("value"))).alias("_post"))
    return staged.select("partition", "offset", "broker_ts", *extra,
                         *P.post_fields(F.col("_post")))


def contains_keyword(content: Column, keyword: str = DEFAULT_KEYWORD) -> Column:
    """Case-sensitive substring test on the decoded content; null never matches."""
    return F.coalesce(content.contains(keyword), F.lit(False))


def keyword_posts(posts: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return posts.where(content_has(keyword))


def content_has(keyword: str = DEFAULT_KEYWORD) -> Column:
    return contains_keyword(F.col("content"), keyword)


def has_tag(tags: Column, tag: str) -> Column:
    """Whether ``tags`` holds ``tag``, both compared after Unicode lower-casing."""
    wanted = F.lower(F.lit(tag))
    return F.coalesce(F.exists(tags, lambda t: F.lower(t) == wanted), F.lit(False))


def tagged_posts(posts: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    return posts.where(has_tag(F.col("hashtags"), tag))



def identified_posts(posts: DataFrame) -> DataFrame:
    """Posts that can be identified: user, parsed time and content all set."""
    return posts.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
                       & F.col("content").isNotNull())


POST_KEY = ("user_id", "event_ts", "content")


def dedup_posts(posts: DataFrame, keep: str = "first",
                carry: tuple[str, ...] = ("partition", "offset", "broker_ts",
                                          "favourites", "reblogs", "hashtags"),
                ) -> DataFrame:
    """One row per post (user_id, event_ts, content); resent copies collapse.

    ``keep='first'``: the copy with the smallest broker_ts (then partition,
    offset) supplies the ``carry`` columns; ``keep='last'``: the one with the
    largest broker_ts (then offset, partition), i.e. the freshest counters.

    A plain grouping: partial aggregation collapses copies map-side, and the
    key is the whole post, so even a hot account spreads over many keys.
    """
    if keep == "first":
        order = ("broker_ts", "partition", "offset")
        pick = F.min
    else:
        order = ("broker_ts", "offset", "partition")
        pick = F.max
    rest = [c for c in carry if c not in order]
    chosen = pick(F.struct(*[F.col(c) for c in order + tuple(rest)])).alias("_pick")
    return (identified_posts(posts)
            .groupBy(*POST_KEY)
            .agg(chosen)
            .select(*POST_KEY, *[F.col(f"_pick.{c}").alias(c) for c in carry]))
