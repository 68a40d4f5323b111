"""Declared schemas of the inputs and sink tables.

Every reader declares its schema: inference costs an extra pass over the data
and silently changes types when a dirty row appears.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

# A record of the post topic, as a stream consumer receives it.
FEED_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("partition", IntegerType()),
    StructField("topic", StringType()),
    StructField("broker_ts", TimestampType()),
    StructField("value", BinaryType()),
])

# The post message carried in a record's value (JSON object).
POST_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("content", StringType()),
    StructField("timestamp", StringType()),
    StructField("favourites", LongType()),
    StructField("reblogs", LongType()),
    StructField("hashtags", ArrayType(StringType())),
])

# The labelled corpus: the columns of a headerless CSV file.
CORPUS_SCHEMA = StructType([
    StructField("target", IntegerType()),
    StructField("ids", LongType()),
    StructField("date", StringType()),
    StructField("flag", StringType()),
    StructField("user", StringType()),
    StructField("text", StringType()),
])

ACCOUNT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("username", StringType()),
    StructField("acct", StringType()),
    StructField("display_name", StringType()),
    StructField("bot", BooleanType()),
])

TAG_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("url", StringType()),
])

# One row of a polled hashtag timeline.
STATUS_SCHEMA = StructType([
    StructField("status_id", LongType()),
    StructField("polled_at", TimestampType()),
    StructField("url", StringType()),
    StructField("account", ACCOUNT_SCHEMA),
    StructField("content", StringType()),
    StructField("created_at", TimestampType()),
    StructField("edited_at", TimestampType()),
    StructField("favourites_count", LongType()),
    StructField("reblogs_count", LongType()),
    StructField("replies_count", LongType()),
    StructField("tags", ArrayType(TAG_SCHEMA)),
    StructField("language", StringType()),
    StructField("visibility", StringType()),
    StructField("sensitive", BooleanType()),
    StructField("spoiler_text", StringType()),
])

# The keyword archive table: one row per archived source record.
ARCHIVE_SCHEMA = StructType([
    StructField("src_offset", LongType()),
    StructField("src_partition", IntegerType()),
    StructField("epoch_id", LongType()),
    StructField("user_id", StringType()),
    StructField("content", StringType()),
    StructField("posted_at", TimestampType()),
    StructField("favourites", LongType()),
    StructField("reblogs", LongType()),
    StructField("hashtags", ArrayType(StringType())),
    StructField("written_at", TimestampType()),
])

# Micro-batch log of the named streaming queries.
COMMIT_LOG_SCHEMA = StructType([
    StructField("query_name", StringType()),
    StructField("src_partition", IntegerType()),
    StructField("epoch_id", LongType()),
    StructField("start_offset", LongType()),
    StructField("end_offset", LongType()),
    StructField("status", StringType()),
    StructField("logged_at", TimestampType()),
])

# Sink tables of the live aggregates and the scorer.
WINDOW_COUNTS_SINK = StructType([
    StructField("window_start", TimestampType(), False),
    StructField("window_end", TimestampType(), False),
    StructField("count", LongType(), False),
])

AVG_LENGTH_SINK = StructType([
    StructField("user_id", StringType(), False),
    StructField("avg_post_length", DoubleType(), False),
])

SCORES_SINK = StructType([
    StructField("score_id", LongType()),
    StructField("text", StringType()),
    StructField("prediction", IntegerType()),
])
