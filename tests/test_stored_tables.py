"""Tables stored as folders, empty results, and records that are not one object."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.functions.posts import post_variant
from feedlens.functions.time import corpus_wall_time
from feedlens.plans import feed, live
from feedlens.plans.corpus import ROW_ID, with_row_id
from feedlens.sources.tables import corpus_with_row_id


def _rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture()
def topic_folder(spark, sf0001, scratch_dir):
    (spark.read.parquet(f"{sf0001}/feed_messages.parquet").repartition(3)
     .write.parquet(f"{scratch_dir}/feed_messages.parquet"))
    return scratch_dir


def test_replays_read_a_topic_of_several_files(spark, sf0001, topic_folder):
    assert _rows(live.live_hourly_keyword_counts(spark, topic_folder)) == _rows(
        feed.hourly_keyword_counts(spark, sf0001))
    archived = live.archive_keyword_posts(spark, topic_folder)
    assert archived.count() == feed.keyword_filter_posts(spark, sf0001).count() > 0


def test_replays_without_keyword_posts_are_empty_tables(spark, sf0001, scratch_dir):
    (spark.read.parquet(f"{sf0001}/feed_messages.parquet").where(~F.col("value").cast("string").contains("AI"))
     .write.parquet(f"{scratch_dir}/feed_messages.parquet"))
    for query, first in ((live.live_hourly_keyword_counts, "window_start"),
                         (live.live_avg_post_length, "user_id"),
                         (live.live_snapshot_history, "epoch_id"),
                         (live.closed_hourly_counts, "window_start"),
                         (live.archive_keyword_posts, "src_partition")):
        result = query(spark, scratch_dir)
        assert result.count() == 0 and result.columns[0] == first


def test_only_one_complete_object_is_a_post(spark):
    """The records are deliberately corrupted variants of a small object."""
    good = ['{"a": 1}', '\n{"a": 1}\r\n', ' \t{"a": {"b": [1]}} ', "{}"]
    bad = ['{"a": 1}{"a": 2}', '{"a": 1} junk }', '{"a": 1},{"a": 2}', '{"a": 1', "[{}]", "null",
           '{"a": 1, "a": 2}', '﻿{"a": 1}', "", "{} x"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    kept = rows.where(post_variant(F.col("t").cast("binary")).isNotNull()).collect()
    assert [r["t"] for r in kept] == good


def test_dates_with_second_60_or_a_line_break_are_no_dates(spark):
    texts = ["Sun Apr 06 22:19:45 PDT 2025", "Sun Apr 06 22:19:60 PDT 2025",
             "Sun Apr 06 22:19:45 PDT 2025\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert rows.where(corpus_wall_time(F.col("t")).isNotNull()).count() == 1


def test_rows_of_a_partitioned_corpus_have_their_own_identity(spark, sf0001):
    paths = spark.createDataFrame(
        [(f"file:/data/sentiment_corpus.parquet/part={p}/part-0.parquet", 0) for p in "ab"],
        "row_file string, row_index long")
    assert with_row_id(paths).select(*ROW_ID).distinct().count() == 2
    stored = with_row_id(corpus_with_row_id(spark, sf0001))
    assert stored.first()["row_file"] == "sentiment_corpus.parquet"
