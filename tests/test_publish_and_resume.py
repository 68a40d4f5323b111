"""Publishing messages to a folder topic, concurrent named queries, streaming
de-duplication and the archive resume writer."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.operators import posts as ops
from feedlens.operators.posts import parse_records
from feedlens.plans import archive, feed, statuses
from feedlens.sources.feed import file_records
from feedlens.streaming import jobs
from feedlens.streaming.publish import folder_topic_writer, publish_to_folder, start_publisher
from feedlens.streaming.runner import run_until_caught_up
from feedlens.streaming.sinks import epoch_append_writer, read_snapshot


def test_published_messages_read_back_from_the_topic(spark, sf001, scratch_dir):
    msgs = statuses.publish_status_messages(spark, sf001)
    topic = f"{scratch_dir}/topic"
    publish_to_folder(msgs, topic, 0)
    publish_to_folder(msgs, topic, 0)  # a replayed publish replaces its own files
    stream = parse_records(file_records(spark, topic))
    run_until_caught_up(stream, "readback", f"{scratch_dir}/cp",
                        epoch_append_writer(f"{scratch_dir}/posts"), "append")
    posts = spark.read.parquet(f"{scratch_dir}/posts")
    assert posts.count() == msgs.count()
    assert posts.select("offset").distinct().count() == msgs.count()
    expected = msgs.select("user_id", "content", "favourites", "reblogs", "hashtags")
    got = posts.select("user_id", "content", "favourites", "reblogs", "hashtags")
    assert expected.exceptAll(got).count() == 0
    assert posts.where(F.col("event_ts").isNull()).count() == 0


def test_publisher_query_over_a_stream_of_polls(spark, sf001, scratch_dir):
    polls = spark.readStream.schema(statuses.timeline_statuses(spark, sf001).schema).option(
        "pathGlobFilter", "timeline_statuses.parquet").parquet(sf001)
    query = start_publisher(statuses.status_messages_of(polls), "publisher",
                            f"{scratch_dir}/cp", folder_topic_writer(f"{scratch_dir}/topic"),
                            available_now=True)
    query.awaitTermination()
    assert query.exception() is None
    published = spark.read.parquet(f"{scratch_dir}/topic")
    assert published.count() == statuses.timeline_statuses(spark, sf001).count()


def test_concurrent_live_aggregates(spark, sf001, scratch_dir):
    records = file_records(spark, sf001, "feed_messages.parquet")
    started = jobs.start_live_aggregates(records, f"{scratch_dir}/sinks", f"{scratch_dir}/cp",
                                         available_now=True)
    for query in started:
        query.awaitTermination()
        assert query.exception() is None
    posts = feed.parsed_posts(spark, sf001)
    counts = read_snapshot(spark, f"{scratch_dir}/sinks/window_counts")
    assert counts.exceptAll(feed.hourly_keyword_counts_of(posts)).count() == 0
    assert read_snapshot(spark, f"{scratch_dir}/sinks/avg_post_length").count() == \
        feed.avg_post_length_of(posts).count()


def test_streaming_dedup_keeps_one_row_per_post(spark, sf001, scratch_dir):
    records = file_records(spark, sf001, "feed_messages.parquet")
    run_until_caught_up(jobs.deduplicated_posts_stream(records), jobs.DEDUP_QUERY,
                        f"{scratch_dir}/cp", epoch_append_writer(f"{scratch_dir}/posts"),
                        "append")
    got = spark.read.parquet(f"{scratch_dir}/posts").select(*ops.POST_KEY)
    want = feed.dedup_resent_posts(spark, sf001).select(
        "user_id", F.col("posted_at").alias("event_ts"), "content")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_resumed_rows_and_epochs(spark, sf001, scratch_dir):
    rows = archive.resumed_rows(spark, sf001)
    todo = archive.archive_resume_after_stop(spark, sf001)
    assert rows.drop("epoch_id").exceptAll(todo).count() == 0
    assert rows.count() == todo.count()
    plan = {r["src_partition"]: r for r in
            archive.restart_plan_of(archive.commit_log(spark, sf001))
            .where(F.col("query_name") == "keyword_archive").collect()}
    for r in rows.collect():
        p = plan.get(r["src_partition"])
        if p is not None and p["replay_end"] is not None and r["src_offset"] < p["replay_end"]:
            assert r["epoch_id"] == p["next_epoch"]
        else:
            assert r["epoch_id"] == (p["next_epoch"] if p else 0) + 1
    folder = f"{scratch_dir}/archive"
    archive.append_resumed(rows, folder)
    archive.append_resumed(rows, folder)  # a second resume after a crash
    stored = spark.read.parquet(folder)
    assert stored.count() == rows.count()


def test_changed_states_are_published(spark, sf001, scratch_dir):
    changed = statuses.publish_changed_statuses(spark, sf001)
    publish_to_folder(changed, f"{scratch_dir}/topic")
    records = spark.read.parquet(f"{scratch_dir}/topic")
    posts = parse_records(records.select("partition", "offset", "broker_ts", "value"))
    assert posts.count() == changed.count()
    assert posts.where(F.col("content").isNull() | F.col("event_ts").isNull()).count() == 0
