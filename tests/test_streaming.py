"""Streaming jobs: batch equivalence over several micro-batches, restarts
from the checkpoint, replayed epochs and the two snapshot sink modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators.posts import parse_records
from feedlens.plans import feed
from feedlens.plans.archive import topic_keyword_rows
from feedlens.sources.feed import file_records
from feedlens.sources.tables import feed_records
from feedlens.streaming import jobs
from feedlens.streaming.runner import run_until_caught_up
from feedlens.streaming.sinks import epoch_append_writer, read_snapshot, snapshot_writer


def _split_topic(spark, base, folder, parts):
    """Write the topic table as ``parts`` files (by offset range) into ``folder``."""
    records = feed_records(spark, base)
    bounds = records.agg(F.min("offset"), F.max("offset")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        (records.where((F.col("offset") >= lo) & (F.col("offset") < hi))
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/stage-{i}"))
        yield f"{folder}/stage-{i}"


def _move_in(stage, source):
    """Publish a staged file into the source folder (as a producer would)."""
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            os.link(os.path.join(stage, name), os.path.join(source, f"{os.path.basename(stage)}-{name}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_live_aggregates_over_batches_and_a_restart(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    stages = list(_split_topic(spark, sf001, f"{scratch_dir}/stages", 3))
    _move_in(stages[0], source)
    _move_in(stages[1], source)
    checkpoints, sinks = f"{scratch_dir}/cp", f"{scratch_dir}/sinks"

    def run():
        records = file_records(spark, source, max_files_per_trigger=1)
        run_until_caught_up(jobs.hourly_counts_stream(records), jobs.HOURLY_QUERY,
                            checkpoints, jobs.window_counts_writer(f"{sinks}/counts"),
                            "complete")
        run_until_caught_up(jobs.avg_length_stream(records), jobs.AVG_LENGTH_QUERY,
                            checkpoints, jobs.avg_length_writer(f"{sinks}/means"),
                            "complete")
        run_until_caught_up(jobs.archive_stream(records), jobs.ARCHIVE_QUERY, checkpoints,
                            epoch_append_writer(f"{sinks}/archive"), "append")

    run()
    _move_in(stages[2], source)  # new data arrives while the jobs are stopped
    run()

    posts = feed.parsed_posts(spark, sf001)
    assert _same(read_snapshot(spark, f"{sinks}/counts"), feed.hourly_keyword_counts_of(posts))
    assert _same(read_snapshot(spark, f"{sinks}/means"), feed.avg_post_length_of(posts))
    archived = spark.read.parquet(f"{sinks}/archive")
    assert archived.select("epoch_id").distinct().count() == 3
    assert archived.groupBy("src_partition", "src_offset").count().where("count > 1").count() == 0
    assert _same(archived.drop("epoch_id"), topic_keyword_rows(feed_records(spark, sf001)))


def test_closed_windows_over_batches_keep_only_allowed_drops(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    for stage in _split_topic(spark, sf001, f"{scratch_dir}/stages", 2):
        _move_in(stage, source)
    sink = f"{scratch_dir}/closed"
    records = file_records(spark, source, max_files_per_trigger=1)
    run_until_caught_up(jobs.closed_counts_stream(records), jobs.CLOSED_QUERY,
                        f"{scratch_dir}/cp", epoch_append_writer(sink, jobs.WINDOW_COUNTS_SINK),
                        "append")
    written = spark.read.parquet(sink)
    # each window written once
    assert written.groupBy("window_start").count().where("count > 1").count() == 0
    exact = feed.closed_hourly_counts_of(feed.parsed_posts(spark, sf001))
    joined = written.join(exact.withColumnRenamed("count", "exact"), ["window_start", "window_end"])
    # every written window is closed, and late records can only be missing
    assert joined.count() == written.count()
    assert joined.where(F.col("count") > F.col("exact")).count() == 0


def test_single_trigger_closed_windows_equal_batch(spark, sf001, scratch_dir):
    records = file_records(spark, sf001, "feed_messages.parquet")
    sink = f"{scratch_dir}/closed"
    run_until_caught_up(jobs.closed_counts_stream(records), jobs.CLOSED_QUERY,
                        f"{scratch_dir}/cp", epoch_append_writer(sink, jobs.WINDOW_COUNTS_SINK),
                        "append")
    written = spark.read.parquet(sink).drop("epoch_id")
    assert _same(written, feed.closed_hourly_counts_of(feed.parsed_posts(spark, sf001)))


def test_replayed_epoch_leaves_sinks_unchanged(spark, scratch_dir):
    batch = spark.createDataFrame([(i, f"u{i}") for i in range(5)], "k int, v string")
    snap = snapshot_writer(f"{scratch_dir}/snap")
    snap(batch, 0)
    snap(batch, 0)
    assert read_snapshot(spark, f"{scratch_dir}/snap").count() == 5
    append = epoch_append_writer(f"{scratch_dir}/append")
    append(batch, 0)
    append(batch, 1)
    append(batch, 1)  # replay of epoch 1
    stored = spark.read.parquet(f"{scratch_dir}/append")
    assert stored.count() == 10
    assert sorted(r[0] for r in stored.select("epoch_id").distinct().collect()) == [0, 1]


def test_latest_and_history_snapshot_modes(spark, scratch_dir):
    # Two complete snapshots of five groups each.
    first = spark.createDataFrame([(i, 1) for i in range(5)], "k int, n long")
    second = spark.createDataFrame([(i, 2) for i in range(5)], "k int, n long")
    latest = snapshot_writer(f"{scratch_dir}/latest")
    history = epoch_append_writer(f"{scratch_dir}/history")
    for epoch, snap in enumerate((first, second)):
        latest(snap, epoch)
        history(snap, epoch)
    latest_rows = read_snapshot(spark, f"{scratch_dir}/latest")
    assert latest_rows.count() == 5 and latest_rows.where("n = 2").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/history").count() == 10


def test_null_user_group_is_kept_in_state_but_not_written(spark, scratch_dir):
    # Made-up records: one keyword post without a user, one with.
    import json
    rows = [(0, i, None, json.dumps(m).encode()) for i, m in enumerate([
        {"content": "AI one", "timestamp": "2026-03-02T10:00:00Z", "favourites": 0,
         "reblogs": 0},
        {"user_id": 7, "content": "AI two", "timestamp": "2026-03-02T10:00:00Z",
         "favourites": 0, "reblogs": 0}])]
    records = spark.createDataFrame(rows, "partition int, offset bigint, broker_ts timestamp, value binary")
    grouped = jobs.avg_length_stream(records)
    assert grouped.count() == 2
    jobs.avg_length_writer(f"{scratch_dir}/means")(grouped, 0)
    written = read_snapshot(spark, f"{scratch_dir}/means").collect()
    assert [(r["user_id"], r["avg_post_length"]) for r in written] == [("7", 6.0)]


def test_validation_router_splits_records(spark, sf001, scratch_dir):
    records = file_records(spark, sf001, "feed_messages.parquet")
    quarantine, parsed = f"{scratch_dir}/quarantine", f"{scratch_dir}/parsed"
    run_until_caught_up(records, jobs.ROUTER_QUERY, f"{scratch_dir}/cp",
                        jobs.validation_router(quarantine, parsed), "append")
    bad = spark.read.parquet(quarantine).drop("epoch_id")
    good = spark.read.parquet(parsed)
    assert _same(bad, feed.quarantine_bad_messages(spark, sf001))
    assert bad.count() + good.count() == feed_records(spark, sf001).count()
    assert good.join(bad, ["partition", "offset"]).count() == 0


@pytest.mark.parametrize("name", ["live_hourly_keyword_counts", "live_avg_post_length",
                                  "archive_keyword_posts"])
def test_registered_stream_replays_equal_batch(spark, sf001, name):
    from feedlens.plans import live
    posts = parse_records(feed_records(spark, sf001))
    batch = {
        "live_hourly_keyword_counts": lambda: feed.hourly_keyword_counts_of(posts),
        "live_avg_post_length": lambda: feed.avg_post_length_of(posts),
        "archive_keyword_posts": lambda: topic_keyword_rows(feed_records(spark, sf001)),
    }[name]()
    assert _same(getattr(live, name)(spark, sf001), batch)


def test_history_snapshots_grow_with_each_batch(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    stages = list(_split_topic(spark, sf001, f"{scratch_dir}/stages", 3))
    for stage in stages:
        _move_in(stage, source)
    sink = f"{scratch_dir}/history"
    records = file_records(spark, source, max_files_per_trigger=1)
    run_until_caught_up(jobs.hourly_counts_stream(records), "hourly_history",
                        f"{scratch_dir}/cp", jobs.window_counts_writer(sink, history=True),
                        "complete")
    history = spark.read.parquet(sink)
    epochs = sorted(r[0] for r in history.select("epoch_id").distinct().collect())
    assert len(epochs) == 3
    for i, epoch in enumerate(epochs):
        seen = spark.read.parquet(*stages[:i + 1])
        want = feed.hourly_keyword_counts_of(parse_records(seen))
        got = history.where(F.col("epoch_id") == epoch).drop("epoch_id")
        assert _same(got, want), epoch


def test_closed_windows_survive_a_restart(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    stages = list(_split_topic(spark, sf001, f"{scratch_dir}/stages", 3))
    sink = f"{scratch_dir}/closed"

    def run():
        records = file_records(spark, source, max_files_per_trigger=1)
        run_until_caught_up(jobs.closed_counts_stream(records), jobs.CLOSED_QUERY,
                            f"{scratch_dir}/cp",
                            epoch_append_writer(sink, jobs.WINDOW_COUNTS_SINK), "append")

    _move_in(stages[0], source)
    _move_in(stages[1], source)
    run()
    first = spark.read.parquet(sink).count()
    _move_in(stages[2], source)  # more records arrive while the job is stopped
    run()
    written = spark.read.parquet(sink)
    assert written.count() >= first
    assert written.groupBy("window_start").count().where("count > 1").count() == 0
    exact = feed.closed_hourly_counts_of(feed.parsed_posts(spark, sf001))
    joined = written.join(exact.withColumnRenamed("count", "exact"),
                          ["window_start", "window_end"])
    assert joined.count() == written.count()
    assert joined.where(F.col("count") > F.col("exact")).count() == 0
