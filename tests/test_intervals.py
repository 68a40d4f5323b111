"""Joining positions with ranges, and the commit-log reports built on it."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators.intervals import join_ranges, ranges_of
from feedlens.plans import archive, commits


def test_range_join_equals_comparing_all(spark):
    ranges = [("a", 1, 0, 10), ("a", 1, 5, 25), ("a", 1, 5, 25), ("a", 2, 24, 24), ("b", 3, 7, 100)]
    log = spark.createDataFrame(ranges, "part string, epoch int, start long, stop long")
    points = [(part, p) for part in "abc" for p in range(0, 130, 3)]
    found = join_ranges(spark.createDataFrame(points, "part string, position long"), "position",
                        ranges_of(log, ["part", "epoch"], "start", "stop"), ["part"], block=8)
    expected = {(part, e, p) for part, p in points for q, e, s, t in ranges if part == q and s <= p < t}
    rows = [(r["part"], r["epoch"], r["position"]) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_audit_finds_lost_repeated_and_stray_records(spark, scratch_dir):
    """Made-up topic of ten records, the odd ones with the keyword."""
    at = dt.datetime(2026, 3, 1, 12)
    post = lambda i: json.dumps({"user_id": 1, "content": "AI" if i % 2 else "tea", "favourites": 0,
                                 "reblogs": 0, "timestamp": f"2026-03-01T1{i}:30:00Z"}).encode()
    tables = {
        "feed_messages": ([(i, 0, "t", at, post(i)) for i in range(10)], schemas.FEED_SCHEMA),
        "stream_commits": ([("keyword_archive", 0, 1, 0, 4, "committed", at),
                            ("keyword_archive", 0, 1, 0, 4, "committed", at),
                            ("keyword_archive", 0, 2, 4, 8, "committed", at),
                            ("keyword_archive", 0, 3, 8, 10, "started", at),
                            ("avg_length", 0, 1, 0, 2, "started", at)], schemas.COMMIT_LOG_SCHEMA),
        "archived_posts": ([(o, 0, e, "1", "AI", at, 0, 0, None, at)
                            for o, e in ((1, 1), (1, 1), (2, 1), (9, 1), (5, 2))],
                           schemas.ARCHIVE_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = archive.archive_completeness_audit(spark, scratch_dir, f"{scratch_dir}/repair")
    assert {tuple(r) for r in found.collect()} == {
        (0, 1, True, 2, 1, 3, 1, 2), (0, 2, True, 2, 1, 1, 0, 0), (0, 3, False, 1, 0, 0, 0, 0)}
    repair = spark.read.parquet(f"{scratch_dir}/repair")
    assert {(r["src_offset"], r["epoch_id"]) for r in repair.collect()} == {(3, 1), (7, 2)}

    lag = {r["query_name"]: r for r in commits.consumer_lag_by_time(spark, scratch_dir).collect()}
    assert lag["avg_length"]["watermark"] is None and lag["avg_length"]["stalled_windows"] == 4
    assert lag["keyword_archive"]["lag_seconds"] == 3 * 3600
    assert lag["keyword_archive"]["stalled_windows"] == 1
    again = spark.read.parquet(f"{scratch_dir}/stream_commits.parquet")
    repeated = archive.logged_epochs(again.union(again)).select("epoch_id", F.size("ranges"))
    assert {tuple(r) for r in repeated.collect()} == {(1, 1), (2, 1), (3, 1)}
