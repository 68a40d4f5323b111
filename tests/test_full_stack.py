"""The whole stack over the timeline, and jobs that write to other sinks than folders."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from feedlens.plans import live
from feedlens.sources.tables import timeline_statuses
from feedlens.streaming import jobs
from feedlens.streaming.runner import await_queries


def reconciled(found):
    return sorted(tuple(r) for r in found.collect())


def test_all_sinks_agree_after_a_stop_and_new_input(spark, sf0001, scratch_dir):
    """The timeline arrives in two parts; every query continues from its checkpoint."""
    statuses = timeline_statuses(spark, sf0001)
    base, work = f"{scratch_dir}/base", f"{scratch_dir}/work"
    spark.read.parquet(f"{sf0001}/sentiment_corpus.parquet").write.parquet(
        f"{base}/sentiment_corpus.parquet")
    whole = statuses.count()
    early = F.col("status_id") % 3 == 0
    statuses.where(early).write.parquet(f"{base}/timeline_statuses.parquet")
    first = reconciled(live.full_stack_replay(spark, base, work))
    assert first == reconciled(live.full_stack_replay(spark, base, work))
    statuses.where(~early).write.mode("append").parquet(f"{base}/timeline_statuses.parquet")
    rows = reconciled(live.full_stack_replay(spark, base, work, max_files_per_trigger=1))
    assert sum(r[1] for r in rows) == whole > sum(r[1] for r in first)
    assert all(counted == archived == scored for _, _, counted, archived, scored in rows)
    keyword = statuses.where(F.col("content").contains("AI")).count()
    assert sum(r[2] for r in rows) == keyword > 0


def test_jobs_write_through_given_writers(spark, sf0001, scratch_dir, capsys):
    """A stand-in for a database table that keeps rows by key and survives a replay."""
    tables, lock = {"snapshot": [], "archive": {}}, threading.Lock()

    def snapshot(batch, epoch_id):
        tables["snapshot"] = [tuple(r) for r in batch.collect()]

    def append(batch, epoch_id):
        for _ in range(2):  # the second time stands for a replayed micro-batch
            with lock:
                tables["archive"].update({(r["src_partition"], r["src_offset"]): r["content"]
                                          for r in batch.collect()})

    records = live.topic_stream(spark, sf0001)
    writers = {jobs.HOURLY_QUERY: snapshot, jobs.ARCHIVE_QUERY: append}
    started = jobs.start_live_aggregates(records, f"{scratch_dir}/sinks", f"{scratch_dir}/cp",
                                         available_now=True, writers=writers, console=True)
    started.append(jobs.start_keyword_archive(records, f"{scratch_dir}/sinks/archive",
                                              f"{scratch_dir}/cp", available_now=True, writers=writers))
    await_queries(spark, started)
    expected = live.live_hourly_keyword_counts(spark, sf0001)
    assert sorted(tables["snapshot"]) == reconciled(expected)
    assert len(tables["archive"]) == live.archive_keyword_posts(spark, sf0001).count()
    printed = capsys.readouterr().out
    assert "hourly_counts, micro-batch 0" in printed and "|window_start" in printed
