"""Polled-timeline jobs and the archive jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedlens.plans import archive, statuses
from feedlens.schemas import POST_SCHEMA
from feedlens.sources.tables import archived_posts, timeline_statuses


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_value_decodes_to_its_columns(spark, sf001):
    msgs = statuses.publish_status_messages(spark, sf001)
    assert msgs.count() == timeline_statuses(spark, sf001).count()
    decoded = msgs.select("*", F.from_json("value", POST_SCHEMA).alias("m"))
    mismatched = decoded.where(
        ~((F.col("m.user_id") == F.col("user_id")) & (F.col("m.content") == F.col("content"))
          & (F.col("m.timestamp") == F.col("timestamp"))
          & (F.col("m.favourites") == F.col("favourites"))
          & (F.col("m.reblogs") == F.col("reblogs"))
          & (F.col("m.hashtags") == F.col("hashtags"))))
    assert mismatched.count() == 0
    keys = msgs.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert {tuple(sorted(r["k"])) for r in keys} == {tuple(sorted(POST_SCHEMA.fieldNames()))}
    assert msgs.where(~F.col("timestamp").rlike(
        r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$")).count() == 0


def _state_of(raw):
    return statuses.status_state_of(statuses.one_row_per_poll(raw))


def test_status_state_is_order_and_batch_independent(spark, sf001):
    polls = timeline_statuses(spark, sf001)
    keys = statuses.poll_keys(polls)
    whole = statuses.latest_status_state(spark, sf001)
    cut = polls.agg(F.expr("percentile_approx(unix_micros(polled_at), 0.5)")).first()[0]
    early = polls.where(F.unix_micros("polled_at") <= cut)
    late = polls.where(F.unix_micros("polled_at") > cut)
    forward = statuses.merge_status_state(_state_of(early), _state_of(late))
    backward = statuses.merge_status_state(_state_of(late), _state_of(early))
    # a batch delivered twice changes nothing either
    twice = statuses.merge_status_state(forward, _state_of(late))
    for state in (forward, backward, twice):
        assert _same(statuses.finish_state(state, keys), whole)


def test_upsert_table_versions(spark, sf001, scratch_dir):
    polls = timeline_statuses(spark, sf001)
    cut = polls.agg(F.expr("percentile_approx(unix_micros(polled_at), 0.5)")).first()[0]
    v1 = f"{scratch_dir}/state-v1"
    statuses.upsert_status_table(spark, polls.where(F.unix_micros("polled_at") <= cut),
                                 f"{scratch_dir}/none", v1)
    v2 = f"{scratch_dir}/state-v2"
    table = statuses.upsert_status_table(
        spark, polls.where(F.unix_micros("polled_at") > cut), v1, v2)
    assert _same(table, statuses.latest_status_state(spark, sf001))
    # polls delivered again leave the table as it was
    v3 = f"{scratch_dir}/state-v3"
    again = statuses.upsert_status_table(spark, polls, v2, v3)
    assert _same(again, table)


def test_export_by_day_rewrites_only_given_days(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/export"
    rows = archived_posts(spark, sf001)
    archive.export_by_day(rows, folder)
    days = sorted(d for d in os.listdir(folder) if d.startswith("day="))
    first_day = days[0]
    before = {d: sorted(os.listdir(f"{folder}/{d}")) for d in days}
    # rewrite a single day: only its folder changes
    one_day = rows.where(F.to_date(F.col("posted_at")) == F.lit(first_day[4:]).cast("date"))
    archive.export_by_day(one_day, folder)
    after = {d: sorted(os.listdir(f"{folder}/{d}")) for d in days}
    assert after[first_day] != before[first_day]
    assert all(after[d] == before[d] for d in days if d != first_day)
    exported = archive.read_export(spark, folder)
    assert exported.count() == archive.latest_stored(rows).count()


def test_merge_is_idempotent(spark, sf001):
    merged = archive.archive_merge_prior(spark, sf001)
    key_count = merged.select("src_partition", "src_offset").distinct().count()
    assert merged.count() == key_count
    stored = merged.withColumn("epoch_id", F.lit(0).cast("long")).withColumn(
        "written_at", F.current_timestamp())
    again = archive.merge_into_archive(
        stored, archive.topic_keyword_rows(archive.feed_records(spark, sf001)))
    assert _same(again, merged)


def test_previous_row_across_buckets(spark):
    from feedlens.operators.sequence import with_previous
    # Made-up sequences: key "a" spans three buckets with a gap, key "b" one row.
    rows = [("a", t, f"v{t}") for t in (1, 2, 5, 6, 7, 30, 31)] + [("b", 4, "w")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {(r["k"], r["t"]): r["prev_v"] for r in
           with_previous(df, ["k"], "t", F.floor(F.col("t") / 5), ["v"]).collect()}
    assert got == {("a", 1): None, ("a", 2): "v1", ("a", 5): "v2", ("a", 6): "v5",
                   ("a", 7): "v6", ("a", 30): "v7", ("a", 31): "v30", ("b", 4): None}


def test_merged_archive_versions_are_equal(spark, sf001, scratch_dir):
    first = archive.write_merged_archive(spark, sf001, f"{scratch_dir}/v1")
    second = archive.write_merged_archive(spark, sf001, f"{scratch_dir}/v2")
    assert _same(first, second)
    assert first.count() == first.select("src_partition", "src_offset").distinct().count()


def test_streaming_status_upserts(spark, sf001, scratch_dir):
    from feedlens.streaming.runner import run_until_caught_up
    polls = timeline_statuses(spark, sf001)
    cut = polls.agg(F.expr("percentile_approx(unix_micros(polled_at), 0.5)")).first()[0]
    source = f"{scratch_dir}/polls"
    polls.where(F.unix_micros("polled_at") <= cut).write.parquet(f"{source}/a")
    polls.where(F.unix_micros("polled_at") > cut).write.parquet(f"{source}/b")
    polls.where(F.unix_micros("polled_at") > cut).write.parquet(f"{source}/c")  # resent polls
    stream = (spark.readStream.schema(polls.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(source))
    root = f"{scratch_dir}/table"
    writer = statuses.status_table_writer(root)
    run_until_caught_up(stream, "status_upserts", f"{scratch_dir}/cp", writer, "append")
    table = statuses.read_status_table(spark, root)
    assert _same(table, statuses.latest_status_state(spark, sf001))
    # replay the last epoch with the same input: the table is unchanged
    before = sorted(map(tuple, table.collect()))
    writer(spark.read.parquet(f"{source}/c"), statuses.latest_version(spark, root))
    assert sorted(map(tuple, statuses.read_status_table(spark, root).collect())) == before


def test_status_table_rewrites_touched_parts_only(spark, sf001, scratch_dir):
    polls = timeline_statuses(spark, sf001)
    root = f"{scratch_dir}/parts"
    write = statuses.status_table_writer(root, parts=8)
    write(polls, 0)
    one = polls.where(F.col("status_id") == polls.agg(F.min("status_id")).first()[0])
    later = one.withColumn("polled_at", F.col("polled_at") + F.expr("INTERVAL 90 DAYS"))
    write(later, 1)
    versions = {r["part"]: r["version"] for r in statuses.newest_parts(spark, root).collect()}
    assert len(versions) == 8 and sorted(versions.values()) == [0] * 7 + [1]
    want = statuses.status_state_of(statuses.one_row_per_poll(polls.unionByName(later)))
    got = statuses.read_status_table(spark, root)
    want = want.select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
