"""Checks of the streaming queries' micro-batch log (``stream_commits``).

Every named query logs, per topic partition, the offset range of each
micro-batch: ``started`` when it begins, ``committed`` when its output is
safely written. These reports find gaps and replays, measure lag and say where
a restart must resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.functions.time import hour_start
from feedlens.operators import posts as ops
from feedlens.operators.intervals import join_ranges, ranges_of
from feedlens.operators.sequence import with_previous
from feedlens.sources.tables import commit_log, feed_records

ENTRY = ("query_name", "src_partition", "epoch_id", "start_offset", "end_offset",
         "status")
# Epochs per window group when chaining a partition's log.
EPOCH_BLOCK = 1024


def log_entries(commits: DataFrame) -> DataFrame:
    """Distinct log entries with how often each was logged."""
    return commits.groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("logged"))


def stream_commit_gaps(spark: SparkSession, base: str) -> DataFrame:
    """One row per problem: ``replayed``, ``conflict``, ``gap`` or ``overlap``.

    The gap check compares each epoch's smallest start with the end offset of
    the nearest smaller epoch. The previous epoch is found per block of
    ``EPOCH_BLOCK`` epochs, so no task sorts a long-running query's whole log.
    """
    entries = log_entries(commit_log(spark, base))
    null_long = F.lit(None).cast("long")
    replayed = entries.where(F.col("logged") > 1).select(
        "query_name", "src_partition", "epoch_id", F.lit("replayed").alias("kind"),
        null_long.alias("expected_offset"), null_long.alias("actual_offset"))
    epochs = (entries.groupBy("query_name", "src_partition", "epoch_id")
              .agg(F.count_distinct("start_offset", "end_offset").alias("ranges"),
                   F.min("start_offset").alias("start"),
                   F.max("end_offset").alias("end")))
    conflict = epochs.where(F.col("ranges") > 1).select(
        "query_name", "src_partition", "epoch_id", F.lit("conflict").alias("kind"),
        null_long.alias("expected_offset"), null_long.alias("actual_offset"))
    chained = with_previous(epochs, ["query_name", "src_partition"], "epoch_id",
                            F.floor(F.col("epoch_id") / EPOCH_BLOCK), ["end"]
                            ).withColumnRenamed("prev_end", "expected_offset")
    breaks = (chained.where(F.col("expected_offset").isNotNull()
                            & (F.col("start") != F.col("expected_offset")))
              .select("query_name", "src_partition", "epoch_id",
                      F.when(F.col("start") > F.col("expected_offset"), F.lit("gap"))
                      .otherwise(F.lit("overlap")).alias("kind"),
                      "expected_offset", F.col("start").alias("actual_offset")))
    return replayed.unionByName(conflict).unionByName(breaks)


def restart_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per query and partition: the resume offset, the next epoch and the
    offsets of the open (started, uncommitted) batch to run again."""
    return restart_plan_of(commit_log(spark, base))


def restart_plan_of(commits: DataFrame) -> DataFrame:
    entries = log_entries(commits)
    committed = F.col("status") == "committed"
    plan = (entries.groupBy("query_name", "src_partition")
            .agg(F.max(F.when(committed, F.col("end_offset"))).alias("_done_to"),
                 F.min("start_offset").alias("_first"),
                 F.max(F.when(committed, F.col("epoch_id"))).alias("_last_epoch"),
                 F.min("epoch_id").alias("_first_epoch"))
            .select("query_name", "src_partition",
                    F.coalesce("_done_to", "_first").alias("resume_offset"),
                    F.coalesce(F.col("_last_epoch") + 1, F.col("_first_epoch"))
                    .alias("next_epoch")))
    started = (entries.where(F.col("status") == "started")
               .groupBy("query_name", "src_partition", "epoch_id")
               .agg(F.min("start_offset").alias("replay_start"),
                    F.max("end_offset").alias("replay_end"))
               .withColumnRenamed("epoch_id", "next_epoch"))
    return plan.join(started, ["query_name", "src_partition", "next_epoch"], "left").select(
        "query_name", "src_partition", "resume_offset", "next_epoch",
        "replay_start", "replay_end")


def with_each_query(partitions: DataFrame, queries: DataFrame) -> DataFrame:
    """Every partition row once per query name.

    The names, one per streaming query that keeps a log, are a scalar subquery.
    """
    names = queries.agg(F.collect_set(F.struct("query_name"))).scalar()
    return (partitions.withColumn("_names", names)
            .select(*partitions.columns, F.explode("_names").alias("_name"))
            .select(*partitions.columns, "_name.query_name"))


def consumer_lag_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """How far each query's committed position trails the topic, per partition.

    Topic statistics are one aggregation over the records; the broker time of
    the last committed record is a lookup join on (partition, offset) whose
    small side has one row per query and partition.
    """
    records = feed_records(spark, base).select("partition", "offset", "broker_ts")
    commits = commit_log(spark, base)
    topic = records.groupBy("partition").agg(
        (F.max("offset") + 1).alias("latest_offset"),
        F.count(F.lit(1)).alias("records"),
        F.max("broker_ts").alias("newest_ts"))
    pairs = with_each_query(topic, commits.select("query_name").distinct())
    committed = (commits.where(F.col("status") == "committed")
                 .groupBy("query_name", F.col("src_partition").alias("partition"))
                 .agg(F.max("end_offset").alias("committed_offset")))
    lagging = pairs.join(committed, ["query_name", "partition"], "left")
    wanted = (committed.select("partition", (F.col("committed_offset") - 1).alias("offset"))
              .distinct())
    last_done = (records.join(wanted, ["partition", "offset"])
                 .select("partition", F.col("offset").alias("_last"),
                         F.col("broker_ts").alias("_last_ts")))
    joined = lagging.join(
        last_done,
        (lagging["partition"] == last_done["partition"])
        & (lagging["committed_offset"] - 1 == last_done["_last"]), "left")
    lag_seconds = (F.unix_micros("newest_ts") - F.unix_micros("_last_ts")) / F.lit(1e6)
    return joined.select(
        "query_name", lagging["partition"], "latest_offset", "committed_offset",
        F.coalesce(F.col("latest_offset") - F.col("committed_offset"),
                   F.col("records")).alias("lag_records"),
        lag_seconds.alias("lag_seconds"))


def consumer_lag_by_time(spark: SparkSession, base: str, lateness_hours: int = 1) -> DataFrame:
    """How far each query's event-time watermark trails the newest event of the topic.

    The watermark is the newest keyword post in a committed offset range of the query,
    less the lateness allowance. A window is stalled if it holds a keyword post and would
    be closed had the query read the whole topic, but is still open. Repeated log rows
    give the same ranges and change nothing.
    """
    allowance = F.expr(f"INTERVAL {lateness_hours} HOURS")
    posts = saved(ops.parse_records(feed_records(spark, base)).where("event_ts is not null").select(
        F.col("partition").alias("src_partition"), "offset", "event_ts",
        ops.content_has().alias("keyword")))
    log = commit_log(spark, base)
    ranges = ranges_of(log.where(F.col("status") == "committed"),
                       ["query_name", "src_partition", "epoch_id"], "start_offset", "end_offset")
    reached = (join_ranges(posts.where("keyword"), "offset", ranges, ["src_partition"])
               .groupBy("query_name").agg((F.max("event_ts") - allowance).alias("watermark")))
    newest = posts.agg(F.max("event_ts").alias("newest_event_time"))
    queries = (log.select("query_name").distinct().join(reached, "query_name", "left")
               .withColumn("newest_event_time", newest.scalar()))

    hours = posts.where("keyword").select(hour_start(F.col("event_ts")).alias("hour")).distinct()
    end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    open_until = F.coalesce(end > F.col("watermark"), F.lit(True))
    stalled = (with_each_query(hours, log.select("query_name").distinct()).join(queries, "query_name")
               .where(open_until & (end <= F.col("newest_event_time") - allowance))
               .groupBy("query_name").agg(F.count(F.lit(1)).alias("stalled_windows")))
    lag = (F.unix_micros("newest_event_time") - F.unix_micros("watermark")) / F.lit(1e6)
    return queries.join(stalled, "query_name", "left").select(
        "query_name", "watermark", "newest_event_time", lag.alias("lag_seconds"),
        F.coalesce("stalled_windows", F.lit(0)).cast("long").alias("stalled_windows"))


# The reports of this module, by name.
REPORTS = (
    "stream_commit_gaps",
    "consumer_lag_by_partition",
    "restart_plan",
    "consumer_lag_by_time",
)
