"""The streaming jobs run over a stored topic table, as a replay or backfill.

Each function reads the ``feed_messages`` table as a file stream, runs the
named query until it has caught up (``availableNow``) with checkpoints and
sink tables in a fresh folder below the shared root, and returns the sink
table as written. The result over the whole topic equals the batch report of
the same name, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.config import is_folder, new_work_dir, path_exists, table_path
from feedlens.functions.time import hour_start
from feedlens.operators.posts import parse_records
from feedlens.plans.sentiment import trained_model
from feedlens.plans.statuses import message_columns
from feedlens.schemas import FEED_SCHEMA, STATUS_SCHEMA
from feedlens.sources.feed import file_records, table_folder_and_glob
from feedlens.sources.tables import FEED, STATUSES
from feedlens.streaming import jobs
from feedlens.streaming.publish import folder_topic_writer, start_publisher
from feedlens.streaming.runner import await_queries, run_until_caught_up
from feedlens.streaming.sinks import epoch_append_writer, read_snapshot

ARCHIVE_COLUMNS = ("src_partition", "src_offset", "user_id", "content", "posted_at",
                   "favourites", "reblogs", "hashtags")


REPLAY_COLUMNS = ("window_start timestamp, published bigint, counted bigint, archived bigint,"
                  " scored bigint")


def table_stream(spark: SparkSession, base: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files."""
    table = table_path(base, name)
    folder, glob = (table, None) if is_folder(spark, table) else table_folder_and_glob(table)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_stream(spark: SparkSession, base: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic table as a stream, whether it is stored as one file or a folder."""
    table = table_path(base, FEED)
    folder, glob = (table, None) if is_folder(spark, table) else table_folder_and_glob(table)
    return file_records(spark, folder, glob, max_files_per_trigger)


def _run(stream: DataFrame, name: str, writer, mode: str, work: str) -> None:
    run_until_caught_up(stream, name, f"{work}/checkpoints", writer, mode)


def live_hourly_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly keyword counts kept as the latest complete snapshot."""
    work = new_work_dir(spark, "live_hourly_keyword_counts")
    sink = f"{work}/window_counts"
    _run(jobs.hourly_counts_stream(topic_stream(spark, base)), jobs.HOURLY_QUERY,
         jobs.window_counts_writer(sink), "complete", work)
    return read_snapshot(spark, sink, jobs.WINDOW_COUNTS_SINK)


def live_avg_post_length(spark: SparkSession, base: str) -> DataFrame:
    """Mean keyword-post length per user kept as the latest complete snapshot."""
    work = new_work_dir(spark, "live_avg_post_length")
    sink = f"{work}/avg_post_length"
    _run(jobs.avg_length_stream(topic_stream(spark, base)), jobs.AVG_LENGTH_QUERY,
         jobs.avg_length_writer(sink), "complete", work)
    return read_snapshot(spark, sink, jobs.AVG_LENGTH_SINK)


def live_snapshot_history(spark: SparkSession, base: str) -> DataFrame:
    """Every complete snapshot of the hourly counts, tagged with its epoch
    (the user means are kept the same way, in their own history table)."""
    work = new_work_dir(spark, "live_snapshot_history")
    stream = topic_stream(spark, base)
    _run(jobs.hourly_counts_stream(stream), jobs.HOURLY_QUERY + "_history",
         jobs.window_counts_writer(f"{work}/window_counts_history", history=True),
         "complete", work)
    _run(jobs.avg_length_stream(stream), jobs.AVG_LENGTH_QUERY + "_history",
         jobs.avg_length_writer(f"{work}/avg_post_length_history", history=True),
         "complete", work)
    return _read_appended(
        spark, f"{work}/window_counts_history",
        ("epoch_id", "window_start", "window_end", "count"),
        "epoch_id bigint, window_start timestamp, window_end timestamp, count bigint")


def closed_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly keyword counts written once per window after a 1 h lateness
    allowance closes it (append mode with a watermark)."""
    work = new_work_dir(spark, "closed_hourly_counts")
    sink = f"{work}/closed_counts"
    _run(jobs.closed_counts_stream(topic_stream(spark, base)), jobs.CLOSED_QUERY,
         epoch_append_writer(sink, jobs.WINDOW_COUNTS_SINK), "append", work)
    return _read_appended(spark, sink, ("window_start", "window_end", "count"),
                          "window_start timestamp, window_end timestamp, count bigint")


def archive_keyword_posts(spark: SparkSession, base: str) -> DataFrame:
    """The keyword archive as the streaming archive query writes it."""
    work = new_work_dir(spark, "archive_keyword_posts")
    sink = f"{work}/archive"
    _run(jobs.archive_stream(topic_stream(spark, base)), jobs.ARCHIVE_QUERY,
         epoch_append_writer(sink), "append", work)
    return _read_appended(
        spark, sink, ARCHIVE_COLUMNS,
        "src_partition int, src_offset bigint, user_id string, content string, "
        "posted_at timestamp, favourites bigint, reblogs bigint, hashtags array<string>")


def live_sentiment_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Keyword records scored as they arrive by the saved corpus model."""
    model = trained_model(spark, base)
    work = new_work_dir(spark, "live_sentiment_scoring")
    sink = f"{work}/scores"
    _run(jobs.scoring_stream(topic_stream(spark, base), model), jobs.SCORING_QUERY,
         epoch_append_writer(sink), "append", work)
    return _read_appended(
        spark, sink, ("partition", "offset", "user_id", "event_ts", "prediction"),
        "partition int, offset bigint, user_id string, event_ts timestamp, prediction int")


def full_stack_replay(spark: SparkSession, base: str, work: str | None = None,
                      writers: jobs.Writers = jobs.NO_WRITERS,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole stack over the polled timeline, reconciled hour by hour.

    The statuses are published to a topic as a stream; counts, mean lengths, archive and
    scores each read that topic as a named query with a checkpoint of its own. Run again
    with the same ``work`` folder, every query continues where it stopped. ``writers``
    replace the folder tables as sinks; what they take is not in the folder tables read here.
    """
    work = work or new_work_dir(spark, "full_stack_replay")
    topic, checkpoints = f"{work}/topic", f"{work}/checkpoints"
    statuses = table_stream(spark, base, STATUSES, STATUS_SCHEMA, max_files_per_trigger)
    await_queries(spark, [start_publisher(statuses.select(*message_columns()), "publisher",
                                          checkpoints, folder_topic_writer(topic),
                                          available_now=True)])
    if not path_exists(spark, topic):
        return spark.createDataFrame([], REPLAY_COLUMNS)
    records = file_records(spark, topic, max_files_per_trigger=max_files_per_trigger)
    common = {"available_now": True, "writers": writers}
    await_queries(spark, [
        *jobs.start_live_aggregates(records, work, checkpoints, **common),
        jobs.start_keyword_archive(records, f"{work}/archive", checkpoints, **common),
        jobs.start_live_scoring(records, trained_model(spark, base), f"{work}/scores",
                                checkpoints, **common)])

    def per_hour(rows: DataFrame, time: str, name: str) -> DataFrame:
        return (rows.where(F.col(time).isNotNull())
                .groupBy(hour_start(F.col(time)).alias("window_start"))
                .agg(F.count(F.lit(1)).alias(name)))

    hours = per_hour(parse_records(spark.read.schema(FEED_SCHEMA).parquet(topic)), "event_ts", "published")
    counted = read_snapshot(spark, f"{work}/window_counts", jobs.WINDOW_COUNTS_SINK).select(
        "window_start", F.col("count").alias("counted"))
    archived = per_hour(_read_appended(spark, f"{work}/archive", ("posted_at",),
                                       "posted_at timestamp"), "posted_at", "archived")
    scored = per_hour(_read_appended(spark, f"{work}/scores", ("event_ts",),
                                     "event_ts timestamp"), "event_ts", "scored")
    for sink in (counted, archived, scored):
        hours = hours.join(sink, "window_start", "left")
    return hours.select("window_start", "published", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("counted", "archived", "scored")])


def _read_appended(spark: SparkSession, path: str, columns, ddl: str) -> DataFrame:
    """An epoch-partitioned sink table with its declared columns; empty if no
    epoch wrote a row."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path).select(*columns)
