"""The streaming jobs: live aggregates, closed windows, the keyword archive,
live scoring and validation routing.

Each ``*_stream`` function turns a stream of topic records into the stream a
query writes; it is built from the same operators as the batch reports, so the
final result over a whole topic equals the batch report. The ``start_*``
functions attach the idempotent sinks and start named queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions import posts as P
from feedlens.functions.pinning import computed_once
from feedlens.operators import posts as ops
from feedlens.plans.archive import topic_keyword_rows
from feedlens.plans.feed import avg_post_length_of, hourly_keyword_counts_of
from feedlens.plans.sentiment import scored_posts
from feedlens.schemas import AVG_LENGTH_SINK, WINDOW_COUNTS_SINK
from feedlens.streaming.runner import start_query
from feedlens.streaming.sinks import (
    BatchWriter, epoch_append_writer, jdbc_epoch_append_writer, jdbc_snapshot_writer,
    snapshot_writer, with_console,
)

HOURLY_QUERY = "hourly_counts"
AVG_LENGTH_QUERY = "avg_length"
CLOSED_QUERY = "closed_hourly_counts"
ARCHIVE_QUERY = "keyword_archive"
SCORING_QUERY = "live_sentiment"
ROUTER_QUERY = "validation_router"
DEDUP_QUERY = "deduplicated_posts"

# Where the named queries write instead of their folder tables.
Writers = Mapping[str, BatchWriter]
NO_WRITERS: Writers = {}


# --- stream transforms ------------------------------------------------------

def hourly_counts_stream(records: DataFrame, keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword records per UTC hour, for complete output mode (no lateness
    limit: every late record still updates its window)."""
    return hourly_keyword_counts_of(ops.parse_records(records), keyword)


def avg_length_stream(records: DataFrame, keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Mean keyword-post length per user, null user as a group of its own."""
    return avg_post_length_of(ops.parse_records(records), keyword, keep_null_user=True)


def closed_counts_stream(records: DataFrame, lateness: str = "1 hour",
                         keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Hourly keyword counts for append mode: a window is emitted once, when the
    watermark (largest keyword-post time seen minus ``lateness``) passes its
    end, and its state is dropped then."""
    posts = ops.keyword_posts(ops.parse_records(records), keyword)
    return (posts.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def deduplicated_posts_stream(records: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Posts with the producer's resent copies removed as they arrive.

    A post is (user_id, event time, content); a copy arriving within
    ``lateness`` of the newest event time seen is dropped, and the state of a
    post is released once the watermark passes it, so state stays bounded.
    Posts missing any key field are dropped.
    """
    posts = ops.identified_posts(ops.parse_records(records))
    return (posts.withWatermark("event_ts", lateness)
            .dropDuplicatesWithinWatermark(list(ops.POST_KEY)))


def archive_stream(records: DataFrame, keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword records in archive layout (stateless)."""
    return topic_keyword_rows(records, keyword)


def scoring_stream(records: DataFrame, model: PipelineModel,
                   keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword records scored by ``model`` as they arrive (stateless)."""
    posts = ops.keyword_posts(ops.parse_records(records), keyword)
    return scored_posts(model, posts).select(
        "partition", "offset", "user_id", "event_ts", "prediction")


# --- sinks of the jobs ---------------------------------------------------------

def drop_null_users(df: DataFrame) -> DataFrame:
    """The sink's user column is NOT NULL; the null-user group stays in the
    stream's state but is not written."""
    return df.where(F.col("user_id").isNotNull())


def window_counts_writer(path: str, history: bool = False) -> BatchWriter:
    if history:
        return epoch_append_writer(path, WINDOW_COUNTS_SINK)
    return snapshot_writer(path, WINDOW_COUNTS_SINK)


def avg_length_writer(path: str, history: bool = False) -> BatchWriter:
    if history:
        return epoch_append_writer(path, AVG_LENGTH_SINK, keep=drop_null_users)
    return snapshot_writer(path, AVG_LENGTH_SINK, keep=drop_null_users)


def validation_router(quarantine_path: str, parsed_path: str) -> BatchWriter:
    """Write failing records (with reason and text) to the quarantine table
    and the valid ones, parsed, to the posts table; both per epoch."""
    def route(batch: DataFrame, epoch_id: int) -> None:
        staged = batch.select("*", computed_once(P.post_variant(F.col("value"))).alias("_post"))
        checked = staged.select(
            *batch.columns, "_post",
            P.validation_reason(F.col("value"), F.col("_post")).alias("reason")).persist()
        try:
            bad = checked.where(F.col("reason") != "ok").select(
                "partition", "offset", "reason",
                F.when(P.is_utf8(F.col("value")), P.value_text(F.col("value")))
                .alias("value_text"))
            good = checked.where(F.col("reason") == "ok").select(
                "partition", "offset", "broker_ts", *P.post_fields(F.col("_post")))
            epoch_append_writer(quarantine_path)(bad, epoch_id)
            epoch_append_writer(parsed_path)(good, epoch_id)
        finally:
            checked.unpersist()
    return route


def jdbc_writers(url: str, properties: dict[str, str], prefix: str = "") -> Writers:
    """Database tables as sinks: counts and lengths as snapshots, archive and scores appended.

    Tags are stored as JSON text, as databases lack a common array type.
    """
    position = ("src_partition", "src_offset")
    archive = jdbc_epoch_append_writer(url, f"{prefix}archive", properties, position)
    return {
        HOURLY_QUERY: jdbc_snapshot_writer(url, f"{prefix}window_counts", properties,
                                           WINDOW_COUNTS_SINK),
        AVG_LENGTH_QUERY: jdbc_snapshot_writer(url, f"{prefix}avg_post_length", properties,
                                               AVG_LENGTH_SINK, keep=drop_null_users),
        ARCHIVE_QUERY: lambda batch, epoch_id: archive(
            batch.withColumn("hashtags", F.to_json("hashtags")), epoch_id),
        SCORING_QUERY: jdbc_epoch_append_writer(url, f"{prefix}scores", properties,
                                                ("partition", "offset")),
    }


# --- starting the jobs ---------------------------------------------------------

def start_live_aggregates(records: DataFrame, sink_root: str, checkpoint_root: str,
                          history: bool = False, available_now: bool = False,
                          processing_time: str | None = None, writers: Writers = NO_WRITERS,
                          console: bool = False) -> list[StreamingQuery]:
    """The two live aggregates as two named complete-mode queries.

    With ``history`` every snapshot is appended per micro-batch instead of
    replacing the table; with ``console`` it is printed as well.
    """
    suffix = "_history" if history else ""

    def writer(name: str, default: BatchWriter) -> BatchWriter:
        chosen = writers.get(name, default)
        return with_console(chosen, name) if console else chosen

    hourly = start_query(hourly_counts_stream(records), HOURLY_QUERY + suffix,
                         checkpoint_root,
                         writer(HOURLY_QUERY, window_counts_writer(
                             f"{sink_root}/window_counts{suffix}", history)),
                         "complete", processing_time, available_now)
    means = start_query(avg_length_stream(records), AVG_LENGTH_QUERY + suffix,
                        checkpoint_root,
                        writer(AVG_LENGTH_QUERY, avg_length_writer(
                            f"{sink_root}/avg_post_length{suffix}", history)),
                        "complete", processing_time, available_now)
    return [hourly, means]


def start_closed_counts(records: DataFrame, sink_path: str, checkpoint_root: str,
                        lateness: str = "1 hour", available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    return start_query(closed_counts_stream(records, lateness), CLOSED_QUERY,
                       checkpoint_root, epoch_append_writer(sink_path, WINDOW_COUNTS_SINK),
                       "append", processing_time, available_now)


def start_keyword_archive(records: DataFrame, sink_path: str, checkpoint_root: str,
                          available_now: bool = False, processing_time: str | None = None,
                          writers: Writers = NO_WRITERS) -> StreamingQuery:
    return start_query(archive_stream(records), ARCHIVE_QUERY, checkpoint_root,
                       writers.get(ARCHIVE_QUERY, epoch_append_writer(sink_path)), "append", processing_time,
                       available_now)


def start_live_scoring(records: DataFrame, model: PipelineModel, sink_path: str,
                       checkpoint_root: str, available_now: bool = False,
                       processing_time: str | None = None,
                       writers: Writers = NO_WRITERS) -> StreamingQuery:
    """Score keyword records with a model loaded once, before the query starts."""
    return start_query(scoring_stream(records, model), SCORING_QUERY, checkpoint_root,
                       writers.get(SCORING_QUERY, epoch_append_writer(sink_path)), "append", processing_time,
                       available_now)


def start_validation_router(records: DataFrame, quarantine_path: str, parsed_path: str,
                            checkpoint_root: str, available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    return start_query(records, ROUTER_QUERY, checkpoint_root,
                       validation_router(quarantine_path, parsed_path), "append",
                       processing_time, available_now)
