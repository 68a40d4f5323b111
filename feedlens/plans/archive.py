"""The keyword archive: merge, export, resume and duplicate checks.

Archive rows carry their source position (src_partition, src_offset), which
identifies a topic record; every job here keys on it. When stored copies of a
record differ, the one written last (then by the larger epoch) is the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, StructField, StructType

from feedlens.config import new_work_dir, saved
from feedlens.functions.time import utc_day
from feedlens.operators import posts as ops
from feedlens.operators.intervals import in_ranges, join_ranges, ranges_of
from feedlens.plans.commits import restart_plan_of
from feedlens.schemas import ARCHIVE_SCHEMA
from feedlens.sources.tables import archived_posts, commit_log, feed_records

KEY = ("src_partition", "src_offset")
POST_COLUMNS = ("user_id", "content", "posted_at", "favourites", "reblogs", "hashtags")
ARCHIVE_QUERY = "keyword_archive"


def latest_stored(archive: DataFrame) -> DataFrame:
    """One stored row per record: latest written_at, then larger epoch_id.

    A grouping on the record key with a struct maximum; identical copies
    collapse in the partial aggregation before the shuffle.
    """
    rest = [c for c in archive.columns if c not in KEY + ("written_at", "epoch_id")]
    best = F.max(F.struct("written_at", "epoch_id", *rest)).alias("_b")
    return (archive.groupBy(*KEY).agg(best)
            .select(*KEY, "_b.epoch_id", *[F.col(f"_b.{c}") for c in rest],
                    "_b.written_at"))


def topic_keyword_rows(records: DataFrame,
                       keyword: str = ops.DEFAULT_KEYWORD) -> DataFrame:
    """Keyword records of the topic in archive layout."""
    return (ops.keyword_posts(ops.parse_records(records), keyword)
            .select(F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), "user_id", "content",
                    F.col("event_ts").alias("posted_at"), "favourites", "reblogs",
                    "hashtags"))


def merge_into_archive(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored records keep their stored values; incoming records not yet
    stored are added. One shuffle: both sides are grouped together on the
    record key, stored rows ranking above incoming ones."""
    stored_rows = stored.select(*KEY, F.lit(1).alias("_stored"), "written_at",
                                "epoch_id", *POST_COLUMNS)
    new_rows = incoming.select(*KEY, F.lit(0).alias("_stored"),
                               F.lit(None).cast("timestamp").alias("written_at"),
                               F.lit(None).cast("long").alias("epoch_id"), *POST_COLUMNS)
    best = F.max(F.struct("_stored", "written_at", "epoch_id", *POST_COLUMNS)).alias("_b")
    return (stored_rows.unionByName(new_rows).groupBy(*KEY).agg(best)
            .select(*KEY, *[F.col(f"_b.{c}").alias(c) for c in POST_COLUMNS]))


def archive_merge_prior(spark: SparkSession, base: str) -> DataFrame:
    """The stored archive merged with the topic's keyword records; each source
    record once. Running the merge on its own output changes nothing."""
    return merge_into_archive(archived_posts(spark, base),
                              topic_keyword_rows(feed_records(spark, base)))


def write_merged_archive(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the merged archive as a new table version at ``target`` (a folder
    that must not exist yet) and return it read back."""
    archive_merge_prior(spark, base).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def resume_offsets(commits: DataFrame, records: DataFrame,
                   query: str = ARCHIVE_QUERY) -> DataFrame:
    """Per topic partition, where ``query`` resumes: after its last committed
    batch, or at the partition's first offset when nothing is committed."""
    committed = (commits.where((F.col("query_name") == query)
                               & (F.col("status") == "committed"))
                 .groupBy("src_partition").agg(F.max("end_offset").alias("committed")))
    first = records.groupBy(F.col("partition").alias("src_partition")).agg(
        F.min("offset").alias("first_offset"))
    return (first.join(committed, "src_partition", "left")
            .select("src_partition",
                    F.coalesce("committed", "first_offset").alias("resume_offset")))


def archive_resume_after_stop(spark: SparkSession, base: str,
                              query: str = ARCHIVE_QUERY) -> DataFrame:
    """Keyword records from the resume offset on that the archive lacks.

    The per-partition resume table has one row per topic partition (a
    broadcast bounded by the topic's partition count); records before their
    resume offset are dropped undecoded. Stored keys before it cannot match, so
    only stored rows from it on enter the anti join that drops records an
    unfinished batch already wrote.
    """
    records = feed_records(spark, base)
    resume = F.broadcast(resume_offsets(commit_log(spark, base), records, query))
    todo = topic_keyword_rows(
        records.withColumn("src_partition", F.col("partition")).join(resume, "src_partition")
        .where(F.col("offset") >= F.col("resume_offset")).select(*records.columns))
    stored = (archived_posts(spark, base).select(*KEY)
              .join(resume, "src_partition")
              .where(F.col("src_offset") >= F.col("resume_offset"))
              .drop("resume_offset"))
    return todo.join(stored, list(KEY), "left_anti")


def resumed_rows(spark: SparkSession, base: str,
                 query: str = ARCHIVE_QUERY) -> DataFrame:
    """The rows a restarted archive query writes, with the epoch that writes
    them: the open micro-batch is run again under its own epoch id (its
    logged offset range), records after it go to the next epoch.

    The per-partition plan has one row per topic partition (broadcast); the
    anti join against stored keys only looks at stored rows from the resume
    offset on.
    """
    records = feed_records(spark, base)
    commits = commit_log(spark, base)
    resume = resume_offsets(commits, records, query)
    plan = (restart_plan_of(commits).where(F.col("query_name") == query)
            .select("src_partition", "next_epoch", "replay_start", "replay_end"))
    todo = archive_resume_after_stop(spark, base, query)
    epoch = (F.when(F.col("replay_end").isNotNull()
                    & (F.col("src_offset") < F.col("replay_end")), F.col("next_epoch"))
             .otherwise(F.coalesce(F.col("next_epoch"), F.lit(0)) + 1))
    return (todo.join(F.broadcast(plan), "src_partition", "left")
            .withColumn("epoch_id", epoch.cast("long"))
            .drop("next_epoch", "replay_start", "replay_end"))


def append_resumed(rows: DataFrame, folder: str) -> None:
    """Append resumed rows by epoch; writing the same epochs again replaces
    them, so a second resume after a crash adds nothing twice."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch_id").parquet(folder))


def archive_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Records stored by more than one archive row: copies, distinct versions
    and the epochs that wrote them. Identical rows are counted per distinct
    row first, so a record copied many times reaches the per-record step as
    one row per version."""
    archive = archived_posts(spark, base)
    versions = archive.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*KEY)
            .agg(F.sum("n").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.array_sort(F.collect_set("epoch_id")).alias("epochs"))
            .where(F.col("copies") > 1))


EPOCH = ("src_partition", "epoch_id")


def logged_epochs(commits: DataFrame, query: str = ARCHIVE_QUERY) -> DataFrame:
    """``src_partition, epoch_id, committed, ranges`` of every micro-batch in the log."""
    log = commits.where(F.col("query_name") == query)
    committed = log.groupBy(*EPOCH).agg(F.max(F.col("status") == "committed").alias("committed"))
    return committed.join(ranges_of(log, EPOCH, "start_offset", "end_offset"), list(EPOCH))


def missing_records(records: DataFrame, commits: DataFrame, archive: DataFrame,
                    query: str = ARCHIVE_QUERY) -> DataFrame:
    """Keyword records that a committed micro-batch read and the archive lacks, in archive
    layout, each once with the first such ``epoch_id``."""
    lost = (topic_keyword_rows(records).join(archive.select(*KEY), list(KEY), "left_anti"))
    epochs = logged_epochs(commits, query).where("committed").drop("committed")
    first = (join_ranges(lost.select(*KEY), "src_offset", epochs, ["src_partition"])
             .groupBy(*KEY).agg(F.min("epoch_id").alias("epoch_id")))
    return lost.join(first, list(KEY))


def archive_completeness_audit(spark: SparkSession, base: str,
                               repair_table: str | None = None) -> DataFrame:
    """Per micro-batch of the archive query: what it read against what the archive holds.

    ``expected`` keyword records lie in its offset ranges, ``missing`` ones of them in no
    archive row. It ``stored`` so many distinct offsets, in ``repeated`` rows more; those
    outside its ranges or without the keyword are ``stray``. The missing records of
    committed micro-batches are written to ``repair_table`` (default: a new table below the
    shared folder), partitioned by epoch, ready to be appended to the archive.
    """
    records, archive = feed_records(spark, base), archived_posts(spark, base)
    commits = commit_log(spark, base)
    append_resumed(missing_records(records, commits, archive),
                   repair_table or new_work_dir(spark, "archive_repair"))

    # The topic is decoded once for both sides of the comparison.
    topic = saved(ops.parse_records(records).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        ops.content_has().alias("keyword")).distinct())
    epochs = saved(logged_epochs(commits))
    held = archive.groupBy(*KEY).agg(F.lit(True).alias("held"))
    read = (join_ranges(topic.where("keyword").join(held, list(KEY), "left"), "src_offset",
                        epochs.drop("committed"), ["src_partition"])
            .groupBy(*EPOCH).agg(F.count(F.lit(1)).alias("expected"),
                                 F.count(F.when(F.col("held").isNull(), 1)).alias("missing")))
    rows = archive.groupBy(*EPOCH, "src_offset").agg(F.count(F.lit(1)).alias("rows"))
    stray = ~in_ranges(F.col("src_offset"), F.col("ranges")) | ~F.coalesce("keyword", F.lit(True))
    stored = (rows.join(epochs, list(EPOCH)).join(topic, list(KEY), "left")
              .groupBy(*EPOCH).agg(F.count(F.lit(1)).alias("stored"),
                                   (F.sum("rows") - F.count(F.lit(1))).alias("repeated"),
                                   F.count(F.when(stray, 1)).alias("stray")))
    counts = ("expected", "missing", "stored", "repeated", "stray")
    return (epochs.join(read, list(EPOCH), "left").join(stored, list(EPOCH), "left")
            .select(*EPOCH, "committed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                           for c in counts]))


def export_by_day(archive: DataFrame, folder: str) -> None:
    """Write the archive one folder per UTC day of the post (``day=...``).

    Dynamic partition overwrite replaces only the days present in
    ``archive``. Rows are rebalanced by day first, so each task writes few
    files, and AQE splits a day that is much larger than the others over
    several tasks instead of sending it to one.
    """
    rows = latest_stored(archive).withColumn("day", utc_day(F.col("posted_at")))
    (rows.hint("rebalance", "day")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(folder))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The exported folder, with ``day`` read as a date column."""
    schema = StructType([f for f in ARCHIVE_SCHEMA.fields]
                        + [StructField("day", DateType())])
    return spark.read.schema(schema).parquet(folder)


def archive_export_by_day(spark: SparkSession, base: str,
                          folder: str | None = None) -> DataFrame:
    """Export the archive by day and read the folder back."""
    folder = folder or new_work_dir(spark, "archive_export")
    export_by_day(archived_posts(spark, base), folder)
    return read_export(spark, folder).select(
        *KEY, "epoch_id", *POST_COLUMNS, "day")


# The reports of this module, by name.
REPORTS = (
    "archive_export_by_day",
    "archive_merge_prior",
    "archive_resume_after_stop",
    "archive_duplicate_report",
    "archive_completeness_audit",
)
