"""Jobs over the raw polled timeline (``timeline_statuses``).

The producer polls a hashtag timeline every few seconds and publishes every
status it sees, so each status arrives once per poll. These jobs flatten a
status into the post message, publish it once per distinct state instead, keep
one current row per status, and measure engagement growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import path_exists
from feedlens.functions.time import utc_day, utc_iso_text
from feedlens.operators.sequence import with_previous
from feedlens.sources.tables import timeline_statuses

MESSAGE_FIELDS = ("user_id", "content", "timestamp", "favourites", "reblogs",
                  "hashtags")


def tag_names(tags: Column) -> Column:
    return F.transform(tags, lambda t: t["name"])


def message_columns() -> list[Column]:
    """The six post-message fields of a raw status."""
    return [
        F.col("account.id").alias("user_id"),
        F.col("content"),
        utc_iso_text(F.col("created_at")).alias("timestamp"),
        F.col("favourites_count").alias("favourites"),
        F.col("reblogs_count").alias("reblogs"),
        tag_names(F.col("tags")).alias("hashtags"),
    ]


def message_value(df: DataFrame) -> Column:
    """The JSON text of a message; null fields are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]),
                     {"ignoreNullFields": "false"})


def status_messages_of(statuses: DataFrame) -> DataFrame:
    flat = statuses.select("status_id", "polled_at", *message_columns())
    return flat.withColumn("value", message_value(flat))


def publish_status_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every polled status as the topic's post message (one per poll)."""
    return status_messages_of(timeline_statuses(spark, base))


def one_row_per_poll(statuses: DataFrame) -> DataFrame:
    """One row per (status, poll): identical repeats collapse; among differing
    rows of one poll the larger favourites, reblogs, then content wins."""
    state = F.struct("favourites_count", "reblogs_count", "content",
                     F.col("account.id").alias("account_id"),
                     F.col("account.acct").alias("acct"),
                     "created_at", "edited_at", "replies_count",
                     tag_names(F.col("tags")).alias("tag_names"))
    return (statuses.groupBy("status_id", "polled_at")
            .agg(F.max(state).alias("s"))
            .select("status_id", "polled_at", "s.*"))


def publish_changed_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Each status once per distinct state: at its first poll and whenever
    content, counters or tags differ from the state last published.

    A non-published poll equals the last published state, so comparing with
    the previous poll is the same as comparing with the last published one.
    The previous poll is found per (status, hour of poll): a group holds at
    most one poll cycle's worth of rows per hour, however long a status is
    polled.
    """
    polls = one_row_per_poll(timeline_statuses(spark, base)).withColumn(
        "_state", F.struct("content", "favourites_count", "reblogs_count", "tag_names"))
    chained = with_previous(polls, ["status_id"], "polled_at",
                            F.date_trunc("hour", F.col("polled_at")), ["_state"])
    changed = chained.where(F.col("prev__state").isNull()
                            | (F.col("_state") != F.col("prev__state")))
    return changed.select(
        "status_id", "polled_at", F.col("account_id").alias("user_id"), "content",
        utc_iso_text(F.col("created_at")).alias("timestamp"),
        F.col("favourites_count").alias("favourites"),
        F.col("reblogs_count").alias("reblogs"), F.col("tag_names").alias("hashtags"))


STATE_COLUMNS = ("status_id", "account_id", "acct", "created_at", "edited_at",
                 "content", "favourites_count", "reblogs_count", "replies_count",
                 "tag_names", "first_polled_at", "last_polled_at", "polls")


LATEST = ("polled_at", "favourites_count", "reblogs_count", "content", "account_id",
          "acct", "created_at", "edited_at", "replies_count", "tag_names")


def status_state_of(polls: DataFrame) -> DataFrame:
    """One current row per status from its per-poll rows: the latest poll
    wins (ties: larger counters, then content); ``polls`` counts the per-poll
    rows. Struct maxima and minima are partial aggregates, so a status polled
    very often is pre-reduced in every task before the shuffle."""
    return (polls.groupBy("status_id")
            .agg(F.max(F.struct(*LATEST)).alias("_l"),
                 F.min("polled_at").alias("first_polled_at"),
                 F.count(F.lit(1)).alias("polls"))
            .select("status_id", "_l.*", "first_polled_at", "polls")
            .withColumnRenamed("polled_at", "last_polled_at"))


def merge_status_state(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert: combine stored state rows with new ones, keyed by status_id
    (same rule as :func:`status_state_of`, so order and batching do not
    matter)."""
    cols = ["status_id", "last_polled_at", *LATEST[1:], "first_polled_at"]
    both = stored.select(*cols).unionByName(update.select(*cols))
    return (both.groupBy("status_id")
            .agg(F.max(F.struct(*cols[1:11])).alias("_l"),
                 F.min("first_polled_at").alias("first_polled_at"))
            .select("status_id", "_l.*", "first_polled_at"))


def poll_keys(statuses: DataFrame) -> DataFrame:
    """Distinct (status_id, polled_at): the polls seen, each once."""
    return statuses.select("status_id", "polled_at").distinct()


def finish_state(state: DataFrame, polls: DataFrame) -> DataFrame:
    """The state table with ``polls`` recounted from the distinct poll keys
    (needed after merging batches, where a poll may have come twice)."""
    counts = polls.groupBy("status_id").agg(F.count(F.lit(1)).alias("polls"))
    return state.drop("polls").join(counts, "status_id").select(*STATE_COLUMNS)


def latest_status_state(spark: SparkSession, base: str) -> DataFrame:
    """One current row per status: values of its latest poll. Within one
    batch the per-poll rows are already one per distinct poll time, so their
    count is the number of polls."""
    statuses = timeline_statuses(spark, base)
    return status_state_of(one_row_per_poll(statuses)).select(*STATE_COLUMNS)


def upsert_status_table(spark: SparkSession, batch: DataFrame, table: str,
                        new_version: str) -> DataFrame:
    """Apply a batch of raw polls to the status table at ``table`` and write
    the result to ``new_version`` (a folder that must not exist yet; the old
    version stays readable until readers move over). The table keeps two parts: ``state`` (one row
    per status) and ``polls`` (distinct poll keys), so re-delivered polls are
    counted once. Returns the finished table."""
    state = status_state_of(one_row_per_poll(batch))
    polls = poll_keys(batch)
    if path_exists(spark, table):
        state = merge_status_state(spark.read.parquet(f"{table}/state"), state)
        polls = polls.unionByName(spark.read.parquet(f"{table}/polls")).distinct()
    state.write.mode("errorifexists").parquet(f"{new_version}/state")
    polls.write.mode("errorifexists").parquet(f"{new_version}/polls")
    return finish_state(spark.read.parquet(f"{new_version}/state"),
                        spark.read.parquet(f"{new_version}/polls"))


#: Parts of a status table; each micro-batch rewrites only those its statuses fall into.
TABLE_PARTS = 64


def table_part(parts: int = TABLE_PARTS) -> Column:
    """The part of the status table that holds a status."""
    return F.pmod(F.xxhash64("status_id"), F.lit(parts)).cast("int")


def newest_parts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """``part, version``: the newest version of each part of the status table at ``root``
    (below ``before``). Poll keys are written last, so a version without them is unfinished."""
    versions = spark.read.parquet(f"{root}/polls").select("part", "version")
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.groupBy("part").agg(F.max("version").alias("version"))


def stored_parts(spark: SparkSession, root: str, name: str, parts: DataFrame) -> DataFrame:
    """Rows of ``state`` or ``polls`` in the given versions of parts; ``parts`` has a row
    per part at most, and the scan skips all other folders."""
    return (spark.read.parquet(f"{root}/{name}").join(F.broadcast(parts), ["part", "version"])
            .drop("part", "version"))


def status_table_writer(root: str, parts: int = TABLE_PARTS):
    """A ``foreachBatch`` writer that upserts each micro-batch of raw polls
    into the versioned status table at ``root``.

    The table is split by a hash of the status id into ``parts`` parts, a number that must
    stay the same for the life of the table. Epoch N writes version N of the parts that the
    batch touches, from their newest earlier version and the batch; all other parts stay as
    they are. A replayed epoch rewrites its own version only, and earlier versions stay
    readable (and can be expired by the table's retention, but for the newest of each part).
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = status_state_of(one_row_per_poll(batch))
        polls = poll_keys(batch)
        if path_exists(spark, f"{root}/polls"):
            touched = newest_parts(spark, root, before=epoch_id).join(
                batch.select(table_part(parts).alias("part")).distinct(), "part")
            state = merge_status_state(stored_parts(spark, root, "state", touched), state)
            polls = polls.unionByName(stored_parts(spark, root, "polls", touched)).distinct()
        for name, rows in (("state", state), ("polls", polls)):
            (rows.withColumns({"version": F.lit(epoch_id).cast("long"), "part": table_part(parts)})
             .hint("rebalance", "part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("version", "part").parquet(f"{root}/{name}"))
    return write


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest version in the status table at ``root``."""
    if not path_exists(spark, f"{root}/polls"):
        return None
    return newest_parts(spark, root).agg(F.max("version")).first()[0]


def read_status_table(spark: SparkSession, root: str) -> DataFrame:
    """The current status table: the newest version of each part, with ``polls`` counted."""
    newest = newest_parts(spark, root)
    return finish_state(stored_parts(spark, root, "state", newest),
                        stored_parts(spark, root, "polls", newest))


def status_edit_history(spark: SparkSession, base: str) -> DataFrame:
    """Every content version of the statuses edited while they were polled.

    One row per (status, distinct content) of statuses seen with two or more
    contents: ``version`` numbers the contents by the poll that first showed
    them, with the first and last poll showing it and the edit time it carried.
    A status has few versions, so numbering them per status stays small.
    """
    polls = one_row_per_poll(timeline_statuses(spark, base))
    versions = (polls.groupBy("status_id", "content")
                .agg(F.min("polled_at").alias("first_polled_at"),
                     F.max("polled_at").alias("last_polled_at"),
                     F.max("edited_at").alias("edited_at")))
    per_status = Window.partitionBy("status_id")
    ordered = per_status.orderBy("first_polled_at", "content")
    return (versions
            .withColumn("versions", F.count(F.lit(1)).over(per_status))
            .where(F.col("versions") >= 2)
            .withColumn("version", F.row_number().over(ordered))
            .select("status_id", F.col("version").cast("int"), "content",
                    "first_polled_at", "last_polled_at", "edited_at"))


def timeline_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of creation: statuses seen in the polled timeline, their
    distinct accounts, and how many were by bot-flagged accounts, edited or
    behind a content warning (a status counts once, whatever its polls).

    Statuses are first collapsed to one row each (partial aggregation per
    status), so the per-day counts need no multi-distinct expansion.
    """
    per_status = (timeline_statuses(spark, base).groupBy("status_id")
                  .agg(F.min("created_at").alias("created_at"),
                       F.max("account.id").alias("account_id"),
                       F.max(F.coalesce(F.col("account.bot"), F.lit(False))).alias("bot"),
                       F.max(F.col("edited_at").isNotNull()).alias("edited"),
                       F.max("sensitive").alias("sensitive")))
    return (per_status.groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.count(F.when(F.col("bot"), 1)).alias("bot_statuses"),
                 F.count(F.when(F.col("edited"), 1)).alias("edited_statuses"),
                 F.count(F.when(F.col("sensitive"), 1)).alias("sensitive_statuses")))


def status_engagement_growth(spark: SparkSession, base: str) -> DataFrame:
    """Favourite and reblog growth of statuses seen at two or more polls.

    Struct minima and maxima pick the counters at the first and last poll in
    one aggregation, without a window.
    """
    s = timeline_statuses(spark, base)
    grown = (s.groupBy("status_id")
             .agg(F.min("polled_at").alias("first_polled_at"),
                  F.max("polled_at").alias("last_polled_at"),
                  F.count_distinct("polled_at").alias("_polls"),
                  F.min(F.struct("polled_at", "favourites_count")).alias("_f0"),
                  F.max(F.struct("polled_at", "favourites_count")).alias("_f1"),
                  F.min(F.struct("polled_at", "reblogs_count")).alias("_r0"),
                  F.max(F.struct("polled_at", "reblogs_count")).alias("_r1"))
             .where(F.col("_polls") >= 2))
    minutes = (F.unix_micros("last_polled_at") - F.unix_micros("first_polled_at")) / F.lit(6e7)
    return grown.select(
        "status_id", "first_polled_at", "last_polled_at",
        (F.col("_f1.favourites_count") - F.col("_f0.favourites_count")).alias("fav_gain"),
        (F.col("_r1.reblogs_count") - F.col("_r0.reblogs_count")).alias("reblog_gain"),
        minutes.alias("minutes_tracked"))


# The reports of this module, by name.
REPORTS = (
    "publish_status_messages",
    "publish_changed_statuses",
    "latest_status_state",
    "status_engagement_growth",
    "status_edit_history",
    "timeline_daily_summary",
)
