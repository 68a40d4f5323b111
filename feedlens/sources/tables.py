"""Batch readers of the stored tables.

Each reader declares its schema and selects only what it needs, so Parquet
scans prune columns and receive pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.config import table_path

FEED = "feed_messages"
STATUSES = "timeline_statuses"
CORPUS = "sentiment_corpus"
ARCHIVE = "archived_posts"
COMMITS = "stream_commits"

_SCHEMAS = {
    FEED: schemas.FEED_SCHEMA,
    STATUSES: schemas.STATUS_SCHEMA,
    CORPUS: schemas.CORPUS_SCHEMA,
    ARCHIVE: schemas.ARCHIVE_SCHEMA,
    COMMITS: schemas.COMMIT_LOG_SCHEMA,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` below ``base``, with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def feed_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED)


def timeline_statuses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STATUSES)


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CORPUS)


def corpus_with_row_id(spark: SparkSession, base: str) -> DataFrame:
    """The corpus plus ``row_file`` and ``row_index``: where each row is stored.

    Identical rows stay distinguishable, and the identity does not depend on
    how the scan is split into partitions, so seeded draws are reproducible.
    """
    return read_table(spark, base, CORPUS).select(
        "*", F.col("_metadata.file_path").alias("row_file"),
        F.col("_metadata.row_index").alias("row_index"))


def archived_posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ARCHIVE)


def commit_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, COMMITS)
