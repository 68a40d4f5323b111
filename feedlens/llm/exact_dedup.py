"""Exact duplicates of whole texts, found with DataFrame operations only.

Texts are equal when they are identical after each run of ASCII white space has
become one space. They are grouped by the 128-bit MD5 of that form, and the
texts themselves are a second grouping key, so the aggregation compares their
bytes and two texts that share a hash stay apart. Copies collapse before the
shuffle; a text with very many copies therefore costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import SPACES, documents


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"[{SPACES}]+", " ")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's bytes."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs``.

    The row with the smallest id of each group of equal texts is kept. A null
    text is an empty one. Of rows repeated with the same id and text one is
    kept; a null id is kept only where its whole group has none. Other columns
    of ``docs`` are ignored, whatever their names.
    """
    rows = (docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
            .withColumn("hash", hash_of(F.col("text"))))
    sha = F.sha2("text", 256).alias("sha")
    groups = (rows.groupBy("hash", "text")
              .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", sha, "keep_id", "group_size"))
    repeats = Window.partitionBy("hash", "sha", "id").orderBy("id")
    return (rows.select("id", "hash", sha)
            .withColumn("repeat", F.row_number().over(repeats))
            .join(groups, ["hash", "sha"])
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1))
                    .alias("kept"),
                    F.col("sha").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_duplicates` keeps, all columns
    as they were."""
    text = normalised(F.col(text_col))
    id_order = F.struct(F.col(id_col).isNull(), F.col(id_col))
    first = F.min_by(F.struct("*"), id_order).alias("first")
    kept = docs.groupBy(hash_of(text).alias("hash"), text.alias("text")).agg(first)
    return kept.select("first.*")


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The exact-duplicate group of every document."""
    return mark_exact_duplicates(documents(spark, base))
