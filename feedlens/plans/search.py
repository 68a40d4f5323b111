"""Full-text search of the keyword archive."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.operators.topk import top_k
from feedlens.plans.archive import KEY, latest_stored
from feedlens.plans.topics import plain_words
from feedlens.sources.tables import archived_posts

#: How soon repeats of a word stop counting, and how much long posts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def occurrences(word: str) -> Column:
    """How often ``word`` is among the column ``words``."""
    return F.size(F.filter("words", lambda w: w == word))


def search_records(records: DataFrame, query: str, k: int) -> DataFrame:
    """The ``k`` records most relevant to the words of ``query``, by BM25.

    Texts are read once, to count each query word in every record; the ranking then works
    on those counts alone. Records without any of the words are left out.
    """
    words = records.sparkSession.range(1).select(F.array_distinct(F.regexp_extract_all(
        F.lower(F.lit(query)), F.lit(r"[\p{L}\p{N}_]+"), 0))).first()[0]
    hits = [f"hits_{i}" for i in range(len(words))]
    spoken = records.select(*KEY, F.coalesce(plain_words(F.col("content")), F.array()).alias("words"))
    counted = saved(spoken.select(*KEY, F.size("words").alias("length"), *[
        occurrences(word).alias(name) for name, word in zip(hits, words)]))
    total, mean, *holding = counted.agg(F.count(F.lit(1)), F.avg("length"), *[
        F.count(F.when(F.col(name) > 0, 1)) for name in hits]).first()
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    score = F.lit(0.0)
    for name, n in zip(hits, holding):
        rarity = log(1 + (total - n + 0.5) / (n + 0.5))
        score += F.lit(rarity * (SATURATION + 1)) * F.col(name) / (F.col(name) + held_back)
    found = counted.where(F.greatest(F.lit(0), F.lit(0), *hits) > 0).select(*KEY, score.alias("score"))
    ranked = top_k(found, k, [F.col("score").desc(), *map(F.col, KEY)])
    return ranked.select(F.col("rank").cast("int"), *KEY, "score")


def archive_search(spark: SparkSession, base: str, query: str = "data science",
                   k: int = 10) -> DataFrame:
    """The archived posts most relevant to a few query words."""
    return search_records(latest_stored(archived_posts(spark, base)), query, k)


# The reports of this module, by name.
REPORTS = ("archive_search",)
