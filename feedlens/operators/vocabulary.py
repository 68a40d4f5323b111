"""Term statistics and the top-k vocabulary of a tokenised corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.config import shared_root
from feedlens.functions.text import with_term_counts
from feedlens.operators.topk import top_k


def term_stats(words: DataFrame, words_col: str = "words") -> DataFrame:
    """``term, tf, df``: total occurrences and rows holding each term.

    Each row contributes one (term, count) pair per distinct term, counted
    inside the row; one grouping with partial aggregation sums them, so a
    very common term is pre-summed in every task before it moves.
    """
    present = words.where(F.col(words_col).isNotNull())
    pairs = with_term_counts(present, F.col(words_col)).select(F.inline("term_counts"))
    return (pairs.groupBy("term")
            .agg(F.sum("tf").cast("long").alias("tf"),
                 F.count(F.lit(1)).alias("df")))


def term_totals(words: DataFrame, words_col: str = "words") -> DataFrame:
    """``term, tf``: total occurrences of each term."""
    return (words.where(F.col(words_col).isNotNull())
            .select(F.explode(words_col).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("tf")))


def top_terms(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent terms (ties by term, binary order), indexed 0..k-1.

    A histogram of frequencies (one row per distinct tf value, far fewer than
    terms) gives the smallest frequency t that still reaches the k-th place;
    only terms with tf >= t compete in the final take-ordered step, whose
    numbering then runs over at most k rows. The per-term totals are
    checkpointed to the shared folder first, so the corpus is tokenised and
    counted once for both passes.
    """
    shared_root(totals.sparkSession)
    totals = totals.checkpoint()
    hist = totals.groupBy("tf").agg(F.count(F.lit(1)).alias("_terms"))
    down = Window.orderBy(F.col("tf").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reach = (hist.withColumn("_upto", F.sum("_terms").over(down))
             .where(F.col("_upto") >= k).agg(F.max("tf")).first()[0])
    # No frequency reaches the k-th place when there are fewer terms.
    candidates = totals.where(F.col("tf") >= (reach or 0))
    ranked = top_k(candidates, k, [F.col("tf").desc(), F.col("term")])
    return ranked.select((F.col("rank") - 1).cast("int").alias("term_index"),
                         "term", F.col("tf").cast("long"))
