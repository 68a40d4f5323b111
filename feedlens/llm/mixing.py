"""Mixing sources to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, up to ``epochs`` times
over. An offer's virtual finish time is the number of its source's words offered
so far divided by the source's target, so all sources reach their targets at
time 1. The mix takes the offers in order of finish time until the word budget
is spent. Only DataFrame operations are used.

Running sums are built from bucket totals plus a sum inside each bucket, so no
source and no global order has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import shared_root
from feedlens.llm.tables import SPACES, documents

#: Buckets of each source's shuffled order, and of one unit of finish time.
SOURCE_BUCKETS = 4096
TIME_BUCKETS = 16384

#: Plans of up to this many sources are broadcast; longer ones are joined.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    ended = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+$", "")
    return F.length(F.regexp_replace(ended, f"[{SPACES}]*[^{SPACES}]+", "x")).cast("long")


def source_key(source: Column) -> Column:
    """A join key for sources that also has a value for null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(rows: DataFrame, weights: tuple[float, ...], share: float,
                   epochs: int) -> DataFrame:
    """``source, source_size, target`` from the rows' ``source`` and ``size``.

    Sources, by code point with null last, take the weights in turn and split
    ``share`` times all words by weight. None gets more than ``epochs`` times its
    own words; the excess goes to the others by weight. With the sources ordered
    by the level (words per unit of weight) at which each is full, the common
    level is the first that spends the budget without filling the next source.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    level = (F.sum("source_size").over(all_rows) * share
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(
                F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("most", F.col("source_size") * float(epochs))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"),
                                              F.col("level"))).over(all_rows))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most"))
                    .alias("target")))


def _offers(docs: DataFrame, id_col: str, text_col: str, source_col: str,
            seed: int) -> list[Column]:
    """Source, size and a place in [0, 1) drawn from id, text and seed."""
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    return [F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            (F.shiftrightunsigned(draw, 11) / float(1 << 53)).alias("place")]


def _plan(rows: DataFrame, weights: tuple[float, ...], share: float,
          epochs: int) -> DataFrame:
    """``key, source_size, target, upto``: for each source and epoch the last
    place in its shuffled order that the mix still takes (null: none)."""
    rows = rows.select(source_key(F.col("source")).alias("key"), "source", "size", "place",
                       F.floor(F.col("place") * SOURCE_BUCKETS).alias("bucket"))
    targets = (source_targets(rows, weights, share, epochs)
               .select(source_key(F.col("source")).alias("key"), "source_size", "target"))
    earlier = (Window.partitionBy("key").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(targets, "key").drop("words"))
    # Rows at the same place are copies of one row and share one running sum.
    so_far = F.sum("size").over(Window.partitionBy("key", "bucket").orderBy("place"))
    epoch = F.explode(F.array(*[F.lit(e) for e in range(epochs)])).alias("epoch")
    offers = (rows.join(buckets, ["key", "bucket"])
              .withColumn("words", F.col("before") + so_far)
              .select("*", epoch)
              .withColumn("finish", F.try_divide(
                  F.col("epoch") * F.col("source_size") + F.col("words"), "target"))
              .select("key", "source_size", "target", "epoch", "size", "place", "finish")
              .checkpoint())
    cut = _cut(offers, rows.agg(F.sum("size")).first()[0] or 0, share)
    last = [F.max(F.when((F.col("epoch") == e) & (F.col("finish") <= cut), F.col("place")))
            for e in range(epochs)]
    return (offers.groupBy("key", "source_size", "target")
            .agg(F.array(*last).alias("upto")))


def _cut(offers: DataFrame, words: int, share: float) -> float:
    """The last finish time at which the offers up to it fit the word budget.

    All sources reach their targets at time 1, so the budget ends soon after;
    offers later than time 4 share one bucket that is never reached.
    """
    bucket = F.least(F.floor(F.col("finish") * TIME_BUCKETS), F.lit(4 * TIME_BUCKETS))
    timed = offers.where("finish is not null").withColumn("bucket", bucket)
    up_to = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = (timed.groupBy("bucket").agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(up_to))
            .where(F.col("total") > words * share).orderBy("bucket").first())
    if full is None:
        return float("inf")
    left = words * share - (full["total"] - full["words"])
    inside = (timed.where(F.col("bucket") == full["bucket"])
              .withColumn("total", F.sum("size").over(Window.orderBy("finish")))
              .where(F.col("total") <= left).agg(F.max("finish")).first()[0])
    return inside if inside is not None else full["bucket"] / TIME_BUCKETS - 1e-12


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with its source's plan and ``copies``, how often the mix takes it."""
    plan = plan.checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    taken = F.size(F.filter("upto", lambda last: last >= F.col("place")))
    return (rows.withColumn("key", source_key(F.col("source"))).join(plan, "key")
            .withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(
                (taken > 0).cast("int"))))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                epochs: int = 2, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` of every row.

    ``copies`` is how often the mix takes the document and ``taken`` its words in
    the mix. Texts without words have size 0 and are taken once at most. The
    draw depends on id, text and seed only: a rerun takes the same documents,
    and repeated rows are taken or left together.
    """
    shared_root(docs.sparkSession)
    # The texts are read once; what follows works on a few numbers per document.
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       *_offers(docs, id_col, text_col, source_col, seed)).checkpoint()
    mixed = _with_copies(rows, _plan(rows, weights, share, epochs))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             epochs: int = 2, seed: int = 17, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns as they were, each as
    often as :func:`mix_sources` takes it."""
    shared_root(docs.sparkSession)
    offers = _offers(docs, id_col, text_col, source_col, seed)
    rows = docs.select(*offers).checkpoint()
    mixed = _with_copies(docs.select(F.struct("*").alias("row"), *offers),
                         _plan(rows, weights, share, epochs))
    return (mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("row.*"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the standard mix of all sources takes."""
    return mix_sources(documents(spark, base)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
