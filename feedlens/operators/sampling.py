"""Seeded, reproducible sampling and splitting without a global sort.

Draws hash a stable row identity with the seed, so the same input and seed give
the same rows whatever the partitioning; identical rows are still drawn
independently because the identity is where the row is stored, not its values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def row_hash(seed: int, id_cols: Sequence[str]) -> Column:
    """64-bit hash of the seed and the row identity."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])


def uniform(seed: int, id_cols: Sequence[str]) -> Column:
    """A reproducible uniform draw in [0, 1) per row."""
    top53 = F.shiftrightunsigned(row_hash(seed, id_cols), 11)
    return top53.cast("double") / F.lit(_TWO_POW_53)


def hash_split(df: DataFrame, test_fraction: float, seed: int,
               id_cols: Sequence[str], split_col: str = "split") -> DataFrame:
    """Label each row ``train`` or ``test``; each row is test with probability
    ``test_fraction``, independently. A projection: no shuffle."""
    return df.withColumn(split_col, F.when(uniform(seed, id_cols) < test_fraction,
                                           F.lit("test")).otherwise(F.lit("train")))


def exact_stratified_sample(df: DataFrame, strata_col: str,
                            fractions: Mapping[object, float], seed: int,
                            id_cols: Sequence[str], bucket_bits: int = 16) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows of every stratum.

    Rows are ordered by a seeded hash of their identity; a stratum keeps its
    first k rows in that order. Instead of sorting a stratum in one task, the
    hash's top ``bucket_bits`` bits form buckets: counting rows per (stratum,
    bucket) gives a table of at most strata x 2^bucket_bits rows, whose
    running sums find the bucket where the k-th row lies. Only the identities
    in that bucket (about n / 2^bucket_bits rows, since the hash spreads even
    identical rows) are ranked, which gives the last row to keep; whole rows
    are then filtered against it in one pass. Strata not named in
    ``fractions`` are dropped.
    """
    h = row_hash(seed, id_cols)
    rows = (df.where(F.col(strata_col).isin(list(fractions)))
            .withColumn("_h", h)
            .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits)))
    fraction_of = F.create_map(*[x for key, frac in fractions.items()
                                 for x in (F.lit(key), F.lit(frac).cast("decimal(12,6)"))])
    counts = rows.groupBy(strata_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(strata_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(strata_col)
    cut = (counts
           .withColumn("_upto", F.sum("_n").over(running))
           .withColumn("_k", F.bround(fraction_of[F.col(strata_col)]
                                      * F.sum("_n").over(whole), 0).cast("long"))
           .where((F.col("_upto") - F.col("_n") < F.col("_k"))
                  & (F.col("_upto") >= F.col("_k")))
           .select(strata_col, F.col("_bucket").alias("_cut_bucket"),
                   (F.col("_k") - F.col("_upto") + F.col("_n")).alias("_need")))
    # ``cut`` and ``last`` have one row per stratum at most: a proven bound for
    # the broadcasts. Negative hashes sort first but have the larger buckets.
    place = F.struct("_bucket", "_h", *id_cols)
    order = Window.partitionBy(strata_col).orderBy("_place")
    last = (rows.select(strata_col, "_bucket", place.alias("_place"))
            .join(F.broadcast(cut), strata_col)
            .where(F.col("_bucket") == F.col("_cut_bucket"))
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == F.col("_need"))
            .select(strata_col, F.col("_place").alias("_last")))
    return (rows.join(F.broadcast(last), strata_col).where(place <= F.col("_last"))
            .drop("_h", "_bucket", "_last"))
