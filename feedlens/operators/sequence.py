"""The previous row of a key's sequence, without one task per key.

``lag`` over ``Window.partitionBy(key)`` sorts all rows of a key in one task;
a key holding a large share of the rows would then hold up the whole job.
Here the window runs per (key, bucket), where the bucket is a coarse,
order-preserving function of the ordering column (an hour of poll time, a
block of epoch ids) that bounds how many rows one window group holds. The
first row of a bucket takes the last row of the nearest earlier bucket of its
key, found from a per-bucket summary that has one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value on the row
    just before in ``order`` within ``keys`` (null on a key's first row).

    ``bucket`` must not decrease as ``order`` grows, and ``order`` must be
    unique within a key.
    """
    staged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    lagged = staged.select(
        "*", F.row_number().over(inner).alias("_pos"),
        *[F.lag(v).over(inner).alias(f"_lag_{v}") for v in values])
    last = (staged.groupBy(*keys, "_bucket")
            .agg(F.max(F.struct(order, *values)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    before = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_before"))
    joined = lagged.join(before, [*keys, "_bucket"])
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_pos") == 1, F.col(f"_before.{v}"))
          .otherwise(F.col(f"_lag_{v}")).alias(prefix + v) for v in values])
    return out
