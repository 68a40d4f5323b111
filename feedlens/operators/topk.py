"""Top-k operators with deterministic tie-breaks.

Row order is undefined in a distributed table, so every ranking names a full
order (count descending, then key ascending in binary order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column],
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit(k)`` plans as a take-ordered operator: every task keeps
    its own best k rows and one final task merges k rows per task, so the data
    is never fully sorted. The numbering then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col,
                           F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int,
                    order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    The ``rank <= k`` filter over ``row_number`` lets the optimizer add a
    group limit before the shuffle, so each task sends at most k rows per
    group and a large group is never moved whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
