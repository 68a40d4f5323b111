"""Keeping an expensive projection from being inlined or pruned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(expr: Column) -> Column:
    """``expr`` behind an always-true non-deterministic condition.

    The optimizer inlines deterministic projections into later filters and
    projections, which repeats an expensive expression once per use, and it
    prunes the columns a later step does not read. A projection holding a
    non-deterministic expression is neither crossed by filters nor merged
    into the next projection, so ``expr`` is evaluated once per row and every
    input it reads is read. The guard (the task's partition id is never
    negative) costs nothing per row.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
