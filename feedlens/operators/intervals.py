"""Joining positions with the ranges that hold them.

A join on ``start <= position < end`` alone compares every position with every range.
Here each range is split over blocks of positions, so that the join has an equal key, and
only ranges of the same block are compared. A range costs one row per block it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions per block.
BLOCK = 4096


def in_ranges(position, ranges):
    """Whether ``position`` lies in one of ``ranges``, structs ``start`` (inclusive) and
    ``end`` (exclusive)."""
    return F.exists(ranges, lambda r: (r["start"] <= position) & (position < r["end"]))


def ranges_of(rows: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """``keys, ranges``: the distinct ranges of each key, empty ones left out.

    Keys should have few ranges each, such as the log entries of one micro-batch.
    """
    held = F.when(F.col(start) < F.col(end),
                  F.struct(F.col(start).alias("start"), F.col(end).alias("end")))
    return rows.groupBy(*keys).agg(F.collect_set(held).alias("ranges"))


def join_ranges(points: DataFrame, position: str, ranges: DataFrame, on: Sequence[str],
                block: int = BLOCK) -> DataFrame:
    """``points`` with every row of ``ranges`` (see :func:`ranges_of`) that holds them.

    ``on`` names the columns that must be equal. A point appears once per row of
    ``ranges``, however many ranges of that row overlap there.
    """
    blocks = F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(
        F.floor(r["start"] / block), F.floor((r["end"] - 1) / block)))))
    split = ranges.select("*", F.explode(blocks).alias("_block"))
    placed = points.withColumn("_block", F.floor(F.col(position) / block))
    return (placed.join(split, [*on, "_block"])
            .where(in_ranges(F.col(position), F.col("ranges"))).drop("_block", "ranges"))
