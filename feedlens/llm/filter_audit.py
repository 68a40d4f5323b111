"""How document filters interact: what each one removes in every order of the filters.

Each document has a mask of the filters it fails. Documents with the same mask behave
alike in every order, so only the masks are counted, per part of the corpus. A walk in
Gray code then visits all sets of active filters, one filter switched on or off at a time:
every mask keeps a counter of its active failures, and the documents of a mask leave the
survivors when that counter leaves zero and return when it is back. What a filter removes
after some others is the difference between two of the stored survivor counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.pinning import computed_once
from feedlens.llm.tables import SPACES, documents, labels, map_slices

#: Filters by letter, in the order of their bits in a mask.
FILTERS = "ABCDE"

#: A: fewer words than this. B: distinct words below this percentage of all words.
#: C: capital letters above this percentage of all characters. D: holds such a symbol.
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
SYMBOLS = "[#$%&*|]"

_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every set of active filters.

    ``cells`` has a row of counts for each mask; so has the result for each set of
    filters, written as a mask.
    """
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    left, states, active = cells.sum(axis=0), np.zeros_like(cells), 0
    states[0] = left
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        failing = masks & switched > 0
        if active & switched:
            left = left - cells[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            left = left + cells[failing & (failures == 0)].sum(axis=0)
        states[active] = left
    return states


def order_effects(cells: np.ndarray) -> list[tuple]:
    """``filter_order, step`` and the counts of each step, for every order of the filters.

    ``cells`` holds for each mask its documents, and those marked good and toxic.
    """
    states = survivors(cells)
    masks = np.arange(len(cells))
    fails = [int(cells[masks >> f & 1 == 1, 0].sum()) for f in range(len(FILTERS))]
    rows, shapley = [], [0] * len(FILTERS)
    for order in permutations(range(len(FILTERS))):
        active = 0
        for step, f in enumerate(order, 1):
            now = active | 1 << f
            removed, good, toxic = (int(n) for n in states[active] - states[now])
            shapley[f] += removed
            rows.append(("".join(FILTERS[i] for i in order), step, int(states[now, 0]), removed,
                         fails[f] - removed, int(cells[1 << f, 0]), good, toxic, f))
            active = now
    return [(*row[:-1], shapley[row[-1]]) for row in rows]


def _masked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``part, mask, good, toxic, documents``: documents counted by what they fail.

    Copies are found from the hashes of texts: rows of one text that fail and count alike
    are summed first, so a text repeated in a large part of the corpus is a few rows.
    """
    words = docs.select("doc_id", "part", "text", computed_once(
        F.split(F.regexp_replace("text", f"^[{SPACES}]+|[{SPACES}]+$", ""), f"[{SPACES}]+")).alias("words"))
    n_words = F.when(F.col("words")[0] == "", 0).otherwise(F.size("words"))
    sized = words.select("doc_id", "part", "text", computed_once(F.struct(
        n_words.alias("words"), F.size(F.array_distinct("words")).alias("distinct"))).alias("n"))
    fails = [F.col("n.words") < LEAST_WORDS,
             (F.col("n.words") > 0) & (100 * F.col("n.distinct") < LEAST_DISTINCT * F.col("n.words")),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS * F.char_length("text"),
             F.col("text").rlike(SYMBOLS)]
    mask = sum(F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails))
    marked = marks.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    rated = (sized.select("doc_id", "part", computed_once(mask).alias("mask"),
                          F.unhex(F.sha2("text", 256)).alias("hash"))
             .join(marked, "doc_id", "left").select("doc_id", "part", "mask", "hash",
                                                    flag("good"), flag("toxic")))
    kind = ["part", "mask", "good", "toxic"]
    alike = rated.groupBy("hash", *kind).agg(F.count(F.lit(1)).alias("documents"),
                                             F.min("doc_id").alias("first"))
    by_first = Window.partitionBy("hash").orderBy(F.col("first").asc_nulls_last(), *kind)
    originals = (F.row_number().over(by_first) == 1).cast("long")
    cell = lambda mask, count: F.struct(mask.alias("mask"), count.alias("documents"))
    return (alike.withColumn("originals", originals)
            .select("part", "good", "toxic", F.explode(F.array(
                cell(F.col("mask"), F.col("originals")),
                cell(F.col("mask") + (1 << FILTERS.index("E")),
                     F.col("documents") - F.col("originals")))).alias("cell"))
            .select("part", "good", "toxic", "cell.*"))


def audit_filters(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row per part of ``docs``, order of the filters and step.

    Columns: ``part, filter_order, step`` and, as document counts of the part, ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed
    ones that ``marks`` calls so), and ``shapley``, what its filter removes summed over
    all orders.

    Filter E drops texts that a row with a smaller id has as well, in any part; of
    repeated rows one is no copy, and rows without an id come after all others. A null
    text is empty, a null part the empty name. An empty table has no parts and no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    documents_if = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0))
    cells = (_masked(docs, marks).groupBy("part", "mask")
             .agg(F.sum("documents").alias("documents"), documents_if(F.col("good")).alias("good"),
                  documents_if(F.col("toxic")).alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic"))
                                  .alias("cells")))

    def walk(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, rows = [], []
        for part, found in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
            cells = np.zeros((1 << len(FILTERS), 3), np.int64)
            for cell in found:
                cells[cell["mask"]] = cell["documents"], cell["good"], cell["toxic"]
            effects = order_effects(cells)
            parts += [part] * len(effects)
            rows += effects
        columns = list(zip(*rows)) or [()] * (2 + len(_COLUMNS))
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.string()), pa.array(columns[0], pa.string()),
             pa.array(columns[1], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[2:]]],
            ["part", "filter_order", "step", *_COLUMNS])

    return map_slices(cells, walk, "part string, filter_order string, step int, "
                      + ", ".join(f"{name} long" for name in _COLUMNS))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The interaction of the five standard filters in every source."""
    return audit_filters(documents(spark, base), labels(spark, base))
