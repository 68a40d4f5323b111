"""Near-duplicate texts: exact Jaccard join of word-shingle sets, as components.

Two texts link when their sets of word shingles share at least three quarters of
their union. What is returned are the components of these links, so most pairs
never have to be formed:

* Texts with equal sets are one node from the start.
* Every set lists its shingles in one global order, rare ones first, and enters
  inverted lists with its first quarter only. Of two linked sets the smaller one
  must meet the other within its first seventh. A list none of whose sets is in
  that first block of positions is skipped as a whole.
* A member highly similar to the pivot of its list takes over the pivot's answers:
  both are in one component, and so is all that either links with. Members left
  outside are compared further, in large groups by their differences from the
  group's centre alone (:mod:`feedlens.llm.similar_sets`).
* A set has a parity map: bit i tells whether an odd number of its hashes fall
  into slot i. Two maps differ in no more bits than the sets do in members, which
  rules out most pairs before any set is moved.

The order affects speed only. Shingles are counted in a fixed number of counters, each
shared by many of them, and ordered by their counter: a shingle of many documents raises
its counter above the others, so passages that different texts share stay out of the
lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.llm.hashing import shingles
from feedlens.llm.similar_sets import (BROADCAST_ROWS, SetGraph, Similarity, fingerprint,
                                        from_sets, label_rows)
from feedlens.llm.tables import SLICE_ROWS, documents, map_slices

WIDTH = 5
NEAR = Similarity(3, 4)

#: Bounds of the number of counters that shingles are counted in, as powers of two.
COUNTER_BITS = (16, 22)
#: Counters that are passed on together.
COUNTER_ROWS = 1 << 14

#: Slots of the parity maps, and of the second one of sets too large for the first.
PARITY_BITS = 2048
WIDE_BITS = 32768
WIDE_SIZE = 1500


def _parity(found: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """Parity map of a set, as 64-bit words."""
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _counter_bits(rows: int) -> int:
    """Counters for this many documents: a few for each, so that one shingle in many
    documents stands out from the other shingles of its counter."""
    least, most = COUNTER_BITS
    return min(most, max(least, (4 * rows).bit_length()))


def _sets(docs: DataFrame, width: int, bits: int) -> DataFrame:
    """``doc_id, node, size`` of every row of ``doc_id, text``, and in rows of their own
    (``part, counts``) how many sets have a shingle in each of ``2 ** bits`` counters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << bits, np.int64)
        seen: list[np.ndarray] = []

        def count() -> None:
            if seen:
                np.add(totals, np.bincount(np.concatenate(seen), minlength=len(totals)), out=totals)
                seen.clear()

        def rows(ids: pa.Array, nodes, sizes, parts, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(parts, pa.int32()), pa.array(counts, pa.binary())],
                ["doc_id", "node", "size", "part", "counts"])

        id_type, waiting = None, 0
        for batch in batches:
            id_type = batch.column(0).type
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = [shingles(t or "", width) for t in part.column(1).to_pylist()]
                none = [None] * len(found)
                yield rows(part.column(0), [fingerprint(f) for f in found],
                           [len(f) for f in found], none, none)
                seen.extend(_counters(f, bits) for f in found)
                waiting += sum(map(len, found))
                if waiting >= len(totals):
                    count()
                    waiting = 0
        count()
        for place, start in enumerate(range(0, len(totals), COUNTER_ROWS)):
            counts = np.minimum(totals[start:start + COUNTER_ROWS], 65535).astype("<u2")
            if counts.any():
                yield rows(pa.nulls(1, id_type), [None], [None], [place], [counts.tobytes()])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, node long, size long, part int, counts binary")


def _counters(found: np.ndarray, bits: int) -> np.ndarray:
    """The counter of each shingle."""
    return (found & np.uint64((1 << bits) - 1)).astype(np.int64)


def _frequencies(counted: DataFrame, bits: int) -> np.ndarray:
    """The counters of all tasks, from rows ``part, counts``, summed."""
    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(min(COUNTER_ROWS, 1 << bits), np.int64)
        for counts in group.column("counts"):
            total += np.frombuffer(counts.as_buffer(), "<u2")
        return pa.table({"part": group.column("part")[:1],
                         "counts": pa.array([total.astype("<u4").tobytes()], pa.binary())})

    frequencies = np.zeros(1 << bits, np.uint32)
    for row in counted.groupBy("part").applyInArrow(add, "part int, counts binary").collect():
        start = row["part"] * COUNTER_ROWS
        frequencies[start:start + COUNTER_ROWS] = np.frombuffer(row["counts"], "<u4")
    return frequencies


def _postings(docs: DataFrame, frequencies: np.ndarray, width: int) -> DataFrame:
    """``token, node, early`` of the first quarter of every set, rare shingles first."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)
    bits = len(frequencies).bit_length() - 1

    def prefix(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, nodes, early = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text or "", width)
            size = len(found)
            if not size:
                continue
            order = np.argsort(shared.value[_counters(found, bits)], kind="stable")
            kept = size - -(-3 * size // 4) + 1
            tokens.append(found[order[:kept]])
            nodes.append(np.full(kept, fingerprint(found)))
            early.append(np.arange(kept) <= size - -(-6 * size // 7))
        none = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([none.view(np.uint64), *tokens]).view(np.int64)),
             pa.array(np.concatenate([none, *nodes])),
             pa.array(np.concatenate([none.astype(bool), *early]))], ["token", "node", "early"])

    return map_slices(docs, prefix, "token long, node long, early boolean")


def _with_bound(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Adds ``bound``, which the overlap of ``a`` and ``b`` does not exceed by their
    parity maps. Only the sets of ``pairs`` get maps."""
    def maps(found: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array([_parity(f) for f in found], pa.list_(pa.int64())),
                pa.array([_parity(f, WIDE_BITS) if len(f) >= WIDE_SIZE else None for f in found],
                         pa.list_(pa.int64()))]

    pairs = saved(pairs)
    mapped = saved(from_sets(docs, nodes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")),
                             width, maps, "parity array<long>, wide array<long>"))
    side = lambda name: mapped.select(F.col("node").alias(name), F.col("parity").alias(f"{name}_parity"),
                                      F.col("wide").alias(f"{name}_wide"))
    differing = lambda kind: F.expr(
        f"aggregate(zip_with(a_{kind}, b_{kind}, (x, y) -> bit_count(x ^ y)),"
        " 0L, (total, bits) -> total + bits)")
    # Only two large sets have a second map; greatest() skips its null otherwise.
    bound = F.floor((F.col("a_size") + F.col("b_size")
                     - F.greatest(differing("parity"), differing("wide"))) / 2)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("bound", F.least(bound, "a_size", "b_size"))
            .drop("a_parity", "b_parity", "a_wide", "b_wide"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Words are separated by ASCII white space and compared with A to Z in lower
    case. A text of fewer than ``width`` words is one shingle; texts without
    words, null or not, are empty sets that link with nothing.
    ``component_id`` is the smallest id among the rows a text is linked with,
    itself included. Repeated rows and ids keep one result row each.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    bits = _counter_bits(docs.count())
    read = saved(_sets(docs, width, bits))
    rows = read.where("node is not null").select("doc_id", "node", "size")
    frequencies = _frequencies(read.where("part is not null").select("part", "counts"), bits)
    nodes = saved(rows.where("size > 0").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size")))
    graph = SetGraph(docs, nodes, width, NEAR,
                     lambda pairs: _with_bound(pairs, docs, nodes, width).where(
                         NEAR.linked("a_size", "b_size", F.col("bound"))))
    component = graph.components(_postings(docs, frequencies, width))
    return label_rows(rows, nodes, component)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component, all columns
    as they were. Rows that share an id stay if one of them does."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col)
    stays = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    dropped = saved(found.groupBy("doc_id").agg(stays.alias("stays"))
               .where("not stays").select("doc_id"))
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, base))
