"""Ranked search for many queries, by bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms and of how often they occur: entry
``(term, level)`` is set if the term occurs ``2 ** level`` times or more. Signatures of
documents of similar length form a block, stored by bit position: one slice tells for
all documents of the block whether that bit is set.

The slices of a term, combined, show which documents may hold it and how often at most.
Summed with the terms' weights, they bound the score of every document from above. The
documents with the highest bounds are scored first; their k-th best exact score is a
floor for the result, and every document whose bound reaches it is then scored exactly
from its whole text. Signatures only overestimate, so no result is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import saved, table_path
from feedlens.llm.hashing import LETTERS, HashedText, mixed
from feedlens.llm.tables import documents, map_slices

#: Bits per entry of a signature, bits set by each entry, and levels of occurrence.
BITS_PER_ENTRY = 16
HASHES = 3
LEVELS = 24

#: Documents of a block at most, and its bits.
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 26

#: Queries evaluated together; bounds the memory of one step.
QUERY_GROUP = 64

#: Lists of documents to score are broadcast up to this length.
BROADCAST_ROWS = 500_000


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a text, hashed, and how often each occurs.

    Terms are runs of ASCII letters, digits and non-ASCII characters; A to Z count as
    lower case.
    """
    return np.unique(HashedText(text or "", LETTERS).words(), return_counts=True)


class Queries(NamedTuple):
    """The terms of each query as places in ``vocabulary`` (sorted), and, once known,
    the weight of each term and the corpus totals."""

    vocabulary: np.ndarray
    places: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        """The length norm of documents of these lengths."""
        return 10 + 90 * lengths.astype(np.int64) * self.documents // self.length

    def parts(self, weights: np.ndarray, counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What terms that occur this often add to a score."""
        counts = counts.astype(np.int64)
        return weights * (1_000_000_000 * counts // (1000 * counts + 8 * norm))


def parse_queries(texts: list[str | None]) -> Queries:
    found = [terms(t)[0] for t in texts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return Queries(vocabulary, [np.searchsorted(vocabulary, f) for f in found],
                   np.zeros(len(vocabulary), np.int64), 0, 1)


def _positions(entries: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The bits of each entry, one column for each hash."""
    seeds = (np.arange(HASHES, dtype=np.uint64) * np.uint64(LEVELS)
             + np.asarray(level, np.uint64)[..., None] + np.uint64(1))
    return (mixed(entries[:, None] ^ mixed(seeds * np.uint64(0x9E3779B97F4A7C15)))
            % np.uint64(width)).astype(np.int64)


class _Block:
    """Documents of one signature width on their way into a block."""

    def __init__(self, width: int):
        self.width, self.ids, self.lengths, self.bits = width, [], [], []

    def full(self) -> bool:
        return len(self.ids) >= min(BLOCK_DOCUMENTS, max(8, BLOCK_BITS // self.width))

    def slices(self) -> bytes:
        rows = np.zeros((self.width, -(-len(self.ids) // 8) * 8), bool)
        for i, bits in enumerate(self.bits):
            rows[bits, i] = True
        return np.packbits(rows, axis=1).tobytes()


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of signatures of all ``docs`` (``doc_id, text``) with a term.

    Rows hold ``ids, lengths, width, slices``, or ``holding``: for a part of the documents,
    how many of them hold each term of ``vocabulary``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, blocks, id_type = shared.value, {}, pa.int64()
        holding = np.zeros(len(known), np.int64)

        def row(ids, lengths, width, slices, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(id_type)), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([width], pa.int32()), pa.array([slices], pa.binary()),
                 pa.array([counts], pa.list_(pa.int64()))],
                ["ids", "lengths", "width", "slices", "holding"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found, counts = terms(text.as_py())
                if not len(found):
                    continue
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    holding[at[known[at] == found]] += 1
                levels = np.log2(counts).astype(np.int64)
                entries = np.repeat(found, levels + 1)
                level = np.arange(len(entries)) - np.repeat(
                    np.cumsum(levels + 1) - levels - 1, levels + 1)
                width = 1 << max(10, (BITS_PER_ENTRY * len(entries) - 1).bit_length())
                block = blocks.setdefault(width, _Block(width))
                block.ids.append(doc_id.as_py())
                block.lengths.append(int(counts.sum()))
                block.bits.append(_positions(entries, level, width).ravel())
                if block.full():
                    del blocks[width]
                    yield row(block.ids, block.lengths, width, block.slices(), None)
        for width, block in blocks.items():
            yield row(block.ids, block.lengths, width, block.slices(), None)
        yield row(None, None, None, None, holding)

    return docs.mapInArrow(index, f"ids array<{kind}>, lengths array<long>, width int,"
                                  " slices binary, holding array<long>")


def _bounds(queries: Queries, lengths: np.ndarray, width: int,
            slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each query, by number, with an upper bound of the score of every document of a block."""
    rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
    norm = queries.norm(lengths)
    for start in range(0, len(queries.places), QUERY_GROUP):
        group = queries.places[start:start + QUERY_GROUP]
        used = np.unique(np.concatenate(group))
        most = np.zeros((len(used), len(lengths)), np.int64)
        open_terms, before = np.arange(len(used)), None
        for level in range(LEVELS):
            bits = np.bitwise_and.reduce(
                rows[_positions(queries.vocabulary[used[open_terms]], level, width)], axis=1)
            if before is not None:
                bits &= before
            some = bits.any(axis=1)
            open_terms, before = open_terms[some], bits[some]
            if not len(open_terms):
                break
            reached = np.unpackbits(before, axis=1, count=len(lengths)).astype(bool)
            most[open_terms] = np.where(reached, (2 << level) - 1, most[open_terms])
        parts = queries.parts(queries.weights[used, None], most, norm)
        for i, places in enumerate(group):
            yield start + i, parts[np.searchsorted(used, places)].sum(axis=0)


def _best_bounds(blocks: DataFrame, queries: Queries, k: int, kind: str) -> DataFrame:
    """``query, doc_id, bound`` of the ``k`` documents with the highest bounds; from each
    task's documents first, then of those."""
    shared = blocks.sparkSession.sparkContext.broadcast(tuple(queries))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Queries(*shared.value)
        kept: dict[int, list] = {}
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column("ids").type.value_type
            for block in batch.to_pylist():
                for query, bound in _bounds(asked, np.array(block["lengths"]), block["width"],
                                            block["slices"]):
                    top = np.argsort(-bound, kind="stable")[:k]
                    rows = kept.get(query, []) + [(int(bound[i]), block["ids"][i]) for i in top if bound[i]]
                    kept[query] = sorted(rows, key=lambda r: -r[0])[:k]
        for query, rows in kept.items():
            yield pa.RecordBatch.from_pylist(
                [{"query": query, "doc_id": i, "bound": b} for b, i in rows],
                pa.schema([("query", pa.int32()), ("doc_id", id_type), ("bound", pa.int64())]))

    found = blocks.mapInArrow(best, f"query int, doc_id {kind}, bound long")
    return _top(found, "bound", k)


def _top(found: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each query that are highest in ``by``, then by ``doc_id``."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _candidates(blocks: DataFrame, queries: Queries, floors: np.ndarray, kind: str) -> DataFrame:
    """``doc_id, queries`` of every document whose bound reaches the floor of a query."""
    shared = blocks.sparkSession.sparkContext.broadcast((tuple(queries), floors))

    def select(batch: pa.RecordBatch) -> pa.RecordBatch:
        asked, least = Queries(*shared.value[0]), shared.value[1]
        ids, found = [], []
        for block in batch.to_pylist():
            wanted: dict[int, list[int]] = {}
            for query, bound in _bounds(asked, np.array(block["lengths"]), block["width"],
                                        block["slices"]):
                for i in np.flatnonzero(bound >= max(1, least[query])):
                    wanted.setdefault(int(i), []).append(query)
            ids += [block["ids"][i] for i in wanted]
            found += wanted.values()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.column("ids").type.value_type),
             pa.array(found, pa.list_(pa.int32()))], ["doc_id", "queries"])

    return map_slices(blocks, select, f"doc_id {kind}, queries array<int>")


def _scores(docs: DataFrame, wanted: DataFrame, queries: Queries, kind: str) -> DataFrame:
    """``query, doc_id, score`` of the wanted rows (``doc_id, queries``), exactly."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(queries))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        asked = Queries(*shared.value)
        numbers, owners, scores = [], [], []
        for row, (text, wanted_by) in enumerate(zip(batch.column("text").to_pylist(),
                                                    batch.column("queries").to_pylist())):
            found, counts = terms(text)
            occurring = np.zeros(len(asked.vocabulary), np.int64)
            at = np.minimum(np.searchsorted(asked.vocabulary, found), len(occurring) - 1)
            same = asked.vocabulary[at] == found
            occurring[at[same]] = counts[same]
            parts = asked.parts(asked.weights, occurring, asked.norm(counts.sum()))
            for query in wanted_by:
                numbers.append(query)
                owners.append(row)
                scores.append(int(parts[asked.places[query]].sum()))
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), batch.column("doc_id").take(pa.array(owners, pa.int64())),
             pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    return map_slices(docs.join(wanted, "doc_id").select("doc_id", "text", "queries"), score,
                      f"query int, doc_id {kind}, score long").where("score > 0")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id",
           query_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every query.

    A term of weight w that occurs f times in a document of length norm m adds w * f /
    (f + 0.008 m) to its score, in whole numbers; rare terms weigh more, and m grows with
    the document's length. Equal scores rank by id; documents without a common term are
    not ranked. Queries are a set that fits into memory; of repeated ones each distinct
    id and text is asked once. Null and empty texts have no terms, rows without an id are
    not searched, and rows that share an id are scored each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = queries.select(F.col(query_id_col).alias("item_id"),
                           F.col(query_col).cast("string").alias("text")).distinct().collect()
    parsed = parse_queries([r["text"] for r in asked])

    index = saved(index_documents(docs, parsed.vocabulary), "search-index")
    blocks = index.where("ids is not null").drop("holding")
    totals = blocks.select(F.size("ids").cast("long").alias("documents"),
                           F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("length")).agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(parsed.vocabulary), np.int64)
    for place, count in (index.select(F.posexplode("holding").alias("place", "count"))
                         .groupBy("place").agg(F.sum("count")).collect()):
        holding[place] = count
    weights = [math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * int(n) + 1))) for n in holding]
    parsed = parsed._replace(weights=np.array(weights, np.int64), documents=totals[0],
                             length=totals[1])

    first = _best_bounds(blocks, parsed, k, kind).groupBy("doc_id").agg(
        F.collect_set("query").alias("queries"))
    floors = np.zeros(len(asked), np.int64)
    for query, least, found in (_top(_scores(docs, saved(first), parsed, kind), "score", k)
                                .groupBy("query").agg(F.min("score"), F.count("score")).collect()):
        floors[query] = least if found == k else 0
    wanted = saved(_candidates(blocks, parsed, floors, kind).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries")))
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)],
                                  f"query int, item_id {dict(queries.dtypes)[query_id_col]}")
    return (_top(_scores(docs, wanted, parsed, kind), "score", k).join(F.broadcast(names), "query")
            .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The documents most relevant to each benchmark item."""
    return search(documents(spark, base), spark.read.parquet(table_path(base, "benchmark")))
