"""Near-duplicate texts by MinHash: documents that agree in most signature coordinates.

A text's signature holds, for each of ``COORDINATES`` hash functions, the smallest hash
of its word shingles. Two texts agree in a coordinate with the probability of their
Jaccard index, so linked texts agree in ``LEAST_MATCHES`` coordinates at least: at an
index of exactly 0.85 fewer occur once in two million links.

Documents are posted under their coordinate-value pairs. Only ``COORDINATES -
LEAST_MATCHES + 1`` of them are needed for two such texts to meet (prefix), and the ones
with the longest lists are left out of that (skip): those coordinates are not merged but
read from the signatures when the collisions of a pair are counted. Pairs above the
match threshold are confirmed on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.llm.hashing import mixed, shingles
from feedlens.llm.similar_sets import SetGraph, Similarity, fingerprint, label_rows
from feedlens.llm.tables import documents, map_slices

WIDTH = 5
NEAR = Similarity(17, 20)

COORDINATES = 32
LEAST_MATCHES = 16

#: Lists from this length on count as long, up to the number of the longest ones kept.
LONG_LIST = 32
LONG_LISTS = 1 << 18

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set of shingle hashes in each coordinate."""
    smallest = np.full(COORDINATES, (1 << 64) - 1, np.uint64)
    for start in range(0, len(found), 4096):
        part = mixed(found[start:start + 4096, None] ^ _SEEDS)
        smallest = np.minimum(smallest, part.min(axis=0))
    return (smallest >> np.uint64(32)).astype(np.uint32)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, node, size, signature`` of every row of ``doc_id, text``."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t or "", width) for t in batch.column("text").to_pylist()]
        signatures = [signature(f).view(np.int32) if len(f) else None for f in found]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([fingerprint(f) for f in found], pa.int64()),
             pa.array([len(f) for f in found], pa.int64()),
             pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "node", "size", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs, sign, f"doc_id {kind}, node long, size long, signature array<int>")


def _coordinate_values(signatures: np.ndarray) -> np.ndarray:
    """Signatures, one a row, with the number of the coordinate in the upper half."""
    places = np.arange(COORDINATES, dtype=np.int64) << 32
    return signatures.view(np.uint32).astype(np.int64) | places


def _long_lists(nodes: DataFrame) -> np.ndarray:
    """The coordinate-value pairs with the longest lists, from short to long."""
    values = F.posexplode("signature").alias("place", "value")
    counted = (nodes.select(values).groupBy("place", "value").count()
               .where(F.col("count") >= LONG_LIST)
               .orderBy(F.desc("count"), "place", "value").limit(LONG_LISTS).toPandas())
    places, values = counted["place"].to_numpy(np.int64), counted["value"].to_numpy(np.int32)
    return ((places << 32) | values.view(np.uint32).astype(np.int64))[::-1].copy()


def _postings(nodes: DataFrame) -> DataFrame:
    """``token, node, early``: each document under the coordinate-value pairs of its prefix."""
    long = _long_lists(nodes)
    order = np.argsort(long)
    shared = nodes.sparkSession.sparkContext.broadcast((long[order], order))
    kept = COORDINATES - LEAST_MATCHES + 1

    def post(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, rank = shared.value
        signatures = batch.column("signature").flatten().to_numpy(zero_copy_only=False)
        values = _coordinate_values(signatures.reshape(-1, COORDINATES))
        length = np.zeros(values.shape, np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            length = np.where(known[at] == values, rank[at] + 1, 0)
        chosen = np.argsort(length, axis=1, kind="stable")[:, :kept]
        tokens = np.take_along_axis(values, chosen, axis=1).ravel()
        owners = np.repeat(batch.column("node").to_numpy(), kept)
        return pa.RecordBatch.from_arrays(
            [pa.array(tokens), pa.array(owners), pa.array(np.ones(len(tokens), bool))],
            ["token", "node", "early"])

    return map_slices(nodes.select("node", "signature"), post,
                      "token long, node long, early boolean")


def _matching(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` whose signatures agree in enough coordinates, with the overlap of the
    sets (``bound``) that this suggests."""
    side = lambda name: nodes.select(F.col("node").alias(name),
                                     F.col("signature").alias(f"{name}_signature"))
    matches = F.size(F.expr("filter(zip_with(a_signature, b_signature, (x, y) -> x = y), same -> same)"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("matches", matches).where(F.col("matches") >= LEAST_MATCHES)
            .withColumn("bound", (F.col("a_size") + F.col("b_size")) * F.col("matches")
                        / (F.col("matches") + COORDINATES))
            .drop("a_signature", "b_signature", "matches"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Words are separated by ASCII white space and compared with A to Z in lower case. A
    text of fewer than ``width`` words is one shingle; texts without words, null or not,
    are empty sets that link with nothing. ``component_id`` is the smallest id among the
    rows a text is linked with, itself included; the row with that id is ``kept``.
    Repeated rows and ids keep one result row each, an empty table gives an empty result,
    and other columns of ``docs``, whatever their names, play no part.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = saved(_signed(docs, width))
    nodes = saved(rows.where("size > 0").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"),
                  F.first("signature").alias("signature")))
    graph = SetGraph(docs, nodes.select("node", "doc_id", "size"), width, NEAR,
                     lambda pairs: _matching(pairs, nodes))
    return label_rows(rows, nodes, graph.components(_postings(nodes))).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_signature_components(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it stays."""
    return near_duplicates(documents(spark, base))
