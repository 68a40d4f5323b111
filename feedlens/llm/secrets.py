"""Secrets in whole texts: fixed patterns, and strings that look random.

Assignments to password-like names, cloud access keys and long hexadecimal
strings are found by pattern. Any other long run of key characters is judged by
two character Markov models, one of random strings and one of ordinary
identifiers and words: it is a secret if the models' log-likelihood ratio per
character exceeds a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import documents, map_slices

KINDS = ("assign", "access", "hex", "random")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ORDINARY = re.compile(r"[A-Za-z][A-Za-z0-9_-]{7,}")

#: Documents whose strings the Markov models are trained on at most.
TRAIN_ROWS = 2_000
#: Least log-likelihood ratio per character of a string that counts as random.
THRESHOLD = 2.0
#: Different characters such a string has at least; separator lines have few.
LEAST_CHARACTERS = 8
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches, in code points.

    ``kind`` is a position in ``KINDS``. Matches of one kind do not overlap; too
    short ones are dropped after matching.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def transitions(strings: Iterable[str]) -> np.ndarray:
    """Counts of neighbouring characters within the strings."""
    data = np.frombuffer("\n".join(["", *strings, ""]).encode("ascii", "replace"), np.uint8)
    pairs = np.bincount(data[:-1].astype(np.int64) * 128 + data[1:], minlength=128 * 128)
    return pairs.reshape(128, 128).astype(float)


def train_markov(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character transition, random over ordinary, from
    their counts in strings of both kinds.

    Transitions seen rarely or never count as likely as the character they lead
    to: all alike for random strings, by its frequency for ordinary ones.
    """
    letters = np.frombuffer(_ALPHABET, np.uint8)

    def model(pairs: np.ndarray, even: bool) -> np.ndarray:
        counts = pairs[np.ix_(letters, letters)]
        single = np.ones(len(letters)) if even else counts.sum(axis=0) + 1
        counts += 20 * single / single.sum()
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    ratio = np.zeros((128, 128))
    ratio[np.ix_(letters, letters)] = model(random, True) - model(ordinary, False)
    return ratio


def random_spans(text: str, ratio: np.ndarray,
                 known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of random-looking strings that overlap none of ``known``."""
    found = [m.span() for m in _CANDIDATE.finditer(text) if len(set(m[0])) >= LEAST_CHARACTERS]
    if known:
        # Both lists run through the text in order. Spans of several kinds may overlap each
        # other, so a candidate is free if none that starts before its end reaches into it.
        starts = np.array([s for s, _, _ in known])
        reach = np.maximum.accumulate([e for _, _, e in known])
        before = np.searchsorted(starts, [b for _, b in found])
        found = [span for span, n in zip(found, before) if not n or reach[n - 1] <= span[0]]
    if not found:
        return []
    data = np.frombuffer("\n".join([text[a:b] for a, b in found]).encode(), np.uint8)
    steps = np.append(ratio[data[:-1], data[1:]], 0.0)
    sizes = np.array([b - a for a, b in found])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    mean = np.add.reduceat(steps, starts) / (sizes - 1)
    return [(a, 3, b) for (a, b), m in zip(found, mean) if m > THRESHOLD]


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """Random strings of a text, by the patterns, and ordinary ones beside those matches."""
    random, beside, end = [], [], 0
    for start, _, stop in pattern_spans(text):
        random.append(re.split(r"[:=\s\"']+", text[start:stop])[-1])
        beside.append(text[end:start])
        end = max(end, stop)
    return random, _ORDINARY.findall(" ".join([*beside, text[end:]]))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Train on the strings of at most ``TRAIN_ROWS`` documents.

    What the patterns match is labelled random; words and identifiers beside
    those matches are labelled ordinary. Transitions are counted in the tasks, so the
    driver gets two tables of counts whatever the length of the texts.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = [labelled_strings(text) for text in batch.column(0).to_pylist()]
        counts = np.stack([transitions(s for found in side for s in found)
                           for side in (zip(*pairs) if pairs else ((), ()))])
        side, before, after = np.nonzero(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(column.astype(np.int64)) for column in
             (side, before, after, counts[side, before, after])],
            ["side", "before", "after", "n"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = (rows.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    texts = rows.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text")
    counted = (map_slices(texts, count, "side long, before long, after long, n long")
               .groupBy("side", "before", "after").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, 128, 128))
    counts[counted["side"], counted["before"], counted["after"]] = counted["n"]
    return train_markov(*counts)


def find_secrets(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` of every row: each span has ``kind``, ``start`` and ``end``
    in code points, in order of start and kind.

    Null and empty texts have no spans; repeated rows are scanned each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for text in batch.column(1).to_pylist():
            known = pattern_spans(text or "")
            found = sorted(known + random_spans(text or "", shared.value, known))
            spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)],
                                          ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, scan, f"doc_id {kind}, "
                                  "spans array<struct<kind: string, start: int, end: int>>")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans as text."""
    docs = documents(spark, base)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs, train(docs)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256)
        .alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
