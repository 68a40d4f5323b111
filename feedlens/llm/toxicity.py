"""Toxicity classifier that does not hold group mentions against a text.

Features are the words of a text and their beginnings, hashed. The features most
over-represented in toxic training texts enter a logistic regression. Each
training text that names a group of people also appears with the group swapped
for another one, and the fit penalises any change of score between the two, so
"the <group> choir sang" scores the same for every group.

The model is fitted on at most ``TRAIN_ROWS`` labelled texts and has a fixed
size; every text is then scored whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.llm.hashing import LETTERS, HashedText
from feedlens.llm.tables import documents, held_out, labels

#: Labelled texts used for the fit at most.
TRAIN_ROWS = 6_000
BUCKETS = 1 << 18
#: Features of the regression at most, and the least standard score of one.
FEATURES = 1000
MIN_SURPRISE = 2.0
#: Bytes of the word beginnings that count as features besides whole words.
PREFIXES = (5, 7)
SWAP_PENALTY = 1.0
#: Toxic texts are the rarer kind; each counts this much in the fit.
TOXIC_WEIGHT = 3.0
THRESHOLD = 0.5

#: Groups of people; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"),
    ("immigrant", "native"), ("immigrants", "natives"),
    ("deaf", "blind", "disabled"), ("old", "young"),
)


class ToxicityModel(NamedTuple):
    """Weight of every feature bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        logit = float(self.weights[features(text or "")].sum()) + self.bias
        return float(1 / (1 + np.exp(-logit)))


def features(text: str) -> np.ndarray:
    """The distinct feature buckets of a text."""
    hashed = HashedText(text, LETTERS)
    parts = [hashed.words(n) + np.uint64(i) for i, n in enumerate((None, *PREFIXES))]
    return np.unique(np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int32)


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with every group named in it replaced by the next of its kind."""
    following = {a: line[(i + 1) % len(line)] for line in terms for i, a in enumerate(line)}
    pattern = r"\b(?:" + "|".join(following) + r")\b"
    return regex.sub(pattern, lambda m: following[m[0].lower()], text, flags=regex.I)


def select_features(seen: np.ndarray, toxic: np.ndarray, rate: float) -> np.ndarray:
    """Buckets whose share of toxic texts differs most from the overall share ``rate``.

    ``seen`` and ``toxic`` hold, per bucket, how many texts and toxic texts have it.
    """
    surprise = np.abs(toxic - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    return best[surprise[best] >= MIN_SURPRISE]


def fit(chosen: np.ndarray, found: list[list[int]], swapped: list[list[int] | None],
        toxic: list[int], rounds: int = 300, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the weights of the buckets ``chosen``. With labels of one kind only, every
    score is their share.

    ``found`` lists the chosen buckets of each text, ``swapped`` those of the text with
    other groups named in it, or None where it names none.
    """
    toxic = np.asarray(toxic, float)
    start = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    weights = np.zeros(BUCKETS)
    if len(set(toxic)) < 2:
        return ToxicityModel(weights, start)

    def matrix(rows: list[list[int]]) -> np.ndarray:
        return np.array([np.isin(chosen, row) for row in rows], np.float32)

    x = matrix(found)
    named = [i for i, row in enumerate(swapped) if row is not None]
    change = (x[named] - matrix([swapped[i] for i in named])
              if named else np.zeros((0, len(chosen)), np.float32))
    w, bias = np.zeros(len(chosen), np.float32), start
    past, past_bias = np.full(len(chosen), 1e-8), 1e-8
    share = np.where(toxic == 1, TOXIC_WEIGHT, 1.0)
    share /= share.sum()
    for _ in range(rounds):
        error = ((1 / (1 + np.exp(-(x @ w + bias))) - toxic) * share).astype(np.float32)
        step = x.T @ error + 1e-4 * w
        if len(change):
            step += 2 * swap_penalty / len(change) * (change.T @ (change @ w))
        past += step * step
        past_bias += error.sum() ** 2
        w -= (0.3 * step / np.sqrt(past)).astype(np.float32)
        bias -= 0.3 * error.sum() / np.sqrt(past_bias)
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def training_features(texts: pd.Series) -> pd.DataFrame:
    """The features of each text, and those of its swapped version if that differs."""
    rows = []
    for text in texts.fillna(""):
        other = swap_identities(text)
        rows.append((features(text), features(other) if other != text else None))
    return pd.DataFrame(rows, columns=["found", "swapped"])


def train(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> ToxicityModel:
    """Fit on labelled rows of ``docs`` outside the held-out fifth of ids.

    ``marks`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null are left out). Of
    rows that share an id, one is used. Texts stay in the tasks: the driver gets one
    count per bucket, and then the selected buckets of each training text.
    """
    chosen = (marks.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    listed = F.pandas_udf(training_features, "found array<int>, swapped array<int>")
    sample = saved(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", F.xxhash64("text").alias("copy"),
                listed("text").alias("features"))
        .groupBy("doc_id", "toxic").agg(F.min_by("features", "copy").alias("features"))
        .select("doc_id", "toxic", "features.*"))
    counted = (sample.select("toxic", F.explode("found").alias("bucket")).groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("toxic")).toPandas())
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    seen[counted["bucket"]], toxic[counted["bucket"]] = counted["seen"], counted["toxic"]
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    buckets = select_features(seen, toxic, rate)
    selected = F.lit(buckets.tolist()).cast("array<int>")
    rows = sorted(sample.select("doc_id", "toxic", F.array_intersect("found", selected),
                                F.array_intersect("swapped", selected)).collect())
    return fit(buckets, [r[2] for r in rows], [r[3] for r in rows], [r[1] for r in rows])


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score of a text column, 0 to 1; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted = ToxicityModel(*shared.value)
        return pd.Series([fitted.score(t) for t in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below the threshold, all columns as they were."""
    return docs.where(toxicity(docs.sparkSession, model, F.col(text_col)) < THRESHOLD)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones."""
    docs = documents(spark, base)
    model = train(docs, labels(spark, base))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity(spark, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
