"""From stored documents to training tokens, stage by stage.

Toxic documents go first, then exact copies and all but one text of each group of
near duplicates. What is left is mixed to the sources' target weights and encoded.
Each stage's result is written as Parquet and read back as the next one's input,
so a stage that fails can be run again from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.config import new_work_dir
from feedlens.llm import bpe, exact_dedup, mixing, set_join, tables, toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier does not reject; it is fitted on those of
    ``docs`` that the stored labels mark."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, tables.labels(spark, base)))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return set_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents of the mix, repeated where a source is taken more than once."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` of the mixed documents."""
    return bpe.encode_texts(docs, bpe.default_tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_duplicates", remove_near_copies),
    ("source_mix", mix),
    ("token_encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents below ``base``."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = tables.documents(spark, base)
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
