"""Readers of the text tables and the row-batch helper of the Python operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import table_path

#: Rows handed to Python code at a time; bounds the memory of one step when
#: texts are long.
SLICE_ROWS = 128

#: ASCII white space, which separates words in every text operator.
SPACES = r"\x20\x09-\x0D"


def documents(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars`` of every stored document."""
    return spark.read.parquet(table_path(base, "documents"))


def pages(spark: SparkSession, base: str) -> DataFrame:
    """``page_id, url, html`` of every stored web page."""
    return spark.read.parquet(table_path(base, "pages"))


def labels(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id, quality, toxic`` of the labelled documents."""
    return spark.read.parquet(table_path(base, "labels"))


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the fifth of ids kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
               schema: str) -> DataFrame:
    """Apply ``function`` to ``df`` in Arrow slices of at most ``SLICE_ROWS`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield function(batch.slice(start, SLICE_ROWS))

    return df.mapInArrow(run, schema)
