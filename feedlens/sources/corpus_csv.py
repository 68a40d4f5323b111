"""The labelled corpus as a headerless ISO-8859-1 CSV file.

One reader for every job: the schema is declared (no inference pass), the
bytes are decoded as ISO-8859-1, ``"`` quotes and doubles inner quotes, and a
line that does not fit the schema is set aside instead of turning into a row
of nulls or failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.functions.pinning import computed_once
from feedlens.schemas import CORPUS_SCHEMA

CORRUPT_COLUMN = "_malformed_line"

CSV_OPTIONS = {
    "header": "false",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass
class CorpusLoad:
    """Rows that fit the schema, and the lines set aside."""

    rows: DataFrame
    malformed: DataFrame


def read_corpus_csv(spark: SparkSession, path: str) -> CorpusLoad:
    """Read the corpus CSV at ``path`` (file or folder).

    Every field is first read as text, so the parser cannot drop a type error
    when a query reads only some columns; the label and id are then cast with
    ``try_cast``. A line is malformed when a cast fails on a non-empty field
    or the line has the wrong number of fields. ``rows`` has the corpus
    columns; ``malformed`` the raw line (when the parser kept it) and the
    fields as read. The literal text ``NaN`` stays text.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in CORPUS_SCHEMA.fields]
                             + [StructField(CORRUPT_COLUMN, StringType())])
    raw = (spark.read.options(**CSV_OPTIONS)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
           .schema(text_schema)
           .csv(path))
    # Every field of every line must be parsed for the checks to hold, even
    # when a later step reads only some columns.
    raw = raw.select(computed_once(F.struct(*raw.columns)).alias("_line")).select("_line.*")
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != StringType()
             else F.col(f.name) for f in CORPUS_SCHEMA.fields]
    failed = F.lit(False)
    for f in CORPUS_SCHEMA.fields:
        if f.dataType != StringType():
            given = F.trim(F.col(f.name))
            failed = failed | (given.isNotNull() & (given != "")
                               & F.col(f.name).try_cast(f.dataType).isNull())
    bad = F.col(CORRUPT_COLUMN).isNotNull() | failed
    rows = raw.where(~bad).select(*typed)
    malformed = raw.where(bad).select(F.col(CORRUPT_COLUMN).alias("line"),
                                      *[f.name for f in CORPUS_SCHEMA.fields])
    return CorpusLoad(rows=rows, malformed=malformed)
