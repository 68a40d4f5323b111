"""Idempotent sinks for ``foreachBatch``.

Structured Streaming re-runs an unfinished micro-batch after a failure or
restart with the same epoch id and the same input offsets. A sink is
exactly-once when writing an epoch twice leaves what writing it once left:

* ``latest`` snapshot: the table's ``snapshot=latest`` folder is replaced by
  the newest complete result; rewriting the same snapshot changes nothing.
  Only that folder, which the sink itself writes, is ever replaced.
* epoch-partitioned append: every epoch writes its own ``epoch_id=N`` folder
  with dynamic partition overwrite, so a replay replaces exactly the rows of
  its first attempt, and earlier epochs are never touched.
* JDBC: ``latest`` overwrites with truncate; appends first read back what the
  epoch already stored (a pushed-down ``epoch_id`` filter) and add only the
  missing keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.config import path_exists

BatchWriter = Callable[[DataFrame, int], None]


def conform(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Cast and order the columns of ``df`` as the sink table declares them."""
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


SNAPSHOT_FOLDER = "latest"


def snapshot_writer(path: str, schema: StructType | None = None,
                    keep: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """Keep each complete snapshot as the table at ``path``, replacing the
    previous one (in the sink's own ``snapshot=latest`` folder, by dynamic
    partition overwrite); read it with :func:`read_snapshot`.

    ``keep`` filters the snapshot before writing (for instance rows the sink
    table cannot hold); ``schema`` casts to the sink's columns.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = conform(keep(batch) if keep else batch, schema)
        (rows.withColumn("snapshot", F.lit(SNAPSHOT_FOLDER))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot").parquet(path))
    return write


def read_snapshot(spark, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest snapshot a :func:`snapshot_writer` kept at ``path``.

    With the sink's ``schema``, a sink that never got a row reads as an empty table.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("snapshot", StringType())]))
    table = reader.parquet(path)
    return table.where(F.col("snapshot") == SNAPSHOT_FOLDER).drop("snapshot")


def epoch_append_writer(path: str, schema: StructType | None = None,
                        keep: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """Append each epoch's rows under ``epoch_id=N`` of the table at ``path``.

    Used for append-mode outputs and for snapshot histories: a replayed epoch
    overwrites its own partition only.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = conform(keep(batch) if keep else batch, schema)
        (rows.withColumn("epoch_id", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(path))
    return write


def with_console(writer: BatchWriter, name: str, rows: int = 20) -> BatchWriter:
    """``writer``, which also prints the first ``rows`` rows of every result it writes."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            writer(batch, epoch_id)
            print(f"{name}, micro-batch {epoch_id}")
            batch.show(rows, truncate=False)
        finally:
            batch.unpersist()
    return write


def jdbc_snapshot_writer(url: str, table: str, properties: dict[str, str],
                         schema: StructType | None = None,
                         keep: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """Replace a database table's rows with each complete snapshot.

    ``truncate`` keeps the table definition (constraints, grants) and only
    empties it before the insert.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = conform(keep(batch) if keep else batch, schema)
        (rows.write.mode("overwrite").option("truncate", "true")
         .jdbc(url, table, properties=properties))
    return write


def jdbc_epoch_append_writer(url: str, table: str, properties: dict[str, str],
                             key: Sequence[str], schema: StructType | None = None,
                             ) -> BatchWriter:
    """Append an epoch's rows to a database table, skipping rows that an
    earlier attempt of the same epoch already inserted (matched on ``key``).

    Arrays have no JDBC type in most dialects; such columns should be encoded
    (``to_json``) by the caller before this writer.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = conform(batch, schema).withColumn("epoch_id", F.lit(epoch_id).cast("long"))
        try:
            stored = (spark.read.jdbc(url, table, properties=properties)
                      .where(F.col("epoch_id") == epoch_id).select(*key))
            rows = rows.join(stored, list(key), "left_anti")
        except Exception as err:  # the table does not exist before the first write
            if "not found" not in str(err).lower() and "does not exist" not in str(err).lower():
                raise
        rows.write.mode("append").jdbc(url, table, properties=properties)
    return write
