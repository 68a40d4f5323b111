"""Streaming sources of topic records.

Production reads the topic with Spark's Kafka source; a folder of Parquet
files with the same columns serves as a replayable stand-in (tests, backfills).
Both give ``partition, offset, broker_ts, value`` so the same transforms run on
either, and on the batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas

RECORD_COLUMNS = ("partition", "offset", "broker_ts", "value")


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` read with the Kafka source (connector jar needed).

    ``min_partitions`` (default: the cluster's default parallelism) splits
    the offset range of a topic partition over several tasks, so a topic
    with few partitions still decodes on every core, without a shuffle.
    """
    parallel = min_partitions or spark.sparkContext.defaultParallelism
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("minPartitions", str(parallel))
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "partition", "offset", F.col("timestamp").alias("broker_ts"), "value")


def kafka_records_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                        starting_offsets: str = "earliest",
                        ending_offsets: str = "latest") -> DataFrame:
    """A bounded range of ``topic`` read as a batch table (backfills, replays
    of a known offset range); offsets are JSON as the Kafka source takes them."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load()
            .select("partition", "offset", F.col("timestamp").alias("broker_ts"), "value"))


def file_records(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Records from Parquet files in ``folder``, read as a stream.

    ``glob`` restricts the files (for instance one table among several); each
    new file is picked up once, in the micro-batch after it appears.
    """
    reader = spark.readStream.schema(schemas.FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def table_folder_and_glob(table_file: str) -> tuple[str, str]:
    """Split ``.../name.parquet`` into its folder and a glob naming the file."""
    folder, _, name = table_file.rstrip("/").rpartition("/")
    return folder, name
