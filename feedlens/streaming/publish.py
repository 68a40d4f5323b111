"""Publishing post messages to the topic.

The topic is written with Spark's Kafka sink (column ``value``, optional
``key``); a folder of Parquet files with the record columns serves as the
stand-in topic that :func:`feedlens.sources.feed.file_records` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.plans.statuses import MESSAGE_FIELDS, message_value
from feedlens.streaming.runner import start_query
from feedlens.streaming.sinks import BatchWriter


def with_message_value(messages: DataFrame) -> DataFrame:
    """Add ``value``, the JSON text of the six message fields, if missing."""
    if "value" in messages.columns:
        return messages
    return messages.withColumn("value", message_value(messages))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     key_col: str | None = "user_id") -> None:
    """Write each message to ``topic`` (batch). Keying by the account keeps one
    account's posts in one topic partition, in order."""
    out = with_message_value(messages)
    cols = [F.col("value").cast("binary").alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("binary").alias("key"))
    (out.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def folder_topic_writer(folder: str, partition: int = 0) -> BatchWriter:
    """Append each micro-batch of messages to a folder topic.

    Records get the topic's columns: ``partition``, an ``offset`` that grows
    with the epoch (epoch id in the high bits, the position in the batch in
    the low bits), the publish time as ``broker_ts`` and the UTF-8 ``value``.
    A replayed epoch rewrites its own files only.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = with_message_value(batch).select(
            F.lit(partition).cast("int").alias("partition"),
            (F.lit(epoch_id).cast("long") * F.lit(1 << 40)
             + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("value").cast("binary").alias("value"),
            F.lit(epoch_id).cast("long").alias("epoch_id"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(folder))
    return write


def publish_to_folder(messages: DataFrame, folder: str, epoch_id: int = 0) -> None:
    """Batch form of :func:`folder_topic_writer`."""
    folder_topic_writer(folder)(messages, epoch_id)


def start_publisher(messages: DataFrame, name: str, checkpoint_root: str,
                    writer: BatchWriter, processing_time: str = "10 seconds",
                    available_now: bool = False) -> StreamingQuery:
    """Publish a stream of messages every ``processing_time`` (the producer's
    polling cycle) through ``writer``."""
    return start_query(messages.select(*MESSAGE_FIELDS), name, checkpoint_root, writer,
                       "append", None if available_now else processing_time,
                       available_now)
