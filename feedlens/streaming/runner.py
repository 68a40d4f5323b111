"""Starting named streaming queries with their own checkpoints.

A query's checkpoint folder is ``<checkpoint root>/<query name>``, so a
restarted job finds its offsets and state again (an unnamed query under a
session-wide checkpoint folder would get a fresh random folder each start and
never resume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.streaming.sinks import BatchWriter


def start_query(stream: DataFrame, name: str, checkpoint_root: str,
                writer: BatchWriter, output_mode: str = "append",
                processing_time: str | None = None,
                available_now: bool = False) -> StreamingQuery:
    """Start ``stream`` as the named query ``name`` writing through ``writer``.

    ``available_now`` processes everything available (in as many micro-batches
    as the source's per-trigger limits ask for) and stops; otherwise the query
    runs with ``processing_time`` triggers, or as fast as data arrives.
    """
    if not name:
        raise ValueError("a streaming query needs a name")
    w = (stream.writeStream.queryName(name)
         .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
         .outputMode(output_mode)
         .foreachBatch(writer))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_console(stream: DataFrame, name: str, output_mode: str = "complete",
                  rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's result (for inspecting a job by hand; the
    console sink keeps no progress, so it needs no checkpoint of its own)."""
    return (stream.writeStream.queryName(name).outputMode(output_mode)
            .format("console").option("numRows", str(rows)).option("truncate", "false")
            .start())


def run_until_caught_up(stream: DataFrame, name: str, checkpoint_root: str,
                        writer: BatchWriter, output_mode: str = "append") -> None:
    """Process all available input with ``name``'s checkpoint and stop."""
    query = start_query(stream, name, checkpoint_root, writer, output_mode,
                        available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def await_queries(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until every query in ``queries`` has stopped; re-raise the first
    failure as soon as it happens.

    Waiting on any termination (instead of on one query after another) means
    a failed query is noticed while a healthy one keeps running.
    """
    pending = list(queries)
    while pending:
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
        still = []
        for query in pending:
            if query.isActive:
                still.append(query)
            elif query.exception() is not None:
                raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")
        pending = still
