"""Running stream queries to completion and handing over micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State of every stream (aggregates, deduplication, keyed processors) lives in
# RocksDB on the executors' disks instead of the JVM heap, so it can outgrow
# memory.  The provider is recorded in each checkpoint, so a restarted query
# keeps the one it started with.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Counting the rows of the state looks up each key before it is written, only for a
# figure in the query's progress.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is saved in ``checkpoint``.

    A later run with the same ``checkpoint`` resumes after the last committed
    micro-batch, so stopping, adding input and running again equals one
    uninterrupted run.  Waits as long as the input takes, and raises if the query fails.
    """
    spark = SparkSession.active()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(COUNT_STATE_ROWS, "false")
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def foreach_batch(stream: DataFrame, output_mode: str,
                  handler: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Writer that hands each micro-batch (and its id) to ``handler`` on the driver.

    The handler's Spark jobs run on the executors; the batch id lets it skip
    work already committed before a restart.
    """
    return stream.writeStream.outputMode(output_mode).foreachBatch(handler)
