"""Kafka topics as streams, with message values as text and broker metadata.

Needs Spark's Kafka connector on the classpath (``spark-sql-kafka``).  Progress
is kept in the query's checkpoint, not in consumer-group offsets, so a
restarted query resumes exactly after its last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topics`` (comma-separated) with the same columns as ``topic_records``:
    topic, kafka_partition, kafka_offset, msg_ts, msg_key and value as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))
