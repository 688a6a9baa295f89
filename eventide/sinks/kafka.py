"""Writing text values to a Kafka topic (UTF-8, unkeyed).

Needs Spark's Kafka connector.  Spark's Kafka sink is at-least-once: after a
failure a micro-batch may be written again.  Consumers that need each record
once deduplicate on a stable record id carried in the value or key (the
message's source topic, partition and offset), as the relay job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def to_topic(stream: DataFrame, servers: str, topic: str, value: str = "value",
             key: str | None = None) -> DataStreamWriter:
    """A stream writer sending ``value`` (and optionally ``key``) as text to ``topic``."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    return (stream.select(*cols).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic))
