"""Plain text lines from files arriving in a folder, as a replayable stream.

Spark's file source lists the folder on every trigger and records each file
it has read in the checkpoint, so a new file is read exactly once, also
across restarts, and a replay of a batch reads the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Bytes of new files that one micro-batch reads, unless told otherwise.
MAX_BYTES_PER_TRIGGER = 64 << 30


def text_line_stream(spark: SparkSession, folder: str,
                     max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Streaming DataFrame with one ``value`` row per line of each new file.

    A backlog is read in micro-batches of about ``max_bytes_per_trigger``; a larger
    file is a batch of its own.
    """
    return (spark.readStream.format("text")
            .option("maxBytesPerTrigger", str(max_bytes_per_trigger)).load(folder))
