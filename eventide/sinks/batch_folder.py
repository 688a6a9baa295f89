"""Append-only output written once per micro-batch.

Each micro-batch is written to ``<path>/batch_id=<id>`` with overwrite, so a
batch replayed after a failure (same id, same rows) replaces its own earlier
attempt instead of adding rows twice.  Reading the folder gives every batch's
rows exactly once; ``batch_id`` becomes a partition column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class BatchFolder:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark, self.path, self.fmt = spark, path.rstrip("/"), fmt

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={batch_id}")

    def read(self, schema: str | None = None) -> DataFrame | None:
        """All rows written so far (with ``batch_id``), or ``None`` if nothing was written."""
        reader = self.spark.read.format(self.fmt)
        if schema:
            reader = reader.schema(schema)
        try:
            return reader.load(self.path)
        except AnalysisException:
            return None
