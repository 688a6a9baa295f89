"""A table of one row per key that stream jobs add changed rows to.

Each micro-batch writes the rows it changed to a folder named by its batch id,
with overwrite, so a batch replayed after a failure replaces its own earlier
attempt. Reading the table takes the newest row of each key; rows flagged as
deleted take their key out. Older rows stay in their folders until a batch job
writes what `read` returns as the first batch of a new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.batch_folder import BatchFolder

DELETE_FLAG = "_delete"


class LatestRows:
    """Upsert target keyed by ``keys``; NULL keys count as equal.

    The newest row of a key comes from the latest batch or, with ``newest``,
    has the largest value of that column, whatever batch brought it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], newest: str | None = None):
        self.keys, self.newest = list(keys), newest
        self.batches = BatchFolder(spark, path)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch: at most one row per key, which replaces older rows of the key.

        A boolean column named ``_delete`` marks keys to remove.
        """
        if DELETE_FLAG not in rows.columns:
            rows = rows.withColumn(DELETE_FLAG, F.lit(False))
        self.batches.write(rows, batch_id)

    def changed(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.batches.read().where(F.col("batch_id") == batch_id).drop("batch_id", DELETE_FLAG)

    def read(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame | None:
        """The table, or ``None`` before the first batch.

        With ``before``, the table as the batches below that id left it: a batch
        that reads its own target this way computes the same rows when replayed.
        With ``of``, only rows that equal one of ``of`` in all its columns, which
        are keys; other rows are not aggregated.
        """
        rows = self.batches.read()
        if rows is None:
            return None
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if of is not None:
            rows = rows.join(of.distinct(), of.columns, "left_semi")
        values = [c for c in rows.columns if c not in [*self.keys, "batch_id"]]
        order = ([self.newest] if self.newest else []) + ["batch_id"]
        last = rows.groupBy(*self.keys).agg(F.max(F.struct(*order, F.struct(*values).alias("row"))).alias("last"))
        kept = last.where(~F.col(f"last.row.{DELETE_FLAG}"))
        return kept.select(*self.keys, *(F.col(f"last.row.{c}").alias(c) for c in values if c != DELETE_FLAG))
