"""Appending micro-batches to a database table.

Rows are inserted in batches of ``batch_size`` by each task, with
``partitions`` parallel connections at most.  Plain inserts keep duplicates
and a replayed micro-batch inserts again; jobs that need one row per key
keep the latest row of each key in files (``sinks.latest_rows``) instead.  Needs the database's
JDBC driver on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def append_batches(url: str, table: str, properties: dict[str, str] | None = None,
                   batch_size: int = 100, partitions: int = 8
                   ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler inserting each micro-batch into ``table``."""
    props = {"batchsize": str(batch_size), **(properties or {})}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(partitions).write.jdbc(url, table, mode="append", properties=props)

    return handle
