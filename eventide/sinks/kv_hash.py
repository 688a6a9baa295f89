"""Key-value hashes (hash name -> field -> value), latest value wins.

A hash store keeps the latest row of each ``(hash_key, field)`` plus any extra key
columns that must stay apart; rewriting a field replaces it and replaying a
batch leaves it unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventide.sinks.latest_rows import LatestRows


class HashStore(LatestRows):
    def __init__(self, spark: SparkSession, path: str, extra_keys: Sequence[str] = ()):
        super().__init__(spark, path, list(extra_keys) + ["hash_key", "field"])

    def hset(self, entries: DataFrame, batch_id: int) -> None:
        """Write ``(hash_key, field, value)`` entries; one entry per key per call."""
        self.upsert(entries, batch_id)
