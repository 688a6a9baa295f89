"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN = 1 << 30


def about(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` rows, or all if there are fewer, chosen by a hash of `key`."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(GRAIN)) < int(share * GRAIN) + (share == 1.0))


def fold(key: str, folds: int):
    """Fold number of a row, from the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))
