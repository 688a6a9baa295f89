"""Explicit redistribution of rows: by key, by a custom rule, or evenly.

Grouped aggregates and joins shuffle on their keys by themselves; these
operators are for jobs that need a known placement, e.g. to co-locate a key
for a following per-partition step or to undo a skewed input layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, name: str = "part") -> DataFrame:
    """Add the index of the partition holding each row."""
    return df.withColumn(name, F.spark_partition_id())


def repartition_by_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys (NULL included) share one."""
    return df.repartition(n, *keys)


def partition_custom(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Send each row to the partition ``target`` evaluates to (NULL goes to 0)."""
    return df.repartitionById(n, target.cast("int"))


def rebalance(df: DataFrame, n: int, mode: str = "round_robin", seed: int = 7) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, round-robin or at random."""
    if mode == "round_robin":
        return df.repartition(n)
    if mode == "random":
        return df.repartitionById(n, F.floor(F.rand(seed) * n).cast("int"))
    raise ValueError(f"unknown mode {mode!r}")
