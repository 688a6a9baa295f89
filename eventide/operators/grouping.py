"""Grouped aggregates: labelled cubes and grouping sets, salted two-stage sums,
exact and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a missing or rolled-up dimension value in cube output.
NULL_LABEL = "NULL"


def labelled_grouping_sets(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]],
                           aggs: Sequence[Column], label: str = NULL_LABEL) -> DataFrame:
    """Aggregate over grouping sets, with ``label`` for NULL and rolled-up values.

    NULLs are replaced before grouping, so a real NULL and a real ``label``
    share a group; ``grouping_id`` (one bit per dimension, first dimension
    highest) tells rolled-up rows from real ones.  Spark expands each row once
    per set and aggregates partially before the shuffle.
    """
    dims = list(dims)
    labelled = df.select(*[F.coalesce(F.col(d), F.lit(label)).alias(d) for d in dims],
                         *[c for c in df.columns if c not in dims])
    grouped = labelled.groupingSets([[F.col(c) for c in s] for s in sets], *dims)
    out = grouped.agg(*aggs, F.grouping_id().cast("int").alias("grouping_id"))
    return out.select(*[F.coalesce(F.col(d), F.lit(label)).alias(d) for d in dims],
                      "grouping_id", *[c for c in out.columns if c not in dims + ["grouping_id"]])


def labelled_cube(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column],
                  label: str = NULL_LABEL) -> DataFrame:
    """Every subset of ``dims`` (subtotals and the grand total), labelled as above."""
    dims = list(dims)
    sets = [[d for i, d in enumerate(dims) if mask & (1 << (len(dims) - 1 - i))]
            for mask in range(2 ** len(dims) - 1, -1, -1)]
    return labelled_grouping_sets(df, dims, sets, aggs, label)


def salted_sum(df: DataFrame, keys: Sequence[str], value: str, buckets: int = 8,
               salt_from: str = "seq", extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum per key in two stages: per (key, salt bucket), then per key.

    The salt is a hash of ``salt_from`` modulo ``buckets``, so it repeats on
    replay.  The first stage spreads a hot key over ``buckets`` groups; the
    result equals the plain sum.  ``extra_keys`` (e.g. a window) are part of
    the first stage only.  Returns ``keys`` and ``value`` (NULL if all NULL).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets)))
    stage1 = salted.groupBy(*keys, *extra_keys, "_salt").agg(F.sum(value).alias("_part"))
    return stage1.groupBy(*keys).agg(F.sum("_part").alias(value))


def pv_uv(df: DataFrame, keys: Sequence[str], user: str) -> DataFrame:
    """Events (pv) and exact distinct non-null users (uv) per key.

    Spark plans the distinct count in two aggregation phases (per key and
    user, then per key), each partially aggregated, so a hot key is spread
    over its users.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"),
                                 F.countDistinct(user).alias("uv"))


def pv_uv_approx(df: DataFrame, keys: Sequence[str], user: str, rsd: float = 0.01
                 ) -> DataFrame:
    """Events and approximately distinct users per key, in fixed-size sketch state.

    HyperLogLog++ with relative standard deviation ``rsd``: the state per key
    is a fixed number of registers, however many users the key has.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"),
                                 F.approx_count_distinct(user, rsd).alias("uv_approx"))
