"""Top-N per group with a total order (ties always broken)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark plan a ``WindowGroupLimit``: each task
    keeps only its local top ``n`` per group before the shuffle, so a group
    with millions of candidates ships ``n`` rows per task, not all of them.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_values_partial(df: DataFrame, groups: Sequence[str], col: str, n: int,
                       name: str) -> DataFrame:
    """Per group, the ``n`` largest non-null values of ``col`` (descending, repeats kept).

    Ranks rows by ``col`` within the group with a window limited to ``n``
    (partial top-N before the shuffle), then gathers at most ``n`` values per
    group, so no group ever collects more than ``n`` values.
    """
    ranked = top_n(df.where(F.col(col).isNotNull()), groups, [F.col(col).desc()], n, "_r")
    return ranked.groupBy(*groups).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", col))), lambda s: s[col])
        .alias(name))
