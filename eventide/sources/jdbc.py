"""A database table read as a dimension, in parallel.

The read is split into ``partitions`` range queries on a numeric column, so
each task reads one slice; ``fetch_size`` bounds rows per round trip.  Needs
the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dimension(spark: SparkSession, url: str, table: str, partition_column: str,
                   lower: int, upper: int, partitions: int = 8,
                   properties: dict[str, str] | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=props)
