"""Jobs that merge the three event streams into one activity stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table


def activity_union(actions: DataFrame, ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Item actions, ad events and game payments as one stream, duplicates kept.

    ``unionByName`` concatenates the inputs' partitions without a shuffle.
    """
    return (actions.select(F.lit("item").alias("source"), "seq", "ts", "uid",
                           F.col("event").alias("activity"))
            .unionByName(ads.select(F.lit("ad").alias("source"), "seq", "ts", "uid",
                                    F.col("eid").alias("activity")))
            .unionByName(payments.select(F.lit("game").alias("source"), "seq", "ts", "uid",
                                         F.lit("pay").alias("activity"))))


def user_activity_union(spark: SparkSession, folder: str) -> DataFrame:
    """Merge item actions, ad events and game payments into one activity stream."""
    return activity_union(read_table(spark, folder, "item_actions"),
                          read_table(spark, folder, "ad_events"),
                          read_table(spark, folder, "game_payments"))


USER_ACTIVITY_UNION_SQL = """
SELECT 'item' AS source, seq, ts, uid, event AS activity FROM item_actions
UNION ALL SELECT 'ad', seq, ts, uid, eid FROM ad_events
UNION ALL SELECT 'game', seq, ts, uid, 'pay' FROM game_payments
"""
