"""Jobs over the game platform's payments: salted totals, Top-N zones per game
(all-time and per window), running sums and extremes, count windows and a
keyless window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import add_time, floor_time
from eventide.operators.grouping import salted_sum
from eventide.operators.ordered import Running, running
from eventide.operators.partitioning import partition_custom, with_partition_id
from eventide.operators.ranking import top_n
from eventide.operators.windows import count_blocks, window_aggregate
from eventide.session import new_work_dir
from eventide.sinks.latest_rows import LatestRows
from eventide.sources.tables import read_table, stream_table
from eventide.sinks.batch_folder import BatchFolder
from eventide.streaming.jobs import aggregate_upsert, append_once, read_or_empty, \
    salted_sum_upsert, top_n_upsert
from eventide.streaming.stateful import CountBlocks, keyed_fold


def zoned(payments: DataFrame) -> DataFrame:
    """Payments with both a game and a zone."""
    return payments.where(F.col("gid").isNotNull() & F.col("zid").isNotNull())


# Ranking rule shared by every zone ranking: income descending, NULL income
# after all others, then zone ascending.
def zone_order() -> list:
    return [F.col("money").desc_nulls_last(), F.col("zid").asc()]


# ------------------------------------------------------------- zone totals

def salted_zone_income(payments: DataFrame, buckets: int = 8, window: str = "30 s"
                       ) -> DataFrame:
    """Income per (gid, zid) summed per salt bucket and arrival-time window first,
    then per key; equal to the plain sum."""
    d = zoned(payments).withColumn("_w", floor_time("ingest_ts", window))
    return salted_sum(d, ["gid", "zid"], "money", buckets, "seq", extra_keys=["_w"])


def game_income_salted_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Total income per game and zone, computed in two salted stages."""
    return salted_zone_income(read_table(spark, folder, "game_payments"))


GAME_ZONE_INCOME_SQL = """
SELECT gid, zid, sum(money) AS money FROM game_payments
WHERE gid IS NOT NULL AND zid IS NOT NULL GROUP BY gid, zid
"""


def zone_top_n(payments: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` zones with the highest all-time income in each game."""
    totals = zoned(payments).groupBy("gid", "zid").agg(F.sum("money").alias("money"))
    return top_n(totals, ["gid"], zone_order(), n).select("gid", "rank", "zid", "money")


def game_income_top_n_table(spark: SparkSession, folder: str) -> DataFrame:
    """The three top-earning zones per game over all payments."""
    return zone_top_n(read_table(spark, folder, "game_payments"))


GAME_INCOME_TOP_N_SQL = """
WITH t AS (SELECT gid, zid, sum(money) AS money FROM game_payments
           WHERE gid IS NOT NULL AND zid IS NOT NULL GROUP BY gid, zid),
r AS (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY money DESC NULLS LAST, zid) AS rank
      FROM t)
SELECT gid, CAST(rank AS INTEGER) AS rank, zid, money FROM r WHERE rank <= 3
"""


def window_zone_top_n(payments: DataFrame, size: str, slide: str | None = None,
                      n: int = 3, time_col: str = "ingest_ts") -> DataFrame:
    """Per game and time window, the ``n`` zones with the highest income."""
    sums = window_aggregate(zoned(payments).select("gid", "zid", "money", time_col), time_col,
                            size, ["gid", "zid"], [F.sum("money").alias("money")], slide=slide,
                            combine=[F.sum("money").alias("money")])
    ranked = top_n(sums, ["window_start", "gid"], zone_order(), n)
    return ranked.select("window_start", "window_end", "gid", "rank", "zid", "money")


def game_income_tumbling_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and 10 s processing-time window, the three zones with the highest income."""
    return window_zone_top_n(read_table(spark, folder, "game_payments"), "10 s")


def game_income_minute_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and 60 s processing-time window, the three zones with the highest income."""
    return window_zone_top_n(read_table(spark, folder, "game_payments"), "60 s")


def game_income_sliding_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, the three top-earning zones in 60 s windows sliding by 10 s of
    processing time."""
    return window_zone_top_n(read_table(spark, folder, "game_payments"), "60 s", "10 s")


def _window_top_sql(size_s: int, slide_s: int) -> str:
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    per = size_s // slide_s
    return f"""
WITH a AS (SELECT gid, zid, money, epoch_us(ingest_ts) AS us FROM game_payments
           WHERE gid IS NOT NULL AND zid IS NOT NULL),
w AS (SELECT gid, zid, money,
             us - ((us % {slide}) + {slide}) % {slide} - unnest(range(0, {per})) * {slide} AS ws
      FROM a),
s AS (SELECT ws, gid, zid, sum(money) AS money FROM w GROUP BY ws, gid, zid),
r AS (SELECT *, row_number() OVER (PARTITION BY ws, gid ORDER BY money DESC NULLS LAST, zid)
                AS rank FROM s)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {size}) AS window_end, gid,
       CAST(rank AS INTEGER) AS rank, zid, money
FROM r WHERE rank <= 3
"""


GAME_INCOME_TUMBLING_TOP_N_SQL = _window_top_sql(10, 10)
GAME_INCOME_MINUTE_TOP_N_SQL = _window_top_sql(60, 60)
GAME_INCOME_SLIDING_TOP_N_SQL = _window_top_sql(60, 10)


# ----------------------------------------------------------- running values

def zone_running_sum(payments: DataFrame) -> DataFrame:
    """For every payment, the running income of its game and zone in arrival order."""
    kept = zoned(payments).select("seq", "gid", "zid", "money")
    return running(kept, ["gid", "zid"], ["seq"], [Running("running_money", "sum",
                                                           F.col("money"))])


def game_zone_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment, the running income of its game and zone up to and including it."""
    return zone_running_sum(read_table(spark, folder, "game_payments")).select(
        "seq", "gid", "zid", "money", "running_money")


GAME_ZONE_RUNNING_SUM_SQL = """
SELECT seq, gid, zid, money,
       sum(money) OVER (PARTITION BY gid, zid ORDER BY seq) AS running_money
FROM game_payments WHERE gid IS NOT NULL AND zid IS NOT NULL
"""


def running_max_payment(payments: DataFrame) -> DataFrame:
    """Per payment, the game's largest payment so far (first on ties) with its row,
    and the smallest payment so far."""
    kept = payments.where(F.col("gid").isNotNull() & F.col("money").isNotNull())
    holder = F.struct(F.col("money").alias("m"), (-F.col("seq")).alias("ns"),
                      F.col("seq").alias("s"), F.col("zid").alias("z"), F.col("uid").alias("u"))
    out = running(kept.select("seq", "gid", "zid", "uid", "money"), ["gid"], ["seq"],
                  [Running("_max", "max", holder), Running("min_money", "min", F.col("money"))])
    return out.select("seq", "gid", F.col("_max.m").alias("max_money"),
                      F.col("_max.s").alias("max_seq"), F.col("_max.z").alias("max_zid"),
                      F.col("_max.u").alias("max_uid"), "min_money")


def game_running_max_payment(spark: SparkSession, folder: str) -> DataFrame:
    """For every payment, the largest payment of its game so far and the row holding it."""
    return running_max_payment(read_table(spark, folder, "game_payments"))


GAME_RUNNING_MAX_PAYMENT_SQL = """
WITH a AS (SELECT seq, gid, zid, uid, money FROM game_payments
           WHERE gid IS NOT NULL AND money IS NOT NULL),
m AS (SELECT seq, gid,
             max({'m': money, 'ns': -seq, 's': seq, 'z': zid, 'u': uid})
               OVER (PARTITION BY gid ORDER BY seq) AS mx,
             min(money) OVER (PARTITION BY gid ORDER BY seq) AS min_money
      FROM a)
SELECT seq, gid, mx.m AS max_money, mx.s AS max_seq, mx.z AS max_zid, mx.u AS max_uid, min_money
FROM m
"""


# ------------------------------------------------------------ count windows

def block_income(payments: DataFrame, size: int = 5) -> DataFrame:
    """Per game, the income of each complete block of ``size`` payments in arrival order."""
    kept = payments.where(F.col("gid").isNotNull()).select("seq", "gid", "money")
    out = count_blocks(kept, ["gid"], "seq", size,
                       [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                        F.sum("money").alias("money")])
    return out.select("gid", "block", "first_seq", "last_seq", "money")


def game_count_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per game, the income of each consecutive block of 5 payments."""
    return block_income(read_table(spark, folder, "game_payments"))


GAME_COUNT_WINDOW_SUM_SQL = """
WITH a AS (SELECT seq, gid, money, row_number() OVER (PARTITION BY gid ORDER BY seq) AS rn
           FROM game_payments WHERE gid IS NOT NULL),
b AS (SELECT gid, (rn - 1) // 5 + 1 AS block, count(*) AS n, min(seq) AS first_seq,
             max(seq) AS last_seq, sum(money) AS money FROM a GROUP BY gid, (rn - 1) // 5 + 1)
SELECT gid, block, first_seq, last_seq, money FROM b WHERE n = 5
"""


# --------------------------------------------------------- window bottom-N

def window_bottom_n(payments: DataFrame, size: str = "10 s", n: int = 3) -> DataFrame:
    """Per game and event-time window, the ``n`` smallest payments (then earliest first)."""
    kept = payments.where(F.col("gid").isNotNull() & F.col("money").isNotNull())
    d = kept.withColumn("window_start", floor_time("ts", size))
    ranked = top_n(d, ["gid", "window_start"], [F.col("money").asc(), F.col("seq").asc()], n,
                   "pos")
    return ranked.select("gid", "window_start", add_time("window_start", size).alias("window_end"),
                         "pos", "seq", "zid", "uid", "money")


def game_window_bottom_n(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and 10 s event-time window, the three smallest payments."""
    return window_bottom_n(read_table(spark, folder, "game_payments"))


GAME_WINDOW_BOTTOM_N_SQL = """
WITH a AS (SELECT *, epoch_us(ts) - ((epoch_us(ts) % 10000000) + 10000000) % 10000000 AS ws
           FROM game_payments WHERE gid IS NOT NULL AND money IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY gid, ws ORDER BY money, seq) AS pos FROM a)
SELECT gid, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(pos AS INTEGER) AS pos, seq, zid, uid, money
FROM r WHERE pos <= 3
"""


# ---------------------------------------------------------- keyless window

def global_window(payments: DataFrame, size: str = "5 s") -> DataFrame:
    """Count and income of all payments per event-time tumbling window, with no key."""
    out = window_aggregate(payments.select("ts", "money"), "ts", size, [],
                           [F.count(F.lit(1)).alias("payments"), F.sum("money").alias("money")])
    return out.select("window_start", "window_end", "payments", "money")


def game_payments_global_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count and income of all payments in 5 s event-time tumbling windows."""
    return global_window(read_table(spark, folder, "game_payments"))


GAME_PAYMENTS_GLOBAL_WINDOW_SQL = """
WITH a AS (SELECT money, epoch_us(ts) - ((epoch_us(ts) % 5000000) + 5000000) % 5000000 AS ws
           FROM game_payments)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS payments, sum(money) AS money
FROM a GROUP BY ws
"""


# ------------------------------------------------------------- game totals

def game_income(payments: DataFrame) -> DataFrame:
    """Payments and income per game."""
    return (payments.where(F.col("gid").isNotNull()).groupBy("gid")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("money").alias("money")))


GAME_INCOME_SQL = """
SELECT gid, count(*) AS payments, sum(money) AS money FROM game_payments
WHERE gid IS NOT NULL GROUP BY gid
"""


# ---------------------------------------------------------- custom placement

# The three games with partitions of their own; all other payments share 0.
DEDICATED_GAMES = {"g01": 1, "g02": 2, "g03": 3}


def place_payments(payments: DataFrame, partitions: int = 4) -> DataFrame:
    """Payments of the dedicated games in partitions 1 to 3, all others in 0."""
    target = F.lit(0)
    for gid, part in reversed(list(DEDICATED_GAMES.items())):
        target = F.when(F.col("gid") == gid, F.lit(part)).otherwise(target)
    placed = partition_custom(payments, partitions, target)
    return with_partition_id(placed).select("seq", "gid", "part")


def payments_partition_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of g01, g02 and g03 in partitions 1 to 3, the rest in partition 0."""
    return place_payments(read_table(spark, folder, "game_payments"))


PAYMENTS_PARTITION_CUSTOM_SQL = """
SELECT seq, gid, CAST(CASE gid WHEN 'g01' THEN 1 WHEN 'g02' THEN 2 WHEN 'g03' THEN 3 ELSE 0 END
                      AS INTEGER) AS part
FROM game_payments
"""


# ------------------------------------------------------------ stream jobs

def game_income_salted_upsert(spark: SparkSession, folder: str, work_dir: str | None = None
                              ) -> DataFrame:
    """Stream payments into a table keyed by (gid, zid) holding total income, summed
    first per salt bucket (8), then per key."""
    work = work_dir or new_work_dir(spark, "game_income_salted_upsert")
    partials = LatestRows(spark, f"{work}/partials", ["gid", "zid", "_salt"])
    totals = LatestRows(spark, f"{work}/totals", ["gid", "zid"])
    stream = zoned(stream_table(spark, folder, "game_payments"))
    salted_sum_upsert(stream, ["gid", "zid"], "money", 8, partials, totals,
                      f"{work}/checkpoint")
    return read_or_empty(spark, totals.read(), "gid string, zid string, money double")


def game_income_top_n(spark: SparkSession, folder: str, work_dir: str | None = None
                      ) -> DataFrame:
    """Stream payments into a ranking table keyed by (gid, rank): the three zones with
    the highest all-time income per game, revised as totals change."""
    work = work_dir or new_work_dir(spark, "game_income_top_n")
    totals = LatestRows(spark, f"{work}/totals", ["gid", "zid"])
    ranking = LatestRows(spark, f"{work}/ranking", ["gid", "rank"])
    stream = zoned(stream_table(spark, folder, "game_payments"))
    top_n_upsert(stream, "gid", "zid", "money", 3, totals, ranking, f"{work}/checkpoint")
    out = read_or_empty(spark, ranking.read(), "gid string, rank int, zid string, money double")
    return out.select("gid", "rank", "zid", "money")


def game_income_resumable(spark: SparkSession, folder: str, work_dir: str | None = None
                          ) -> DataFrame:
    """Income per game from a stream whose progress and state are saved in ``work_dir``;
    stopping, adding input and running again equals one uninterrupted run."""
    work = work_dir or new_work_dir(spark, "game_income_resumable")
    table = LatestRows(spark, f"{work}/table", ["gid"])
    stream = stream_table(spark, folder, "game_payments").where(F.col("gid").isNotNull())
    aggregate_upsert(stream, ["gid"], [F.count(F.lit(1)).alias("payments"),
                                       F.sum("money").alias("money")], table,
                     f"{work}/checkpoint")
    return read_or_empty(spark, table.read(), "gid string, payments long, money double")


def game_count_window_sum_stream(spark: SparkSession, folder: str,
                                 work_dir: str | None = None, size: int = 5) -> DataFrame:
    """Stream form of the per-game count windows: each game's unfinished block is
    the only state, and a block is emitted once its fifth payment arrives."""
    work = work_dir or new_work_dir(spark, "game_count_window_sum")
    payments = stream_table(spark, folder, "game_payments").where(F.col("gid").isNotNull())
    schema = "gid string, block long, first_seq long, last_seq long, money double"
    blocks = keyed_fold(payments.select("seq", "gid", "money"), "gid",
                        CountBlocks("gid", "money", size), schema)
    sink = BatchFolder(spark, f"{work}/blocks")
    append_once(blocks, sink, f"{work}/checkpoint")
    return read_or_empty(spark, sink.read(), schema).select(
        "gid", "block", "first_seq", "last_seq", "money")
