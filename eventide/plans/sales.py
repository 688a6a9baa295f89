"""Jobs over product sales and city incomes: cubes and grouping sets, brand totals
and running folds, expiring running sums, window reductions and two-level
running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.grouping import labelled_cube, labelled_grouping_sets
from eventide.operators.ordered import Running, chunk_span, running
from eventide.operators.ranking import top_values_partial
from eventide.operators.state import ttl_running_sum, ttl_two_level_totals
from eventide.operators.windows import window_aggregate, with_window
from eventide.session import new_work_dir
from eventide.sinks.latest_rows import LatestRows
from eventide.functions.time import duration_us, epoch_us
from eventide.sinks.batch_folder import BatchFolder
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.stateful import (
    ExpiringSubtotals, ExpiringSum, keyed_fold, use_rocksdb_state,
)
from eventide.streaming.jobs import aggregate_upsert, append_once, cube_upsert, read_or_empty


# ------------------------------------------------------- cube, grouping sets

def sales_cube(sales: DataFrame) -> DataFrame:
    """Sales per (brand, cid), per brand, per cid and in total, 'NULL'-labelled."""
    out = labelled_cube(sales.select("brand", "cid", "money"), ["brand", "cid"],
                        [F.sum("money").alias("money")])
    return out.select("brand", "cid", "grouping_id", "money")


def sales_cube_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals for every combination of brand and category, with subtotals and total."""
    return sales_cube(read_table(spark, folder, "product_sales"))


def sales_sets(sales: DataFrame) -> DataFrame:
    """Sales per (brand, cid), per brand and per cid, without a grand total."""
    out = labelled_grouping_sets(sales.select("brand", "cid", "money"), ["brand", "cid"],
                                 [["brand", "cid"], ["brand"], ["cid"]],
                                 [F.sum("money").alias("money")])
    return out.select("brand", "cid", "grouping_id", "money")


def sales_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sales totals for the grouping sets (brand, cid), (brand) and (cid)."""
    return sales_sets(read_table(spark, folder, "product_sales"))


_LABELLED = """
WITH s AS (SELECT coalesce(brand, 'NULL') AS brand, coalesce(cid, 'NULL') AS cid, money
           FROM product_sales)
SELECT coalesce(brand, 'NULL') AS brand, coalesce(cid, 'NULL') AS cid,
       CAST(grouping(brand, cid) AS INTEGER) AS grouping_id, sum(money) AS money
FROM s GROUP BY {sets}
"""
SALES_CUBE_SQL = _LABELLED.format(sets="CUBE (brand, cid)")
SALES_GROUPING_SETS_SQL = _LABELLED.format(sets="GROUPING SETS ((brand, cid), (brand), (cid))")


# ------------------------------------------------------------ brand totals

def brand_totals(sales: DataFrame) -> DataFrame:
    """Sales count and amount per brand (NULL brand is one group)."""
    return sales.groupBy("brand").agg(F.count(F.lit(1)).alias("sales"),
                                      F.sum("money").alias("money"))


SALES_BRAND_TOTALS_SQL = """
SELECT brand, count(*) AS sales, sum(money) AS money FROM product_sales GROUP BY brand
"""


def brand_running_reduce(sales: DataFrame) -> DataFrame:
    """Per brand, a running fold emitted on every sale: count, amount, latest product."""
    kept = sales.where(F.col("brand").isNotNull()).select("seq", "brand", "pid", "money")
    out = running(kept, ["brand"], ["seq"], [Running("sales", "count", F.lit(1)),
                                             Running("money_so_far", "sum", F.col("money"))])
    return out.select("seq", "brand", "sales", F.col("money_so_far").alias("money"),
                      F.col("pid").alias("last_pid"))


def sales_brand_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, the running sale count, amount and latest product on every sale."""
    return brand_running_reduce(read_table(spark, folder, "product_sales"))


SALES_BRAND_RUNNING_REDUCE_SQL = """
SELECT seq, brand, count(*) OVER w AS sales, sum(money) OVER w AS money, pid AS last_pid
FROM product_sales WHERE brand IS NOT NULL
WINDOW w AS (PARTITION BY brand ORDER BY seq)
"""


# ------------------------------------------------------ expiring running sum

def product_ttl_running_sum(sales: DataFrame, ttl: str = "30 s") -> DataFrame:
    """Running sales per product that restart after ``ttl`` of arrival time without a sale."""
    kept = sales.where(F.col("money").isNotNull()).select("seq", "pid", "money", "ingest_ts")
    out = ttl_running_sum(kept, ["pid"], "seq", "ingest_ts", "money", ttl, "running_money")
    return out.select("seq", "pid", "money", "running_money")


def sales_ttl_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sales per product that restart after 30 s without a sale."""
    return product_ttl_running_sum(read_table(spark, folder, "product_sales"))


SALES_TTL_RUNNING_SUM_SQL = """
WITH a AS (SELECT seq, pid, money, ingest_ts,
                  lag(ingest_ts) OVER (PARTITION BY pid ORDER BY seq) AS prev
           FROM product_sales WHERE money IS NOT NULL),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR ingest_ts - prev >= INTERVAL 30 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY pid ORDER BY seq) AS run FROM a)
SELECT seq, pid, money, sum(money) OVER (PARTITION BY pid, run ORDER BY seq) AS running_money
FROM b
"""


# ------------------------------------------------------------ window reduce

def category_window_reduce(sales: DataFrame, size: str = "30 s") -> DataFrame:
    """Per category and arrival-time tumbling window: count, amount and largest sale."""
    kept = sales.where(F.col("cid").isNotNull()).select("cid", "money", "ingest_ts")
    out = window_aggregate(kept, "ingest_ts", size, ["cid"],
                           [F.count(F.lit(1)).alias("sales"), F.sum("money").alias("money"),
                            F.max("money").alias("max_money")])
    return out.select("cid", "window_start", "window_end", "sales", "money", "max_money")


def sales_window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, sales count and amount in 30 s processing-time tumbling windows."""
    return category_window_reduce(read_table(spark, folder, "product_sales"))


SALES_WINDOW_REDUCE_SQL = """
WITH a AS (SELECT cid, money, epoch_us(ingest_ts) - ((epoch_us(ingest_ts) % 30000000) + 30000000)
                  % 30000000 AS ws FROM product_sales WHERE cid IS NOT NULL)
SELECT cid, make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       count(*) AS sales, sum(money) AS money, max(money) AS max_money
FROM a GROUP BY cid, ws
"""


def category_window_top_amounts(sales: DataFrame, size: str = "30 s", n: int = 3
                                ) -> DataFrame:
    """Per category and event-time tumbling window: total and the ``n`` largest sales."""
    kept = sales.where(F.col("cid").isNotNull()).select("seq", "cid", "money", "ts")
    totals = window_aggregate(kept, "ts", size, ["cid"], [F.sum("money").alias("money")])
    tops = top_values_partial(with_window(kept, "ts", size), ["cid", "window_start"], "money", n,
                              "top_amounts")
    out = totals.join(tops, ["cid", "window_start"], "left")
    return out.select("cid", "window_start", "window_end", "money",
                      F.coalesce(F.col("top_amounts"), F.array().cast("array<double>"))
                      .alias("top_amounts"))


def sales_window_top_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and 30 s event-time window, the total and the three largest sales."""
    return category_window_top_amounts(read_table(spark, folder, "product_sales"))


SALES_WINDOW_TOP_AMOUNTS_SQL = """
WITH a AS (SELECT cid, money, epoch_us(ts) - ((epoch_us(ts) % 30000000) + 30000000) % 30000000 AS ws
           FROM product_sales WHERE cid IS NOT NULL)
SELECT cid, make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       sum(money) AS money,
       coalesce(list_slice(list_sort(list(money) FILTER (WHERE money IS NOT NULL), 'DESC'), 1, 3),
                []::DOUBLE[]) AS top_amounts
FROM a GROUP BY cid, ws
"""


# ------------------------------------------------------------- city incomes

def city_running_totals(incomes: DataFrame) -> DataFrame:
    """On every income row, the running total of its province and of its city."""
    kept = incomes.where(F.col("province").isNotNull() & F.col("city").isNotNull())
    kept = kept.select("seq", "province", "city", "money")
    span = chunk_span(kept, "seq")
    out = running(kept, ["province"], ["seq"], [Running("province_total", "sum", F.col("money"))],
                  span=span)
    out = running(out, ["province", "city"], ["seq"],
                  [Running("city_total", "sum", F.col("money"))], span=span, totals=kept)
    return out.select("seq", "province", "province_total", "city", "city_total")


def city_income_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per income row, the running totals of its province and of its city in arrival order."""
    return city_running_totals(read_table(spark, folder, "city_incomes"))


CITY_INCOME_RUNNING_TOTALS_SQL = """
SELECT seq, province, sum(money) OVER (PARTITION BY province ORDER BY seq) AS province_total,
       city, sum(money) OVER (PARTITION BY province, city ORDER BY seq) AS city_total
FROM city_incomes WHERE province IS NOT NULL AND city IS NOT NULL
"""


def city_ttl_totals(incomes: DataFrame, ttl: str = "30 s") -> DataFrame:
    """Running city totals that expire after ``ttl`` without income, and per row the
    province total over the cities still live."""
    kept = incomes.where(F.col("province").isNotNull() & F.col("city").isNotNull()
                         & F.col("money").isNotNull())
    kept = kept.select("seq", "province", "city", "money", "ingest_ts")
    out = ttl_two_level_totals(kept, ["province"], ["city"], "seq", "ingest_ts", "money", ttl,
                               "city_total", "province_total")
    return out.select("seq", "province", "city", "city_total", "province_total")


def city_income_ttl_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running province income over cities whose totals have not expired (30 s)."""
    return city_ttl_totals(read_table(spark, folder, "city_incomes"))


# ------------------------------------------------------------ stream jobs

def sales_cube_upsert(spark: SparkSession, folder: str, work_dir: str | None = None
                      ) -> DataFrame:
    """Stream sales into a table keyed by (brand, cid, grouping_id) holding the cube totals."""
    work = work_dir or new_work_dir(spark, "sales_cube_upsert")
    table = LatestRows(spark, f"{work}/table", ["brand", "cid", "grouping_id"])
    stream = stream_table(spark, folder, "product_sales").select("brand", "cid", "money")
    cube_upsert(stream, ["brand", "cid"], [F.sum("money").alias("money")], table,
                f"{work}/checkpoint")
    out = read_or_empty(spark, table.read(),
                        "brand string, cid string, grouping_id int, money double")
    return out.select("brand", "cid", "grouping_id", "money")


def sales_brand_totals(spark: SparkSession, folder: str, work_dir: str | None = None
                       ) -> DataFrame:
    """Continuously updated sales count and amount per brand, from the sales stream."""
    work = work_dir or new_work_dir(spark, "sales_brand_totals")
    table = LatestRows(spark, f"{work}/table", ["brand"])
    stream = stream_table(spark, folder, "product_sales")
    aggregate_upsert(stream, ["brand"], [F.count(F.lit(1)).alias("sales"),
                                         F.sum("money").alias("money")], table,
                     f"{work}/checkpoint")
    return read_or_empty(spark, table.read(), "brand string, sales long, money double")


def sales_ttl_running_sum_stream(spark: SparkSession, folder: str,
                                 work_dir: str | None = None) -> DataFrame:
    """Stream form of the expiring running sum per product (state: total and the
    clock of the last sale)."""
    use_rocksdb_state(spark)
    work = work_dir or new_work_dir(spark, "sales_ttl_running_sum")
    sales_rows = (stream_table(spark, folder, "product_sales")
                  .where(F.col("money").isNotNull())
                  .select("seq", "pid", "money", epoch_us("ingest_ts").alias("clock")))
    schema = "seq long, pid string, money double, running_money double"
    folded = keyed_fold(sales_rows, "pid",
                        ExpiringSum("pid", "money", "clock", duration_us("30 s"),
                                    name="running_money"), schema)
    sink = BatchFolder(spark, f"{work}/out")
    append_once(folded, sink, f"{work}/checkpoint")
    return read_or_empty(spark, sink.read(), schema).select("seq", "pid", "money",
                                                            "running_money")


def city_income_ttl_totals_stream(spark: SparkSession, folder: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Stream form of the expiring city totals: per province, the live cities'
    totals are the state, and every row reports its city's and province's total."""
    work = work_dir or new_work_dir(spark, "city_income_ttl_totals")
    incomes = (stream_table(spark, folder, "city_incomes")
               .where(F.col("province").isNotNull() & F.col("city").isNotNull()
                      & F.col("money").isNotNull())
               .select("seq", "province", "city", "money", epoch_us("ingest_ts").alias("clock")))
    schema = "seq long, province string, city string, city_total double, province_total double"
    folded = keyed_fold(incomes, "province",
                        ExpiringSubtotals("province", "city", "money", "clock",
                                          duration_us("30 s"), inner_name="city_total",
                                          outer_name="province_total"), schema)
    sink = BatchFolder(spark, f"{work}/out")
    append_once(folded, sink, f"{work}/checkpoint")
    return read_or_empty(spark, sink.read(), schema).select(
        "seq", "province", "city", "city_total", "province_total")
