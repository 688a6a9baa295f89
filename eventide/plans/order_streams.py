"""Joins of the shop's order streams: lines with headers, and orders with a dimension that
changes while they arrive.  Either side may come first, and every row counts, however late,
so the joins' state keeps all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import add_time, floor_time
from eventide.plans.orders import DETAIL_COLS, FACT_COLS, cached_category_lookup
from eventide.session import new_work_dir
from eventide.sinks.batch_folder import BatchFolder
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.jobs import append_once, read_or_empty
from eventide.streaming.runner import foreach_batch, run_available

LINE = "seq long, did string, oid string, category string, price double, qty int"


def joined_in_windows(spark: SparkSession, folder: str, size: str, work: str) -> DataFrame:
    """Catch up with both streams; all pairs of line and header of one order and window so far."""
    lines = stream_table(spark, folder, "order_details").select(*DETAIL_COLS, floor_time("ts", size).alias("window_start"))
    headers = stream_table(spark, folder, "order_headers").select("oid", "status", floor_time("ts", size).alias("window_start"))
    pairs = BatchFolder(spark, f"{work}/pairs")
    append_once(lines.join(headers, ["oid", "window_start"]), pairs, f"{work}/pairs_checkpoint")
    out = read_or_empty(spark, pairs.read(), f"{LINE}, status string, window_start timestamp_ntz")
    return out.select(*DETAIL_COLS, "status", "window_start")


def order_detail_window_join_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Order lines paired with headers of the same order and 30 s window while both stream in."""
    return joined_in_windows(spark, folder, "30 s", work_dir or new_work_dir(spark, "order_detail_window_join"))


def order_detail_left_join_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Every order line with the status of its header in the same 10 s window, or NULL while there is none.

    A stream can't take back a row it has written, so lines and pairs are stored
    apart: a line counts as unmatched as long as its order has no pair in its window.
    """
    work = work_dir or new_work_dir(spark, "order_detail_left_join")
    log = BatchFolder(spark, f"{work}/lines")
    lines = stream_table(spark, folder, "order_details").select(*DETAIL_COLS, floor_time("ts", "10 s").alias("window_start"))
    append_once(lines, log, f"{work}/lines_checkpoint")
    pairs = joined_in_windows(spark, folder, "10 s", work)
    lines = read_or_empty(spark, log.read(), f"{LINE}, window_start timestamp_ntz")
    unmatched = lines.join(pairs.select("oid", "window_start"), ["oid", "window_start"], "left_anti")
    return pairs.unionByName(unmatched.select(*DETAIL_COLS, F.lit(None).cast("string").alias("status"), "window_start"))


def order_detail_interval_join_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Order lines paired with headers of the same order at most 5 s apart while both stream in."""
    work = work_dir or new_work_dir(spark, "order_detail_interval_join")
    lines = stream_table(spark, folder, "order_details").select(*DETAIL_COLS, "ts")
    headers = stream_table(spark, folder, "order_headers").select(F.col("oid").alias("order"), "status", F.col("ts").alias("order_ts"))
    near = (F.col("ts") >= add_time("order_ts", "-5 s")) & (F.col("ts") < add_time("order_ts", "5 s"))
    pairs = BatchFolder(spark, f"{work}/pairs")
    joined = lines.join(headers, (F.col("oid") == F.col("order")) & near).select(*DETAIL_COLS, "status", "order_ts")
    append_once(joined, pairs, f"{work}/checkpoint")
    out = read_or_empty(spark, pairs.read(), f"{LINE}, status string, order_ts timestamp_ntz")
    return out.select(*DETAIL_COLS, "status", "order_ts")


def order_category_lookup_cached_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Each order of the stream with its category name from a cache of a changing table.

    Every micro-batch reads the table and its changes anew; an order sees it as it
    was at the last 2-minute mark before it arrived.  A batch that was written
    before a failure stays as it is, so a name once given is never revised.
    """
    work = work_dir or new_work_dir(spark, "order_category_lookup_cached")
    named = BatchFolder(spark, f"{work}/orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if BatchFolder(spark, f"{named.path}/batch_id={batch_id}").read() is None:
            named.write(cached_category_lookup(batch, read_table(spark, folder, "categories"), read_table(spark, folder, "category_changes")), batch_id)

    run_available(foreach_batch(stream_table(spark, folder, "order_facts"), "append", handle), f"{work}/checkpoint")
    out = read_or_empty(spark, named.read(), "seq long, oid string, cid long, money double, name string")
    return out.select(*FACT_COLS, "name")
