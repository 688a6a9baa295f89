"""Jobs over the ad network's events: windowed and running pv/uv counts,
hourly key-value counts, window histories and cumulating windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.functions.time import duration_us, epoch_us
from eventide.operators.grouping import pv_uv, pv_uv_approx
from eventide.operators.ordered import Running, running, running_distinct_count
from eventide.operators.windows import cumulate_aggregate, window_aggregate, with_window
from eventide.session import new_work_dir
from eventide.sinks.batch_folder import BatchFolder
from eventide.sinks.latest_rows import LatestRows
from eventide.sinks.kv_hash import HashStore
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.jobs import (
    aggregate_upsert, append_once, parts_upsert, pv_uv_upsert, read_or_empty,
)


def keyed_ads(events: DataFrame) -> DataFrame:
    """Ad events with both an ad id and an event type (compared as given)."""
    return events.where(F.col("aid").isNotNull() & F.col("eid").isNotNull())


def _count_sql(time_col: str, size_s: int, slide_s: int) -> str:
    """Expected-result SQL: rows per (aid, eid, window) for epoch-aligned windows."""
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    per = size_s // slide_s
    return f"""
WITH a AS (
  SELECT aid, eid, epoch_us({time_col}) AS us FROM ad_events
  WHERE aid IS NOT NULL AND eid IS NOT NULL),
w AS (
  SELECT aid, eid, us - ((us % {slide}) + {slide}) % {slide} - unnest(range(0, {per})) * {slide} AS ws
  FROM a)
SELECT aid, eid, make_timestamp(ws) AS window_start, make_timestamp(ws + {size}) AS window_end,
       count(*) AS pv
FROM w GROUP BY aid, eid, ws
"""


# -------------------------------------------------------------- time windows

def window_pv(events: DataFrame, time_col: str, size: str, slide: str | None = None
              ) -> DataFrame:
    """Rows per ad, event type and time window on ``time_col``."""
    counts = window_aggregate(keyed_ads(events).select("aid", "eid", time_col), time_col, size,
                              ["aid", "eid"], [F.count(F.lit(1)).alias("pv")], slide=slide,
                              combine=[F.sum("pv").alias("pv")])
    return counts.select("aid", "eid", "window_start", "window_end", "pv")


def ad_event_time_tumbling_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events per ad and event type in 30 s event-time tumbling windows."""
    return window_pv(read_table(spark, folder, "ad_events"), "ts", "30 s")


def ad_event_time_sliding_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events per ad and event type in 30 s event-time windows sliding by 10 s."""
    return window_pv(read_table(spark, folder, "ad_events"), "ts", "30 s", "10 s")


def ad_proctime_tumbling_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events per ad and event type in 30 s tumbling windows of arrival time."""
    return window_pv(read_table(spark, folder, "ad_events"), "ingest_ts", "30 s")


def ad_proctime_sliding_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events per ad and event type in 30 s windows of arrival time sliding by 10 s."""
    return window_pv(read_table(spark, folder, "ad_events"), "ingest_ts", "30 s", "10 s")


AD_EVENT_TIME_TUMBLING_PV_SQL = _count_sql("ts", 30, 30)
AD_EVENT_TIME_SLIDING_PV_SQL = _count_sql("ts", 30, 10)
AD_PROCTIME_TUMBLING_PV_SQL = _count_sql("ingest_ts", 30, 30)
AD_PROCTIME_SLIDING_PV_SQL = _count_sql("ingest_ts", 30, 10)


def cumulate_pv(events: DataFrame, step: str = "10 s", max_size: str = "60 s") -> DataFrame:
    """Cumulating counts: within each minute of arrival time, the count so far at
    every 10 s step, per ad and event type."""
    out = cumulate_aggregate(keyed_ads(events).select("aid", "eid", "ingest_ts"), "ingest_ts",
                             step, max_size, ["aid", "eid"], [F.count(F.lit(1)).alias("pv")],
                             [F.sum("pv").alias("pv")])
    return out.select("aid", "eid", "window_start", "window_end", "pv")


def ad_cumulate_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative ad event counts within each minute, every 10 s of processing time."""
    return cumulate_pv(read_table(spark, folder, "ad_events"))


AD_CUMULATE_PV_SQL = """
WITH a AS (
  SELECT aid, eid, epoch_us(ingest_ts) AS us FROM ad_events
  WHERE aid IS NOT NULL AND eid IS NOT NULL),
p AS (SELECT aid, eid, us, us - ((us % 60000000) + 60000000) % 60000000 AS ps FROM a),
e AS (SELECT aid, eid, us, ps, ps + unnest(range(1, 7)) * 10000000 AS we FROM p),
w AS (SELECT aid, eid, ps, we FROM e WHERE we > us)
SELECT aid, eid, make_timestamp(ps) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS pv
FROM w GROUP BY aid, eid, ps, we
"""


def window_history_total(events: DataFrame, size: str = "30 s") -> DataFrame:
    """Count per arrival-time window, plus the key's all-time total after each window."""
    counts = window_pv(events, "ingest_ts", size).withColumn("_w", epoch_us("window_start"))
    out = running(counts, ["aid", "eid"], ["_w"], [Running("total_pv", "sum", F.col("pv"))])
    return out.select("aid", "eid", "window_start", "window_end", "pv", "total_pv")


def ad_window_history_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and event type, count per 30 s processing-time window plus the all-time
    total after each window."""
    return window_history_total(read_table(spark, folder, "ad_events"))


AD_WINDOW_HISTORY_TOTAL_SQL = """
WITH c AS (""" + AD_PROCTIME_TUMBLING_PV_SQL + """)
SELECT aid, eid, window_start, window_end, pv,
       sum(pv) OVER (PARTITION BY aid, eid ORDER BY window_start) AS total_pv
FROM c
"""


# ------------------------------------------------------------------ pv / uv

def ad_pv_uv(events: DataFrame) -> DataFrame:
    """Events (pv) and distinct non-null users (uv) per ad and event type."""
    return pv_uv(keyed_ads(events), ["aid", "eid"], "uid")


def ad_pv_uv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final pv and uv per (aid, eid), as the upserted table holds them after a full run."""
    return ad_pv_uv(read_table(spark, folder, "ad_events"))


AD_PV_UV_SQL = """
SELECT aid, eid, count(*) AS pv, count(DISTINCT uid) AS uv FROM ad_events
WHERE aid IS NOT NULL AND eid IS NOT NULL GROUP BY aid, eid
"""


def ad_uv_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate distinct users per ad and event type, with fixed-size
    sketch state per key."""
    return pv_uv_approx(keyed_ads(read_table(spark, folder, "ad_events")), ["aid", "eid"],
                        "uid")


def running_pv_uv(events: DataFrame) -> DataFrame:
    """On every event, the running event count and distinct-user count of its key."""
    kept = keyed_ads(events).select("seq", "aid", "eid", "uid")
    out = running_distinct_count(kept, ["aid", "eid"], "uid", "seq", "uv", rows_name="pv")
    return out.select("seq", "aid", "eid", "pv", "uv")


def ad_running_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """On every ad event, the running pv and uv of its ad and event type."""
    return running_pv_uv(read_table(spark, folder, "ad_events"))


AD_RUNNING_PV_UV_SQL = """
WITH a AS (SELECT seq, aid, eid, uid FROM ad_events WHERE aid IS NOT NULL AND eid IS NOT NULL),
f AS (SELECT *, CASE WHEN uid IS NOT NULL AND seq = min(seq) OVER (PARTITION BY aid, eid, uid)
                     THEN 1 ELSE 0 END AS first_seen FROM a)
SELECT seq, aid, eid,
       count(*) OVER (PARTITION BY aid, eid ORDER BY seq) AS pv,
       sum(first_seen) OVER (PARTITION BY aid, eid ORDER BY seq) AS uv
FROM f
"""


# ------------------------------------------------------------ event log

def non_view_events(events: DataFrame) -> DataFrame:
    """Every event whose type is present and not exactly 'view', as (seq, user_id, event_type)."""
    kept = events.where(F.col("eid").isNotNull() & (F.col("eid") != "view"))
    return kept.select("seq", F.col("uid").alias("user_id"), F.col("eid").alias("event_type"))


AD_NON_VIEW_SQL = """
SELECT seq, uid AS user_id, eid AS event_type FROM ad_events
WHERE eid IS NOT NULL AND eid <> 'view'
"""


# ------------------------------------------------------ hourly key-value counts

HOURLY_KEYS = ["aid", "eid", "hour"]


def hourly_parts(events: DataFrame) -> DataFrame:
    """Ad events per ad, event type, hour of event time ('yyyy-MM-dd HH') and minute of arrival,
    with the first and last arrival of each minute."""
    clock = epoch_us("ingest_ts")
    kept = keyed_ads(events).select(
        "aid", "eid", F.substring(F.col("ts").cast("string"), 1, 13).alias("hour"),
        F.floor(clock / duration_us("1 min")).alias("minute"), clock.alias("_clk"))
    return kept.groupBy(*HOURLY_KEYS, "minute").agg(
        F.min("_clk").alias("first"), F.max("_clk").alias("last"), F.count(F.lit(1)).alias("n"))


def hourly_entries(parts: DataFrame, ttl: str = "2 h") -> DataFrame:
    """Entries of key-value hashes from the minutes of `hourly_parts`: hash ``aid-eid``, field hour.

    A key's count restarts when a row arrives ``ttl`` or more after the key's
    row before it.  Such a gap can only lie between two minutes, so the value is
    the sum over the minutes since the last one that follows a gap.
    """
    by_minute = W.partitionBy(*HOURLY_KEYS).orderBy("minute")
    before = F.lag("last").over(by_minute)
    restart = before.isNull() | (F.col("first") - before >= duration_us(ttl))
    marked = parts.withColumn("_restart", F.when(restart, F.col("minute")))
    live = marked.withColumn("_since", F.max("_restart").over(W.partitionBy(*HOURLY_KEYS)))
    counts = live.where(F.col("minute") >= F.col("_since")).groupBy(*HOURLY_KEYS).agg(F.sum("n").alias("value"))
    return counts.select("aid", "eid", F.concat_ws("-", "aid", "eid").alias("hash_key"),
                         F.col("hour").alias("field"), "value")


def hourly_counts(events: DataFrame) -> DataFrame:
    """The hash entries that `ad_hourly_counts_kv` stores, from all events at once."""
    return hourly_entries(hourly_parts(events))


AD_HOURLY_COUNTS_SQL = """
WITH a AS (SELECT seq, aid, eid, strftime(ts, '%Y-%m-%d %H') AS hour, ingest_ts FROM ad_events
           WHERE aid IS NOT NULL AND eid IS NOT NULL),
b AS (SELECT *, lag(ingest_ts) OVER (PARTITION BY aid, eid, hour ORDER BY seq) AS prev FROM a),
c AS (SELECT *, max(CASE WHEN prev IS NULL OR ingest_ts - prev >= INTERVAL 2 HOUR THEN seq END)
                OVER (PARTITION BY aid, eid, hour) AS restart FROM b)
SELECT aid, eid, aid || '-' || eid AS hash_key, hour AS field, count(*) AS value
FROM c WHERE seq >= restart GROUP BY aid, eid, hour
"""


# ------------------------------------------------------------ stream jobs

def ad_pv_uv_upsert(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream ad events from the start into a table keyed by (aid, eid) holding pv and uv.

    A second run with the same ``work_dir`` resumes from the saved progress and
    leaves one row per key with the totals, never counting a row twice.
    """
    work = work_dir or new_work_dir(spark, "ad_pv_uv_upsert")
    table = LatestRows(spark, f"{work}/table", ["aid", "eid"])
    events = keyed_ads(stream_table(spark, folder, "ad_events"))
    pv_uv_upsert(events, ["aid", "eid"], "uid", table, f"{work}/checkpoint")
    return read_or_empty(spark, table.read(), "aid string, eid string, pv long, uv long")


def ad_non_view_append(spark: SparkSession, folder: str, work_dir: str | None = None
                       ) -> DataFrame:
    """Append every non-'view' ad event to an event log, once per input row across restarts."""
    work = work_dir or new_work_dir(spark, "ad_non_view_append")
    log = BatchFolder(spark, f"{work}/log")
    append_once(non_view_events(stream_table(spark, folder, "ad_events")), log,
                f"{work}/checkpoint")
    out = read_or_empty(spark, log.read(), "seq long, user_id string, event_type string")
    return out.select("seq", "user_id", "event_type")


def ad_hourly_counts_kv(spark: SparkSession, folder: str, work_dir: str | None = None
                        ) -> DataFrame:
    """Hourly counts per ad and event type kept as key-value hash entries (hash ``aid-eid``,
    field hour) while the events stream in; a micro-batch rewrites the entries it touches."""
    work = work_dir or new_work_dir(spark, "ad_hourly_counts_kv")
    parts = LatestRows(spark, f"{work}/minutes", [*HOURLY_KEYS, "minute"])
    store = HashStore(spark, f"{work}/hashes", extra_keys=["aid", "eid"])
    parts_upsert(hourly_parts(stream_table(spark, folder, "ad_events")), HOURLY_KEYS,
                 hourly_entries, parts, store, f"{work}/checkpoint")
    out = read_or_empty(spark, store.read(), "aid string, eid string, hash_key string, "
                        "field string, value long")
    return out.select("aid", "eid", "hash_key", "field", "value")


def ad_uv_approx_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                        rsd: float = 0.01) -> DataFrame:
    """Stream form of the approximate uv: per (aid, eid) the state is a count and a
    fixed-size HyperLogLog++ sketch, however many users the key has; results are
    upserted into a table keyed by (aid, eid)."""
    work = work_dir or new_work_dir(spark, "ad_uv_approx")
    table = LatestRows(spark, f"{work}/table", ["aid", "eid"])
    events = keyed_ads(stream_table(spark, folder, "ad_events"))
    aggregate_upsert(events, ["aid", "eid"],
                     [F.count(F.lit(1)).alias("pv"),
                      F.approx_count_distinct("uid", rsd).alias("uv_approx")],
                     table, f"{work}/checkpoint")
    return read_or_empty(spark, table.read(), "aid string, eid string, pv long, uv_approx long")


def window_pv_stream(spark: SparkSession, folder: str, time_col: str = "ts",
                     size: str = "30 s", slide: str | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Stream form of the windowed pv counts: an update-mode windowed aggregate kept
    in a table keyed by (aid, eid, window_start).  Every row counts, late or not,
    so no watermark drops rows; a restart resumes from the saved state."""
    work = work_dir or new_work_dir(spark, "ad_window_pv")
    table = LatestRows(spark, f"{work}/table", ["aid", "eid", "window_start"])
    events = keyed_ads(stream_table(spark, folder, "ad_events")).select("aid", "eid", time_col)
    windowed = with_window(events, time_col, size, slide)
    aggregate_upsert(windowed, ["aid", "eid", "window_start", "window_end"],
                     [F.count(F.lit(1)).alias("pv")], table, f"{work}/checkpoint")
    out = read_or_empty(spark, table.read(), "aid string, eid string, "
                        "window_start timestamp_ntz, window_end timestamp_ntz, pv long")
    return out.select("aid", "eid", "window_start", "window_end", "pv")


def ad_window_history_total_stream(spark: SparkSession, folder: str,
                                   work_dir: str | None = None) -> DataFrame:
    """Stream form of the window history: per-window counts on arrival time kept in
    a table keyed by window (so a replayed micro-batch cannot add a window twice),
    with each key's all-time total after every window computed on read."""
    windows = window_pv_stream(spark, folder, "ingest_ts", "30 s", work_dir=work_dir)
    totals = running(windows.withColumn("_w", epoch_us("window_start")), ["aid", "eid"], ["_w"],
                     [Running("total_pv", "sum", F.col("pv"))])
    return totals.select("aid", "eid", "window_start", "window_end", "pv", "total_pv")


# ------------------------------------------------------------ attribution

def attributed_installs(events: DataFrame) -> DataFrame:
    """Each install with the last click of its user at or before it, however old.

    Clicks and installs are put in one order, in which the latest click so far is a
    running maximum; a user with very many clicks is still processed by many
    tasks. Of clicks at the same time, the one with the larger ``seq`` counts.
    """
    is_click = (F.col("eid") == "click") & F.col("uid").isNotNull() & F.col("aid").isNotNull()
    kept = (events.where((F.col("eid") == "install") | is_click)
            .select("seq", "uid", "aid", "ts", epoch_us("ts").alias("_t"),
                    (F.col("eid") == "install").alias("_install")))
    click = F.when(~F.col("_install"), F.struct("ts", "seq", "aid"))
    out = running(kept, ["uid"], ["_t", "_install", "seq"], [Running("_click", "max", click)])
    return out.where("_install").select(
        "seq", "uid", "aid", "ts", F.col("_click.seq").alias("click_seq"),
        F.col("_click.aid").alias("click_aid"), F.col("_click.ts").alias("click_ts"))


def ad_install_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every install, credited to the ad that its user clicked last before it."""
    return attributed_installs(read_table(spark, folder, "ad_events"))


AD_INSTALL_ATTRIBUTION_SQL = """
WITH c AS (SELECT i.seq, max({'t': k.ts, 's': k.seq, 'a': k.aid}) AS click FROM ad_events i JOIN ad_events k
           ON k.uid = i.uid AND k.ts <= i.ts AND k.eid = 'click' AND k.aid IS NOT NULL
           WHERE i.eid = 'install' GROUP BY i.seq)
SELECT i.seq, i.uid, i.aid, i.ts, click.s AS click_seq, click.a AS click_aid, click.t AS click_ts
FROM ad_events i LEFT JOIN c USING (seq) WHERE i.eid = 'install'
"""
