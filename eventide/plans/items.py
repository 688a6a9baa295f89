"""Jobs over the shop's item actions: hot products, watermarks and late rows,
per-user state and sessions, and redistribution of the action stream."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import late, state
from eventide.operators.ordered import Running, last_n, running
from eventide.operators.partitioning import rebalance, repartition_by_key, with_partition_id
from eventide.operators.ranking import top_n
from eventide.operators.windows import sessions, window_aggregate, with_times
from eventide.functions.time import duration_us, epoch_us
from eventide.session import materialize, new_work_dir
from eventide.sinks.batch_folder import BatchFolder
from eventide.sources.tables import read_table, stream_table
from eventide.sinks.latest_rows import LatestRows
from eventide.streaming.jobs import (
    append_once, late_split_stream, read_or_empty, sessions_upsert, timers_stream,
    window_ranks_upsert,
)
from eventide.streaming.stateful import (
    LastValues, RecentValues, RunningCount, keyed_fold, use_rocksdb_state,
)


# ---------------------------------------------------------------- hot items

def hot_items(actions: DataFrame, size: str = "60 s", slide: str = "10 s",
              n: int = 3) -> DataFrame:
    """The ``n`` most active products per category, event type and sliding window.

    Counts rows per (cid, event, pid) and ``slide`` with map-side partial
    aggregation, brings the counts of a category, event type and span of time
    together, and there adds them up per window and ranks them by count
    descending and product ascending.
    """
    kept = actions.where(F.col("pid").isNotNull() & F.col("cid").isNotNull()
                         & F.col("event").isNotNull()).select("ts", "cid", "event", "pid")
    counts = window_aggregate(kept, "ts", size, ["cid", "event", "pid"],
                              [F.count(F.lit(1)).alias("counts")], slide=slide,
                              combine=[F.sum("counts").alias("counts")], by=["cid", "event"])
    ranked = top_n(counts, ["cid", "event", "span", "start"],
                   [F.col("counts").desc(), F.col("pid").asc()], n, "ord")
    return with_times(ranked, size).select("window_start", "window_end", "cid", "event", "ord", "pid", "counts")


def hot_items_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Every 10 s, the three most active products per category and event type over
    the last 60 s of event time."""
    return hot_items(read_table(spark, folder, "item_actions"))


HOT_ITEMS_TOP_N_SQL = """
WITH a AS (
  SELECT cid, event, pid, epoch_us(ts) AS us FROM item_actions
  WHERE pid IS NOT NULL AND cid IS NOT NULL AND event IS NOT NULL),
w AS (
  SELECT cid, event, pid,
         us - ((us % 10000000) + 10000000) % 10000000 - unnest(range(0, 6)) * 10000000 AS ws
  FROM a),
c AS (SELECT ws, cid, event, pid, count(*) AS counts FROM w GROUP BY ws, cid, event, pid),
r AS (SELECT *, row_number() OVER (PARTITION BY ws, cid, event ORDER BY counts DESC, pid) AS ord
      FROM c)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       cid, event, CAST(ord AS INTEGER) AS ord, pid, counts
FROM r WHERE ord <= 3
"""


# ------------------------------------------------------ watermarks and late rows

def watermarked_window_counts(actions: DataFrame, size: str = "5 s",
                              delay: str = "2 s") -> DataFrame:
    """On-time actions per product and tumbling window; rows whose window the
    watermark (``delay`` behind the largest earlier event time) had closed are left out."""
    kept = actions.where(F.col("pid").isNotNull()).select("seq", "ts", "pid")
    on_time, _ = late.split_late(kept, "ts", "seq", size, delay)
    return (on_time.groupBy("pid", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("actions")))


def item_watermarked_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per product in 5 s event-time windows, counting only rows that arrive
    before the watermark (2 s behind) closes their window."""
    return watermarked_window_counts(read_table(spark, folder, "item_actions"))


def late_actions(actions: DataFrame, size: str = "5 s", delay: str = "0 s",
                 partition_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split actions into per-window on-time counts (main output) and late rows (side output).

    Rows with a NULL pid move the watermark and appear in neither output.
    """
    return late_outputs(tagged_actions(actions, size, delay, partition_col), partition_col)


def tagged_actions(actions: DataFrame, size: str = "5 s", delay: str = "0 s",
                   partition_col: str | None = None) -> DataFrame:
    """Actions with a pid, each with its window and whether that had closed on arrival."""
    cols = ["seq", "ts", "pid"] + ([partition_col] if partition_col else [])
    tagged = late.tag_late(actions.select(*cols), "ts", "seq", size, delay, partition_col)
    return tagged.where(F.col("pid").isNotNull())


def late_outputs(tagged: DataFrame, partition_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """On-time counts per pid and window, and the late rows."""
    on_time, late_rows = (tagged.where(F.col("is_late") == is_late) for is_late in (False, True))
    counts = (on_time.groupBy("pid", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("actions")))
    side = late_rows.select("seq", "pid", "ts", "window_start", "watermark",
                            *([partition_col] if partition_col else []))
    return counts, side


def item_late_rows(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Actions whose 5 s event-time window had already closed on arrival (zero delay).

    The actions are judged once; both outputs are written below ``work_dir``: the
    on-time counts per pid and window to ``on_time``, the late rows, which are
    returned, to ``late``.
    """
    work = work_dir or new_work_dir(spark, "item_late_rows")
    tagged = materialize(tagged_actions(read_table(spark, folder, "item_actions")))
    for name, output in zip(("on_time", "late"), late_outputs(tagged), strict=True):
        output.write.mode("overwrite").parquet(f"{work}/{name}")
    return spark.read.parquet(f"{work}/late")


def user_timers(actions: DataFrame, after: str = "10 s") -> DataFrame:
    """Per user, timers set at (watermark + ``after``) by each action, as they fire."""
    kept = actions.where(F.col("uid").isNotNull()).select("seq", "ts", "uid")
    return late.event_time_timers(kept, "uid", "ts", "seq", after, clock=actions)


def item_event_time_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, timers set by each action at the current watermark plus 10 s,
    reported when the watermark reaches them."""
    return user_timers(read_table(spark, folder, "item_actions"))


# ------------------------------------------------------------ per-user state

def user_last_actions(actions: DataFrame, n: int = 10) -> DataFrame:
    """On each action, the user's last ``n`` actions (oldest first, current last)."""
    kept = actions.where(F.col("uid").isNotNull() & F.col("event").isNotNull())
    return last_n(kept.select("seq", "uid", "event"), ["uid"], "seq", "event", n, "actions")


def item_user_last_actions(spark: SparkSession, folder: str) -> DataFrame:
    """On each action, the user's last ten actions, oldest first."""
    return user_last_actions(read_table(spark, folder, "item_actions")).select(
        "seq", "uid", "actions")


def user_recent_actions(actions: DataFrame, ttl: str = "30 s") -> DataFrame:
    """On each action, the user's actions of the last ``ttl`` of arrival time."""
    kept = actions.where(F.col("uid").isNotNull() & F.col("event").isNotNull())
    out = state.recent_values(kept.select("seq", "uid", "event", "ingest_ts"), ["uid"], "seq",
                              "ingest_ts", "event", ttl, "actions")
    return out.select("seq", "uid", "actions")


def item_user_recent_actions(spark: SparkSession, folder: str) -> DataFrame:
    """On each action, the user's actions of the last 30 s of arrival time, each
    expiring on its own."""
    return user_recent_actions(read_table(spark, folder, "item_actions"))


def user_running_count(actions: DataFrame) -> DataFrame:
    """One counter per user, updated and emitted on every action."""
    kept = actions.where(F.col("uid").isNotNull()).select("seq", "uid")
    return running(kept, ["uid"], ["seq"], [Running("actions", "count", F.lit(1))])


def item_user_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per action, the number of the user's actions so far."""
    return user_running_count(read_table(spark, folder, "item_actions")).select(
        "seq", "uid", "actions")


def user_sessions(actions: DataFrame, time_col: str = "ts", gap: str = "5 s",
                  with_views: bool = True) -> DataFrame:
    """Per-user sessions on ``time_col`` closed by more than ``gap`` without an action."""
    kept = actions.where(F.col("uid").isNotNull())
    aggs = [F.count(F.lit(1)).alias("actions")]
    if with_views:
        aggs.append(F.count(F.when(F.col("event") == "view", F.lit(1))).alias("views"))
    out = sessions(kept.select("seq", "uid", "event", time_col), ["uid"], time_col, gap, aggs)
    return out.select("uid", "session_start", "session_end", *[a for a in
                      (["actions", "views"] if with_views else ["actions"])])


def item_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user activity sessions in event time, closed by 5 s without an action."""
    return user_sessions(read_table(spark, folder, "item_actions"))


def item_user_proctime_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions closed by 5 s of silence in arrival time."""
    return user_sessions(read_table(spark, folder, "item_actions"), "ingest_ts",
                         with_views=False)


# ---------------------------------------------------------- redistribution

def actions_repartition_by_product(spark: SparkSession, folder: str,
                                   partitions: int = 8) -> DataFrame:
    """Item actions hash-partitioned on the product, with the partition of each row."""
    actions = read_table(spark, folder, "item_actions")
    placed = repartition_by_key(actions, partitions, ["pid"])
    return with_partition_id(placed).select("seq", "pid", "part")


def actions_rebalance(spark: SparkSession, folder: str, partitions: int = 8,
                      mode: str = "round_robin") -> DataFrame:
    """Item actions spread evenly (round-robin or at random) over ``partitions``."""
    actions = read_table(spark, folder, "item_actions")
    return with_partition_id(rebalance(actions, partitions, mode)).select(
        "seq", "uid", "pid", "part")


# ------------------------------------------------------------------ cleaning

EVENTS = ("view", "addCart", "fav", "pay", "share")


def cleaned_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean action table, and the rows that can't be used, each with its reason.

    Event types are read without spaces around them and whatever the case of
    A-Z, and get one spelling. Rows that agree in time, user, event, product and
    category are one action sent again: the first by ``seq`` stays, with their number.
    """
    letters = ascii_uppercase, ascii_lowercase
    read = F.translate(F.trim("event"), *letters)
    event = F.coalesce(*[F.when(read == name.translate(str.maketrans(*letters)), name) for name in EVENTS])
    reason = (F.when(F.col("event").isNull(), "no event").when(event.isNull(), "unknown event")
              .when(F.col("uid").isNull(), "no user").when(F.col("pid").isNull(), "no product"))
    judged = actions.withColumn("reason", reason)
    usable = judged.where(F.col("reason").isNull()).withColumn("event", event)
    clean = usable.groupBy("ts", "uid", "event", "pid", "cid").agg(
        F.min(F.struct("seq", "ingest_ts")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return (clean.select("first.seq", "ts", "uid", "event", "pid", "cid", "first.ingest_ts", "copies"),
            judged.where(F.col("reason").isNotNull()))


def item_actions_clean(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Write the clean actions to ``clean`` and the unusable rows to ``set_aside`` below
    ``work_dir``; the clean ones are returned."""
    work = work_dir or new_work_dir(spark, "item_actions_clean")
    for name, rows in zip(("clean", "set_aside"),
                          cleaned_actions(read_table(spark, folder, "item_actions")), strict=True):
        rows.write.mode("overwrite").parquet(f"{work}/{name}")
    return spark.read.parquet(f"{work}/clean")


# ------------------------------------------------------------ expected-result SQL

_WATERMARKED = """
WITH a AS (SELECT seq, pid, ts, epoch_us(ts) AS us FROM item_actions {where}),
b AS (SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - {delay} AS wm,
             us - ((us % 5000000) + 5000000) % 5000000 AS ws FROM a)
"""
ITEM_LATE_ROWS_SQL = _WATERMARKED.format(delay=0, where="") + """
SELECT seq, pid, ts, make_timestamp(ws) AS window_start, make_timestamp(wm) AS watermark
FROM b WHERE pid IS NOT NULL AND ws + 5000000 <= wm
"""
ITEM_WATERMARKED_WINDOW_COUNTS_SQL = _WATERMARKED.format(delay=2000000, where="WHERE pid IS NOT NULL") + """
SELECT pid, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*) AS actions
FROM b WHERE wm IS NULL OR ws + 5000000 > wm GROUP BY pid, ws
"""

ITEM_EVENT_TIME_TIMERS_SQL = """
WITH a AS (SELECT seq, uid, epoch_us(ts) AS us FROM item_actions WHERE uid IS NOT NULL),
b AS (SELECT uid, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS wm FROM a)
SELECT DISTINCT uid, make_timestamp(wm + 10000000) AS fire_time FROM b
WHERE wm IS NOT NULL AND wm + 10000000 <= (SELECT max(epoch_us(ts)) FROM item_actions)
"""

ITEM_USER_LAST_ACTIONS_SQL = """
WITH a AS (SELECT seq, uid, event FROM item_actions WHERE uid IS NOT NULL AND event IS NOT NULL)
SELECT r.seq, r.uid, list(o.event ORDER BY o.seq) AS actions
FROM a r JOIN a o ON o.uid = r.uid AND o.seq <= r.seq
WHERE (SELECT count(*) FROM a x WHERE x.uid = r.uid AND x.seq > o.seq AND x.seq <= r.seq) < 10
GROUP BY r.seq, r.uid
"""

ITEM_USER_RECENT_ACTIONS_SQL = """
WITH a AS (SELECT seq, uid, event, ingest_ts FROM item_actions
           WHERE uid IS NOT NULL AND event IS NOT NULL)
SELECT r.seq, r.uid, list(o.event ORDER BY o.seq) AS actions
FROM a r JOIN a o ON o.uid = r.uid AND o.seq <= r.seq
                 AND r.ingest_ts - o.ingest_ts < INTERVAL 30 SECOND
GROUP BY r.seq, r.uid
"""

ITEM_USER_RUNNING_COUNT_SQL = """
SELECT seq, uid, count(*) OVER (PARTITION BY uid ORDER BY seq) AS actions
FROM item_actions WHERE uid IS NOT NULL
"""

_SESSIONS = """
WITH a AS (SELECT uid, {t} AS t, event, seq FROM item_actions WHERE uid IS NOT NULL),
b AS (SELECT *, lag(t) OVER (PARTITION BY uid ORDER BY t, seq) AS prev FROM a),
c AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
                OVER (PARTITION BY uid ORDER BY t, seq) AS sid FROM b)
SELECT uid, min(t) AS session_start, max(t) + INTERVAL 5 SECOND AS session_end,
       count(*) AS actions{views}
FROM c GROUP BY uid, sid
"""
ITEM_USER_SESSIONS_SQL = _SESSIONS.format(
    t="ts", views=", count(*) FILTER (WHERE event = 'view') AS views")
ITEM_USER_PROCTIME_SESSIONS_SQL = _SESSIONS.format(t="ingest_ts", views="")


# ------------------------------------------------------- stream forms of state

def _keyed_stream_job(spark: SparkSession, stream: DataFrame, key: str, processor,
                      schema: str, job: str, work_dir: str | None) -> DataFrame:
    use_rocksdb_state(spark)
    work = work_dir or new_work_dir(spark, job)
    sink = BatchFolder(spark, f"{work}/out")
    append_once(keyed_fold(stream, key, processor, schema), sink, f"{work}/checkpoint")
    return read_or_empty(spark, sink.read(), schema).select(
        *[c.split()[0] for c in schema.split(", ")])


def item_user_running_count_stream(spark: SparkSession, folder: str,
                                   work_dir: str | None = None) -> DataFrame:
    """Stream form: one stored counter per user, updated and emitted on every action."""
    acts = stream_table(spark, folder, "item_actions").where(F.col("uid").isNotNull())
    return _keyed_stream_job(spark, acts.select("seq", "uid"), "uid",
                             RunningCount("uid", name="actions"),
                             "seq long, uid string, actions long", "item_user_running_count",
                             work_dir)


def item_user_last_actions_stream(spark: SparkSession, folder: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Stream form: on each action, the user's last ten actions kept as bounded state."""
    acts = stream_table(spark, folder, "item_actions").where(
        F.col("uid").isNotNull() & F.col("event").isNotNull())
    return _keyed_stream_job(spark, acts.select("seq", "uid", "event"), "uid",
                             LastValues("uid", "event", 10, name="actions"),
                             "seq long, uid string, actions array<string>",
                             "item_user_last_actions", work_dir)


def item_user_recent_actions_stream(spark: SparkSession, folder: str,
                                    work_dir: str | None = None) -> DataFrame:
    """Stream form: on each action, the user's actions of the last 30 s of arrival
    time; the state holds only elements that have not expired."""
    acts = stream_table(spark, folder, "item_actions").where(
        F.col("uid").isNotNull() & F.col("event").isNotNull())
    acts = acts.select("seq", "uid", "event", epoch_us("ingest_ts").alias("clock"))
    return _keyed_stream_job(spark, acts, "uid",
                             RecentValues("uid", "event", "clock", duration_us("30 s"),
                                          name="actions"),
                             "seq long, uid string, actions array<string>",
                             "item_user_recent_actions", work_dir)


def hot_items_top_n_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                           size: str = "60 s", slide: str = "10 s", n: int = 3) -> DataFrame:
    """Stream form of the hot-items ranking: each micro-batch stores its counts per
    ``slide`` and re-ranks the windows it touched into a table keyed by
    (window_start, cid, event, ord).  Every row counts, late or not."""
    work = work_dir or new_work_dir(spark, "hot_items_top_n")
    acts = stream_table(spark, folder, "item_actions").where(
        F.col("pid").isNotNull() & F.col("cid").isNotNull() & F.col("event").isNotNull())
    groups = ["window_start", "cid", "event"]
    ranking = LatestRows(spark, f"{work}/ranking", groups + ["ord"])
    window_ranks_upsert(acts, "ts", size, slide, ["cid", "event"], "pid", n, "ord",
                        BatchFolder(spark, f"{work}/panes"), ranking, f"{work}/checkpoint")
    out = read_or_empty(spark, ranking.read(),
                        "window_start timestamp_ntz, cid string, event string, ord int, "
                        "pid string, window_end timestamp_ntz, counts long")
    return out.select("window_start", "window_end", "cid", "event", "ord", "pid", "counts")


def item_user_sessions_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                              gap: str = "5 s") -> DataFrame:
    """Stream form of the per-user sessions: a table of sessions, in which a late row that
    closes a gap makes one session of two.  Every row counts, however late."""
    work = work_dir or new_work_dir(spark, "item_user_sessions")
    table = LatestRows(spark, f"{work}/sessions", ["uid", "session_start"])
    acts = stream_table(spark, folder, "item_actions").where(F.col("uid").isNotNull())
    sessions_upsert(acts, "uid", "ts", duration_us(gap),
                    {"actions": F.lit(1), "views": (F.col("event") == "view").cast("int")}, table,
                    f"{work}/checkpoint")
    out = read_or_empty(spark, table.read(), "uid string, session_start timestamp_ntz, "
                        "session_end timestamp_ntz, actions long, views long")
    return out.select("uid", "session_start", "session_end", "actions", "views")


def late_actions_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                        size: str = "5 s", delay: str = "0 s") -> tuple[DataFrame, DataFrame]:
    """Stream form of the late-row split: (on-time counts per pid and window, late rows).

    Each micro-batch judges its rows against the stored high-water mark and the
    rows before them, exactly as the batch rule does, so any split of the input
    into micro-batches gives the batch result.
    """
    work = work_dir or new_work_dir(spark, "late_actions")
    counts = LatestRows(spark, f"{work}/counts", ["pid", "window_start"])
    late_rows = BatchFolder(spark, f"{work}/late")
    marks = LatestRows(spark, f"{work}/watermark", ["k"])
    acts = stream_table(spark, folder, "item_actions")
    late_split_stream(acts.select("seq", "ts", "pid"), "pid", "ts", "seq", duration_us(size),
                      duration_us(delay), counts, late_rows, marks, f"{work}/checkpoint")
    on_time = read_or_empty(spark, counts.read(), "pid string, window_start timestamp_ntz, "
                            "window_end timestamp_ntz, actions long")
    late = read_or_empty(spark, late_rows.read(), "seq long, pid string, ts timestamp_ntz, "
                         "window_start timestamp_ntz, watermark timestamp_ntz")
    return (on_time.select("pid", "window_start", "window_end", "actions"),
            late.select("seq", "pid", "ts", "window_start", "watermark"))


def user_timers_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                       after: str = "10 s") -> DataFrame:
    """Stream form of the per-user event-time timers: each timer is reported once,
    in the micro-batch whose rows move the watermark to or past it."""
    work = work_dir or new_work_dir(spark, "item_event_time_timers")
    pending = LatestRows(spark, f"{work}/pending", ["uid", "fire"])
    fired = BatchFolder(spark, f"{work}/fired")
    marks = LatestRows(spark, f"{work}/watermark", ["k"])
    acts = stream_table(spark, folder, "item_actions").where(F.col("uid").isNotNull())
    timers_stream(acts.select("seq", "ts", "uid"), "uid", "ts", "seq", duration_us(after),
                  pending, fired, marks, f"{work}/checkpoint")
    out = read_or_empty(spark, fired.read(), "uid string, fire_time timestamp_ntz")
    return out.select("uid", "fire_time")

ITEM_ACTIONS_CLEAN_SQL = """
WITH e(event) AS (VALUES ('view'), ('addCart'), ('fav'), ('pay'), ('share'))
SELECT min(seq) AS seq, ts, uid, e.event, pid, cid, arg_min(ingest_ts, seq) AS ingest_ts, count(*) AS copies
FROM item_actions a JOIN e ON lower(e.event) =
     translate(trim(a.event, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE uid IS NOT NULL AND pid IS NOT NULL GROUP BY ts, uid, e.event, pid, cid
"""
