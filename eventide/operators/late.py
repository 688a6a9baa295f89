"""Watermarks, late rows and event-time timers over arrival order.

A watermark at a row is the largest event time among rows that arrived
before it, minus an allowed delay.  A row is late when its window had already
closed, i.e. ``window_end <= watermark``; an out-of-order row whose window is
still open is not late.  The largest earlier event time is a running maximum
in ``seq`` order, computed by the chunked running aggregates, so no single
task scans the whole stream.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import add_time, duration_us, epoch_us, from_epoch_us
from eventide.operators.ordered import Running, running


# Running maxima kept at once; more source partitions take more passes.
PARTITIONS_PER_PASS = 64


def with_watermark_column(df: DataFrame, time_col: str, seq: str, delay: str | int = 0,
                          name: str = "watermark", partition_col: str | None = None
                          ) -> DataFrame:
    """Add the watermark each row meets on arrival (NULL for the first row).

    With ``partition_col`` each source partition keeps its own maximum and the
    watermark is the smallest of them, counted only once every partition has
    produced a row (the slowest partition governs).
    """
    delay_us = duration_us(delay)
    d = df.withColumn("_t", epoch_us(time_col))
    if partition_col is None:
        d = running(d, [], [seq], [Running("_wm", "max", F.col("_t"), inclusive=False)])
    else:
        d = _partitioned_watermark(d, seq, partition_col)
    return d.withColumn(name, from_epoch_us(F.col("_wm") - delay_us)).drop("_t", "_wm")


def _partitioned_watermark(d: DataFrame, seq: str, partition_col: str) -> DataFrame:
    # Running maximum of each source partition, then the minimum over partitions
    # of their latest maxima.  A partition's maximum only changes on its own
    # rows, so the minimum over partitions at a row is the minimum, over the
    # partitions seen so far, of the running maximum at their latest row.
    parts = [r[0] for r in d.select(partition_col).distinct().collect()]
    d = d.withColumns({"_wm": F.lit(None).cast("long"), "_all": F.lit(True)})
    for first in range(0, len(parts), PARTITIONS_PER_PASS):
        specs = [Running(f"_m{i}", "max",
                         F.when(F.col(partition_col).eqNullSafe(F.lit(p)), F.col("_t")),
                         inclusive=False)
                 for i, p in enumerate(parts[first:first + PARTITIONS_PER_PASS])]
        names = [s.name for s in specs]
        d = running(d, [], [seq], specs)
        seen = F.col("_all")
        for name in names:
            seen = seen & F.col(name).isNotNull()
        d = d.withColumns({"_all": seen, "_wm": F.least("_wm", F.lit(None).cast("long"), *names)})
        d = d.drop(*names)
    return d.withColumn("_wm", F.when(F.col("_all"), F.col("_wm"))).drop("_all")


def split_late(df: DataFrame, time_col: str, seq: str, size: str | int,
               delay: str | int = 0, partition_col: str | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """Tag rows as on time or late for tumbling windows of ``size``.

    Returns ``(on_time, late)``, both with ``window_start``, ``window_end`` and
    ``watermark`` columns.  The two come from one tagged DataFrame, so they
    partition the input exactly.
    """
    tagged = tag_late(df, time_col, seq, size, delay, partition_col)
    return tagged.where(~F.col("is_late")), tagged.where(F.col("is_late"))


def tag_late(df: DataFrame, time_col: str, seq: str, size: str | int, delay: str | int = 0,
             partition_col: str | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``is_late`` to every row."""
    size_us = duration_us(size)
    tagged = with_watermark_column(df, time_col, seq, delay, partition_col=partition_col)
    us = epoch_us(time_col)
    tagged = (tagged.withColumn("window_start", from_epoch_us(us - F.pmod(us, F.lit(size_us))))
              .withColumn("window_end", add_time("window_start", size_us))
              .withColumn("is_late", F.coalesce(F.col("window_end") <= F.col("watermark"),
                                                F.lit(False))))
    return tagged


def event_time_timers(df: DataFrame, key: str, time_col: str, seq: str,
                      after: str | int, clock: DataFrame | None = None) -> DataFrame:
    """Timers each row sets for its key at (watermark + ``after``), and which fire.

    The first row has no watermark and sets nothing; equal (key, time) timers
    are one timer; a timer fires once the watermark reaches it, and the last
    watermark is the largest event time of ``clock`` (by default ``df``), which may
    have rows that set no timer.  Returns ``(key, fire_time)``.
    """
    after_us = duration_us(after)
    d = df.withColumn("_t", epoch_us(time_col))
    d = running(d, [], [seq], [Running("_wm", "max", F.col("_t"), inclusive=False)])
    timers = (d.where(F.col("_wm").isNotNull())
              .select(key, (F.col("_wm") + after_us).alias("_fire")).distinct())
    final = (df if clock is None else clock).agg(F.max(epoch_us(time_col))).scalar()
    fired = timers.where(F.col("_fire") <= final)
    return fired.select(key, from_epoch_us(F.col("_fire")).alias("fire_time"))
