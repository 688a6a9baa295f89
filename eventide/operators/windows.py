"""Time windows: tumbling, sliding, cumulating and session windows, plus count windows.

All time windows are epoch-aligned and half-open ``[start, end)``; windows
without rows are absent.  Event-time and processing-time windows are the same
operator applied to different columns (``ts`` or the stored ``ingest_ts``), so
processing-time results repeat on replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import add_time, duration_us, epoch_us, floor_time, from_epoch_us
from eventide.operators.ordered import Running, row_number, running_since_pause


def _seconds(duration: str | int) -> str:
    us = duration_us(duration)
    return f"{us} microseconds"


def with_window(df: DataFrame, time_col: str, size: str | int,
                slide: str | int | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; sliding windows repeat the row per window."""
    if slide is None or duration_us(slide) == duration_us(size):
        start = floor_time(time_col, size)
        return df.withColumn("window_start", start).withColumn(
            "window_end", add_time("window_start", size))
    w = F.window(time_col, _seconds(size), _seconds(slide))
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


# Sizes of a window that one span of time holds. A pane whose windows start in two spans
# goes to both, with four sizes about every fifth; longer spans gather more of a busy key.
SPAN_SIZES = 4


def span_start(us: Column, size: str | int) -> Column:
    """Start of the span in which a window that starts at ``us`` lies, in microseconds."""
    return us - F.pmod(us, F.lit(SPAN_SIZES * duration_us(size)))


def sliding_sums(panes: DataFrame, size: str | int, slide: str | int, by: Sequence[str],
                 items: Sequence[str], value: str, of: DataFrame | None = None) -> DataFrame:
    """Sum of ``value`` per ``by``, ``items`` and sliding window, laid out for comparing the
    items of a window: grouping by ``by``, ``span`` and ``start`` needs no further shuffle.

    ``panes`` holds values of intervals of ``slide``, which divides ``size``; ``pane`` and
    the ``start`` of a window are in microseconds (see ``with_times``).  With ``of``, only
    windows that equal one of its rows in the three grouping columns are made.

    Panes are copied into windows after the shuffle, and none of the sums is kept in a
    table of all windows: the first pane of an item in a window stands for it there, with
    the sum up to the window's end.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane, start = F.col("pane"), F.col("start")
    spans = F.sequence(span_start(pane - size_us + slide_us, size), span_start(pane, size),
                       F.lit(SPAN_SIZES * size_us))
    placed = panes.withColumn("span", F.explode(spans))
    if of is not None:
        placed = placed.join(of.select(*by, "span").distinct(), [*by, "span"], "left_semi")
    item = Window.partitionBy(*by, "span", *items).orderBy("pane")
    sums = F.array(*(F.sum(value).over(item.rangeBetween(0, size_us - (back + 1) * slide_us))
                     for back in range(size_us // slide_us)))
    new = F.least((pane - F.lag("pane").over(item)) / slide_us, F.lit(size_us // slide_us))
    windowed = (placed.repartition(*by, "span")
                .select(*by, "span", *items, "pane", F.slice(sums, F.lit(1), new.cast("int")).alias("_sums"))
                .select(*by, "span", *items, "pane", F.posexplode("_sums").alias("_back", value))
                .withColumn("start", pane - F.col("_back") * F.lit(slide_us))
                .where(span_start(start, size) == F.col("span")))
    if of is not None:
        windowed = windowed.join(of, [*by, "span", "start"], "left_semi")
    return windowed.select(*by, "span", "start", *items, value)


def with_times(df: DataFrame, size: str | int) -> DataFrame:
    """``window_start`` and ``window_end`` in place of ``span`` and ``start``."""
    return (df.withColumn("window_start", from_epoch_us(F.col("start")))
            .withColumn("window_end", add_time("window_start", size)).drop("span", "start"))


def window_aggregate(df: DataFrame, time_col: str, size: str | int, keys: Sequence[str],
                     aggs: Sequence[Column], slide: str | int | None = None,
                     combine: Sequence[Column] = (), by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per key and time window (tumbling, or sliding when ``slide`` is given).

    The aggregate is a plain ``groupBy``: Spark combines partial results on the
    map side, so a hot key only costs one partial row per task.

    ``combine`` adds up the columns that ``aggs`` makes.  When it is given and
    ``slide`` divides ``size``, rows are aggregated once per pane of ``slide``, and
    the panes rather than the rows are copied into the windows that hold them.

    ``by`` names those of the keys within which the windows are compared next.  The result
    is then laid out as that of ``sliding_sums``; ``aggs`` must be one count or sum.
    """
    if combine and slide is not None and duration_us(size) % duration_us(slide) == 0:
        if by:
            us = epoch_us(time_col)
            panes = df.groupBy(*keys, (us - F.pmod(us, F.lit(duration_us(slide)))).alias("pane")).agg(*aggs)
            return sliding_sums(panes, size, slide, by, [k for k in keys if k not in by], panes.columns[-1])
        df = df.groupBy(*keys, floor_time(time_col, slide).alias("_pane")).agg(*aggs)
        time_col, aggs = "_pane", combine
    windowed = with_window(df, time_col, size, slide)
    if by:
        start = epoch_us("window_start")
        return windowed.groupBy(*keys, span_start(start, size).alias("span"), start.alias("start")).agg(*aggs)
    return windowed.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def cumulate_aggregate(df: DataFrame, time_col: str, step: str | int, max_size: str | int,
                       keys: Sequence[str], aggs: Sequence[Column],
                       combine: Sequence[Column]) -> DataFrame:
    """Cumulating windows: within each period of ``max_size`` the windows share a start
    and end at every ``step``; a row counts in each window of its period ending after it.

    Rows are aggregated once per step; ``combine`` adds up the steps' columns.
    """
    step_us, max_us = duration_us(step), duration_us(max_size)
    if max_us % step_us:
        raise ValueError("max_size must be a multiple of step")
    steps = max_us // step_us
    df = df.groupBy(*keys, floor_time(time_col, step).alias("_pane")).agg(*aggs)
    us = epoch_us("_pane")
    period_start = us - F.pmod(us, F.lit(max_us))
    first = F.floor((us - period_start) / F.lit(step_us)).cast("int") + 1
    exploded = (df.withColumn("_p", period_start)
                .withColumn("_k", F.explode(F.sequence(first, F.lit(steps)))))
    exploded = (exploded.withColumn("window_start", from_epoch_us(F.col("_p")))
                .withColumn("window_end",
                            from_epoch_us(F.col("_p") + F.col("_k").cast("long") * step_us)))
    return exploded.groupBy(*keys, "window_start", "window_end").agg(*combine)


def sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: str | int,
             aggs: Sequence[Column], tie: str = "seq") -> DataFrame:
    """Per-key sessions: a row more than ``gap`` after the previous one starts a new session.

    Rows exactly ``gap`` apart share a session.  ``session_end`` is the last
    row's time plus ``gap``.  The start of each row's session is a running
    minimum that starts again after a pause, so a very active key is still
    processed by many tasks; the sessions are then a grouped aggregate.
    """
    gap_us = duration_us(gap)
    d = running_since_pause(df.withColumn("_t", epoch_us(time_col)), keys, ["_t", tie], "_t",
                            gap_us + 1, [Running("_sess", "min", F.col("_t"))])
    out = d.groupBy(*keys, "_sess").agg(F.max("_t").alias("_last"), *aggs)
    return (out.withColumn("session_start", from_epoch_us(F.col("_sess")))
            .withColumn("session_end", from_epoch_us(F.col("_last") + gap_us))
            .drop("_sess", "_last"))


def count_blocks(df: DataFrame, keys: Sequence[str], order: str, size: int,
                 aggs: Sequence[Column]) -> DataFrame:
    """Tumbling count windows: consecutive blocks of ``size`` rows per key, in ``order``.

    Only complete blocks appear.  Positions come from the chunked row number,
    so a hot key (or no key at all) is still numbered in parallel.
    """
    numbered = row_number(df, keys, [order], "_rn")
    numbered = numbered.withColumn("block", F.floor((F.col("_rn") - 1) / size).cast("long") + 1)
    out = numbered.groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return out.where(F.col("_rows") == size).drop("_rows")


def count_sliding(df: DataFrame, order: str, value: str, size: int, slide: int,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Sliding count windows: every ``slide`` rows, the sum of at most the last ``size``.

    Rows are summed in panes of ``slide`` rows; each pane is sent to the
    ``size / slide`` windows that contain it and the windows are summed by a
    grouped aggregate.  A window is emitted once its last row exists.
    Returns ``end_row``, ``rows`` and ``total``.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per = size // slide
    numbered = row_number(df, keys, [order], "_rn")
    panes = (numbered.withColumn("_pane", F.floor((F.col("_rn") - 1) / slide).cast("long"))
             .groupBy(*keys, "_pane")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")))
    spread = panes.withColumn("_k", F.explode(F.sequence(F.col("_pane") + 1,
                                                         F.col("_pane") + per)))
    wins = spread.groupBy(*keys, "_k").agg(
        F.sum("_n").cast("int").alias("rows"), F.sum("_s").alias("total"),
        F.max(F.when((F.col("_pane") == F.col("_k") - 1) & (F.col("_n") == slide),
                     F.lit(1))).alias("_complete"))
    return (wins.where(F.col("_complete") == 1)
            .withColumn("end_row", F.col("_k") * slide)
            .select(*keys, "end_row", "rows", "total"))
