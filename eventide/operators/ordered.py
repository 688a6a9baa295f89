"""Running aggregates in arrival order that stay parallel when a key is hot.

A running aggregate per key is naturally written as a window function
``partitionBy(key).orderBy(seq)``.  That puts every row of a key into one task,
so a key holding a third of the table would be sorted by a single task.  The
operators here split each key's rows into *chunks*, consecutive ranges of the
ordering column:

1. every row gets the chunk that its place in the order falls into;
2. the rows are shuffled once, to ``(key, chunk)``, and a window over that
   partitioning gives the running value inside the chunk;
3. a grouped aggregate (partial on the map side) gives one row per chunk,
   and a window over that small table gives, per chunk, the aggregate of all
   earlier chunks of the key (the *carry*);
4. the carry joins back on ``(key, chunk)``; the rows are already partitioned
   that way, so only the small carry table moves.

No task ever sees more than one chunk of one key, and the chunks are cut by the
quantiles of the order, so one holds a bounded number of rows even if one key
owns the whole table, rows come in bursts, or a few rows carry stray times.
When ``running`` sizes the chunks itself and the keys are many (so that
per-chunk totals of every key would approach the row count), a counting pass
first finds the keys with more rows than a chunk holds; only those are cut
into chunks, and all other keys are finished by a plain window over their
own rows.
The same machinery with no key gives global running values (row numbers,
watermarks) without an unpartitioned window over raw rows.

Supported combiners are ``sum``, ``count``, ``min`` and ``max``.  ``max`` and
``min`` over structs cover "row holding the extreme" (``max_by``) and "last
value by order" (max of ``struct(order, value)``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from eventide.functions.util import as_col, floor_div

CHUNK = "_chunk"
# Upper bound on rows one chunk of one key may hold.
MAX_ROWS_PER_CHUNK = 1 << 20
# Lower bound, so small inputs are not cut into many tiny tasks.
MIN_ROWS_PER_CHUNK = 4096
# Sections of the order, of about equally many rows, that get chunks of their own width.
MAX_SECTIONS = 32


@dataclass(frozen=True)
class Chunks:
    """Consecutive ranges of an ordering column.

    From each of ``starts`` on, chunks have the width of the same place in
    ``widths``; values below the first start are cut by the first width.
    """

    starts: tuple[int, ...]
    widths: tuple[int, ...]

    def of(self, order: Column) -> Column:
        """The number of each row's chunk; numbers rise with the order."""
        chunk, number = None, 0
        for i, (start, width) in enumerate(zip(self.starts, self.widths)):
            own = floor_div(order - start, width) + number
            chunk = own if chunk is None else F.when(order < start, chunk).otherwise(own)
            if i + 1 < len(self.starts):
                number += (self.starts[i + 1] - start) // width + 1
        return chunk


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``fn`` of ``expr`` over the key's earlier rows.

    ``inclusive`` frames end at the current row; exclusive frames end just
    before it (the value "so far, not counting this row").
    """

    name: str
    fn: str
    expr: Column
    inclusive: bool = True


_PARTIAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# How partial results of earlier chunks combine: counts add up.
_CARRY = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if fn == "count":
        return F.coalesce(carry, F.lit(0)).cast("long") + local
    if fn == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _chunking(df: DataFrame, order_col: str, rows_per_chunk: int | None,
              keys: Sequence[str] = ()) -> tuple[Chunks, int, int, int]:
    """Chunks, rows per chunk, number of rows and (estimated) distinct keys."""
    steps = [i / MAX_SECTIONS for i in range(MAX_SECTIONS + 1)]
    aggs = [F.percentile_approx(F.col(order_col).cast("long"), steps).alias("cuts"),
            F.count(order_col).alias("n")]
    if keys:
        aggs.append(F.approx_count_distinct(F.struct(*keys), 0.05).alias("k"))
    stats = df.agg(*aggs).first()
    if stats is None or not stats["n"]:
        return Chunks((0,), (1,)), rows_per_chunk or MIN_ROWS_PER_CHUNK, 0, 0
    n = int(stats["n"])
    if rows_per_chunk is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_chunk = min(MAX_ROWS_PER_CHUNK, max(MIN_ROWS_PER_CHUNK, n // (4 * cores)))
    return (_sections(stats["cuts"], n, rows_per_chunk), rows_per_chunk, n,
            int(stats["k"]) if keys else 1)


def _sections(cuts: Sequence[int], rows: int, rows_per_chunk: int) -> Chunks:
    """Chunks of about ``rows_per_chunk`` rows, from evenly spaced quantiles of the order."""
    if rows <= rows_per_chunk:
        return Chunks((cuts[0],), (cuts[-1] - cuts[0] + 1,))
    each = rows / (len(cuts) - 1)
    # Equal quantiles are one value with many rows, which can't be cut.
    spans = [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]) if hi > lo] or [(cuts[0], 1)]
    # A stray value stretches only the section that it ends, so a section never has
    # wider chunks than the ones beside it.
    widths = [min(width for _, width in spans[max(0, i - 1):i + 2]) for i in range(len(spans))]
    starts, narrowest, widest = [], [], []
    for (start, _), width in zip(spans, widths):
        if starts and max(width, widest[-1]) <= 2 * min(width, narrowest[-1]):
            narrowest[-1], widest[-1] = min(width, narrowest[-1]), max(width, widest[-1])
        else:  # much denser or sparser than the section before
            starts.append(start)
            narrowest.append(width)
            widest.append(width)
    return Chunks(tuple(starts),
                  tuple(max(1, math.ceil(width * rows_per_chunk / each)) for width in narrowest))


def chunk_span(df: DataFrame, order_col: str, rows_per_chunk: int | None = None) -> Chunks:
    """Chunks of ``order_col`` that hold about ``rows_per_chunk`` rows each.

    One small aggregate (quantiles and count of one column) sizes them.  When
    ``rows_per_chunk`` is not given it is picked so that the table splits into
    several chunks per core, capped at ``MAX_ROWS_PER_CHUNK``.
    """
    return _chunking(df, order_col, rows_per_chunk)[0]


# At most this many hot keys are broadcast to tag their rows; beyond it the
# tagging is a shuffle join.
HOT_KEYS_BROADCAST_MAX = 200_000


def _hot_keys(df: DataFrame, keys: list[str], threshold: int, rows: int) -> DataFrame:
    """The keys with more than ``threshold`` rows.

    A grouped count (partial on the map side) finds them.  There are at most
    ``rows / threshold``, so they are broadcast when that bound is under
    ``HOT_KEYS_BROADCAST_MAX`` and shuffle-joined otherwise.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > threshold).select(
        *[F.col(k).alias(f"_hk{i}") for i, k in enumerate(keys)], F.lit(True).alias("_hot"))
    return F.broadcast(hot) if rows // max(threshold, 1) <= HOT_KEYS_BROADCAST_MAX else hot


def _chunker(df: DataFrame, keys: list[str], order: str, span: Chunks | int | None,
             rows_per_chunk: int | None, hot_keys: bool | None
             ) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``_hot`` and the chunk to rows of ``df`` or of a part of it.

    With many keys the per-(key, chunk) totals approach the row count; then only
    keys with more rows than a chunk holds are cut into chunks.  The rows of
    every other key stay together (their chunk is NULL) and need no carry.
    With few keys every key is cut, without a counting pass.
    """
    hot = None
    if span is None:
        span, rows_per_chunk, rows, distinct = _chunking(df, order, rows_per_chunk, keys)
        chunks = max(1, rows // max(rows_per_chunk, 1))
        if keys and (distinct * chunks > rows // 10 if hot_keys is None else hot_keys):
            hot = _hot_keys(df, keys, rows_per_chunk, rows)
    place = F.col(order).cast("long")
    chunk = span.of(place) if isinstance(span, Chunks) else floor_div(place, span)

    def add(frame: DataFrame) -> DataFrame:
        if hot is None:
            return frame.withColumns({"_hot": F.lit(True), CHUNK: chunk})
        cond = [F.col(k).eqNullSafe(F.col(f"_hk{i}")) for i, k in enumerate(keys)]
        tagged = frame.join(hot, cond, "left").drop(*[f"_hk{i}" for i in range(len(keys))])
        return (tagged.withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))
                .withColumn(CHUNK, F.when(F.col("_hot"), chunk)))

    return add


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a non-null value plus a null flag.

    Plain equality on these columns equals null-safe equality on the keys, and
    the join and the windows can then share one hash partitioning.
    """
    defaults = {T.StringType: "", T.LongType: 0, T.IntegerType: 0, T.DoubleType: 0.0,
                T.BooleanType: False}
    out: list[str] = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = defaults.get(type(dtype))
        if default is None:
            df = df.withColumn(f"_k{i}", F.coalesce(F.col(k).cast("string"), F.lit("")))
        else:
            df = df.withColumn(f"_k{i}", F.coalesce(F.col(k), F.lit(default)))
        df = df.withColumn(f"_n{i}", F.col(k).isNull())
        out += [f"_k{i}", f"_n{i}"]
    return df, out


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            specs: Sequence[Running], span: Chunks | int | None = None,
            rows_per_chunk: int | None = None, hot_keys: bool | None = None,
            totals: DataFrame | None = None) -> DataFrame:
    """Add one column per spec: its running value per key in ``order``.

    ``order[0]`` must be integral (use ``epoch_us`` for times); further order
    columns break ties.  Rows with equal ``order[0]`` always share a chunk, so
    the result is the one a single ordered pass would give.  ``hot_keys``
    forces (True) or skips (False) chunking only the hot keys; by default it
    is chosen from the estimated number of keys when the chunks are sized here.

    The totals of chunks come from a second read of ``df``.  Where ``df`` was costly
    to make, ``totals`` can name a plainer table that adds up to the same: it has
    ``keys``, ``order[0]`` and the columns that the specs read, and a row in each
    chunk that ``df`` has rows in.
    """
    keys, order = list(keys), list(order)
    chunked = _chunker(df, keys, order[0], span, rows_per_chunk, hot_keys)

    def prepared(frame: DataFrame) -> tuple[DataFrame, list[str]]:
        frame, ik = _null_safe_keys(chunked(frame), keys)
        return frame.withColumns({f"_v_{s.name}": s.expr for s in specs}), ik

    # One shuffle of the rows, to (key, chunk); the running value inside the
    # chunk comes from a window over that partitioning.
    base, ik = prepared(df)
    within = Window.partitionBy(*ik, CHUNK).orderBy(*order)
    local = base.select("*", *[
        _PARTIAL[s.fn](f"_v_{s.name}").over(
            within.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        ).alias(f"_l_{s.name}") for s in specs])

    # Chunk totals of the chunked keys, aggregated on the map side before a
    # small shuffle (one row per key and chunk).  The carry of earlier chunks is
    # a window over that small table; rows without a carry row take the identity.
    summed = base if totals is None else prepared(totals)[0]
    partial = summed.where(F.col("_hot")).groupBy(*ik, CHUNK).agg(
        *[_PARTIAL[s.fn](f"_v_{s.name}").alias(f"_t_{s.name}") for s in specs])
    earlier = _chunks_of_key(ik).rowsBetween(Window.unboundedPreceding, -1)
    carry = partial.select(
        *ik, CHUNK,
        *[_CARRY[s.fn](f"_t_{s.name}").over(earlier).alias(f"_c_{s.name}") for s in specs])

    joined = local.join(carry, on=ik + [CHUNK], how="left")
    cols = [_combine(s.fn, F.col(f"_c_{s.name}"), F.col(f"_l_{s.name}")).alias(s.name)
            for s in specs]
    drop = ik + [CHUNK, "_hot"] + [f"_{p}_{s.name}" for s in specs for p in "vlc"]
    return joined.select("*", *cols).drop(*drop)


def _chunks_of_key(ik: list[str]) -> WindowSpec:
    """The chunks of each key in order, for tables with one row per key and chunk."""
    return (Window.partitionBy(*ik) if ik else Window).orderBy(CHUNK)


def running_since_pause(df: DataFrame, keys: Sequence[str], order: Sequence[str], clock: str,
                        pause: int, specs: Sequence[Running],
                        span: Chunks | int | None = None) -> DataFrame:
    """Running values per key that start again at each row whose ``clock`` is at least
    ``pause`` after the clock of the key's row before it.

    ``order`` is as for ``running``; all specs are inclusive.  Inside a chunk, pauses
    and values come from windows over one shuffle.  Only the stretch that opens a
    chunk can go on from earlier chunks; what it carries is found in a small table
    with one row per key and chunk, holding the clock at both ends and the values
    at the last row.
    """
    keys, order = list(keys), list(order)
    base, ik = _null_safe_keys(_chunker(df, keys, order[0], span, None, None)(df), keys)
    within = Window.partitionBy(*ik, CHUNK).orderBy(*order)
    paused = F.col(clock) - F.lag(clock).over(within) >= pause
    local = base.withColumn("_again", paused).withColumn(
        "_stretch", F.count(F.when(F.col("_again"), F.lit(1))).over(
            within.rowsBetween(Window.unboundedPreceding, 0)))
    stretch = Window.partitionBy(*ik, CHUNK, "_stretch").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    local = local.select("*", *[_PARTIAL[s.fn](s.expr).over(stretch).alias(f"_l_{s.name}")
                                for s in specs])

    at = F.struct(*order)
    ends = local.where(F.col("_hot")).groupBy(*ik, CHUNK).agg(
        F.min_by(clock, at).alias("_first"), F.max_by(clock, at).alias("_last"),
        F.max("_stretch").alias("_pauses"),
        *[F.max_by(f"_l_{s.name}", at).alias(f"_t_{s.name}") for s in specs])
    chunks = _chunks_of_key(ik)
    upto = chunks.rowsBetween(Window.unboundedPreceding, 0)
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(chunks) < pause, F.lit(False))
    ends = ends.withColumn("_goes_on", goes_on).withColumn(
        "_run", F.count(F.when(~F.col("_goes_on") | (F.col("_pauses") > 0), F.lit(1))).over(upto))
    in_run = _chunks_of_key(ik + ["_run"]).rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumns({f"_u_{s.name}": _CARRY[s.fn](f"_t_{s.name}").over(in_run)
                             for s in specs})
    carry = ends.select(*ik, CHUNK, *[
        F.when(F.col("_goes_on"), F.lag(f"_u_{s.name}").over(chunks)).alias(f"_c_{s.name}")
        for s in specs])

    joined = local.join(carry, on=ik + [CHUNK], how="left")
    cols = [_combine(s.fn, F.when(F.col("_stretch") == 0, F.col(f"_c_{s.name}")),
                     F.col(f"_l_{s.name}")).alias(s.name) for s in specs]
    drop = ik + [CHUNK, "_hot", "_again", "_stretch"] + [f"_{p}_{s.name}" for s in specs
                                                         for p in "lc"]
    return joined.select("*", *cols).drop(*drop)


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rn",
               span: Chunks | int | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """1-based position of each row within its key in ``order`` (skew-safe)."""
    return running(df, keys, order, [Running(name, "count", F.lit(1))], span=span,
                   rows_per_chunk=rows_per_chunk)


def running_distinct_count(df: DataFrame, keys: Sequence[str], value: str, order: str,
                           name: str, span: Chunks | int | None = None,
                           rows_name: str | None = None) -> DataFrame:
    """Running number of distinct non-null ``value`` per key, in ``order``.

    With ``rows_name`` the running number of rows comes along under that name.
    The first position of each (key, value) comes from a grouped aggregate, which
    pre-aggregates on the map side, and joins back on all of (key, value,
    position); a hot key or a hot value never lands in one task.  ``order`` must be
    unique within a key.
    """
    keys = list(keys)
    if span is None:
        span = chunk_span(df, order)
    firsts = (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.min(order).alias(order)))
    seen = firsts.select(*[F.col(k).alias(f"_fo_k{i}") for i, k in enumerate(keys)],
                         F.col(value).alias("_fo_v"), F.col(order).alias("_fo_at"),
                         F.lit(1).alias("_first"))
    cond = [F.col(k).eqNullSafe(F.col(f"_fo_k{i}")) for i, k in enumerate(keys)]
    cond += [F.col(value) == F.col("_fo_v"), F.col(order) == F.col("_fo_at")]
    flagged = df.join(seen, on=cond, how="left").withColumn("_row", F.lit(1)).drop(
        *[f"_fo_k{i}" for i in range(len(keys))], "_fo_v", "_fo_at")
    specs = [Running(name, "count", F.col("_first"))]
    if rows_name:
        specs.append(Running(rows_name, "count", F.col("_row")))
    nothing = F.lit(None).cast("int")
    totals = firsts.select(*keys, order, F.lit(1).alias("_first"), nothing.alias("_row")).unionByName(
        df.select(*keys, order, nothing.alias("_first"), F.lit(1).alias("_row")))
    return running(flagged, keys, [order], specs, span=span, totals=totals).drop("_first", "_row")


def last_n(df: DataFrame, keys: Sequence[str], order: str, value: str | Column, n: int,
           name: str, span: Chunks | int | None = None) -> DataFrame:
    """Array of the last ``n`` values of the key up to and including each row.

    NULL values count among the ``n`` but are left out of the array.  A window
    inside the key's chunk finds them; rows near the start of a chunk take the
    missing ones from the ends of the chunks before it, of which a small table
    keeps ``n - 1`` values each.
    """
    keys = list(keys)
    base = df.withColumn("_lv", F.struct(as_col(value).alias("v")))
    base, ik = _null_safe_keys(_chunker(df, keys, order, span, None, None)(base), keys)
    within = Window.partitionBy(*ik, CHUNK)
    local = base.withColumn("_own", F.collect_list("_lv").over(
        within.orderBy(order).rowsBetween(-(n - 1), 0)))

    ends = (base.where(F.col("_hot")).select(*ik, CHUNK, F.col(order).alias("_at"), "_lv")
            .withColumn("_back", F.row_number().over(within.orderBy(F.desc("_at"))))
            .where(F.col("_back") < n).groupBy(*ik, CHUNK)
            .agg(F.array_sort(F.collect_list(F.struct("_at", "_lv"))).alias("_end")))
    before = F.flatten(F.collect_list("_end").over(_chunks_of_key(ik).rowsBetween(-max(n - 1, 1), -1)))
    carry = ends.select(*ik, CHUNK, before["_lv"].alias("_before"))

    joined = local.join(carry, on=ik + [CHUNK], how="left")
    missing = F.least(n - F.size("_own"), F.coalesce(F.size("_before"), F.lit(0)))
    earlier = F.when(missing > 0, F.slice("_before", -missing, missing)).otherwise(
        F.slice("_own", 1, 0))
    values = F.transform(F.concat(earlier, F.col("_own")), lambda x: x["v"])
    return joined.withColumn(name, F.filter(values, lambda x: x.isNotNull())).drop(
        *ik, CHUNK, "_hot", "_lv", "_own", "_before")
