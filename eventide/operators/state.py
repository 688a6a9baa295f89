"""Keyed state with expiry, in its batch form.

Per-key state that a stream job would keep (a running value, a list of
recent events, a map of sub-totals) is computed here from the whole table in
arrival order.  Expiry runs on a clock column (normally the stored arrival
time ``ingest_ts``), so results repeat on replay: state written at clock ``t``
is gone for a row at clock ``t + ttl`` or later.

All steps are chunked running aggregates or bounded windows, so a key that
owns a large share of the rows does not serialise the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_us, epoch_us
from eventide.operators.ordered import Running, chunk_span, running, running_since_pause
from eventide.functions.util import floor_div
from eventide.session import materialize

# More than any ``seq`` that is combined with a clock into one number.
SEQ_VALUES = 10**18


def ttl_running_sum(df: DataFrame, keys: Sequence[str], seq: str, clock: str, value: str,
                    ttl: str | int, name: str) -> DataFrame:
    """Running sum per key that restarts once ``ttl`` passes without a row.

    Reads do not refresh the expiry; only writes (rows) do.
    """
    d = running_since_pause(df.withColumn("_clk", epoch_us(clock)), keys, [seq], "_clk",
                            duration_us(ttl), [Running(name, "sum", F.col(value))])
    return d.drop("_clk")


def recent_values(df: DataFrame, keys: Sequence[str], seq: str, clock: str, value: str,
                  ttl: str | int, name: str) -> DataFrame:
    """Per row, the key's values written less than ``ttl`` ago on ``clock``, oldest first.

    Each element expires on its own, exactly ``ttl`` after it was written.  The
    key's rows are cut into clock intervals of four times ``ttl``; the rows of
    the previous interval still alive at its end are copied in as context,
    so every row's list is found inside one (key, interval) group.  ``clock``
    must not fall as ``seq`` rises; ``seq`` is unique per key, and NULL values are left out.
    """
    ttl_us = duration_us(ttl)
    length = 4 * ttl_us
    d = df.withColumn("_clk", epoch_us(clock)).withColumn("_iv", floor_div(F.col("_clk"), length))
    own = d.withColumn("_ctx", F.lit(False))
    ctx = (d.where(F.col("_clk") > (F.col("_iv") + 1) * length - ttl_us)
           .withColumn("_iv", F.col("_iv") + 1).withColumn("_ctx", F.lit(True)))
    # One number orders rows by clock, then ``seq``, so that a range over it ends at the
    # row itself and the lists come out in order.
    place = F.expr(f"CAST(_clk AS DECIMAL(38, 0)) * {SEQ_VALUES} + `{seq}`").cast("decimal(38,0)")
    both = own.unionByName(ctx).withColumns({"_place": place, "_item": F.col(value)})
    by = ", ".join(f"`{k}`" for k in [*keys, "_iv"])
    reach = f"CAST({ttl_us * SEQ_VALUES} AS DECIMAL(38, 0))"
    items = F.expr(f"collect_list(_item) OVER (PARTITION BY {by} ORDER BY _place "
                   f"RANGE BETWEEN {reach} PRECEDING AND CURRENT ROW)")
    out = both.withColumn(name, items).where(~F.col("_ctx"))
    return out.drop("_clk", "_iv", "_ctx", "_place", "_item")


def ttl_two_level_totals(df: DataFrame, outer: Sequence[str], inner: Sequence[str], seq: str,
                         clock: str, value: str, ttl: str | int, inner_name: str,
                         outer_name: str) -> DataFrame:
    """Running totals per inner key that expire after ``ttl``, and their live sum per outer key.

    ``inner_name`` is the inner key's running sum (restarting after a gap of
    ``ttl``).  ``outer_name`` at a row is the sum of the current totals of the
    outer key's inner keys whose last row is less than ``ttl`` older.  It is a
    running sum over the outer key of *deltas*: each row adds its value, and
    each run of an inner key, once over, adds an expiry row subtracting the
    run's total at the instant it expires (ordered before rows of that
    instant).  ``value`` must be non-null.
    """
    ttl_us = duration_us(ttl)
    outer, inner = list(outer), list(inner)
    d = df.withColumn("_clk", epoch_us(clock))
    span = chunk_span(d, "_clk")
    totals = running_since_pause(d, outer + inner, [seq], "_clk", ttl_us,
                                 [Running("_since", "min", F.col(seq)),
                                  Running(inner_name, "sum", F.col(value))])
    runs = totals.groupBy(*outer, *inner, "_since").agg(
        F.sum(value).alias("_total"), F.max("_clk").alias("_last"))
    # Written once: the rows below and their chunk totals both read the expiries.
    expiry = materialize(runs.select(
        *outer, (F.col("_last") + ttl_us).alias("_clk"), F.lit(0).alias("_kind"),
        (-F.col("_total")).alias("_delta")))
    added = {"_kind": F.lit(1), "_delta": F.col(value)}
    both = totals.drop("_since").withColumns(added).unionByName(expiry, allowMissingColumns=True)
    plain = d.withColumns(added).select(*outer, "_clk", "_kind", "_delta").unionByName(expiry)
    deltas = running(both, outer, ["_clk", "_kind", seq],
                     [Running(outer_name, "sum", F.col("_delta"))], span=span, totals=plain)
    return deltas.where(F.col("_kind") == 1).drop("_clk", "_kind", "_delta")
