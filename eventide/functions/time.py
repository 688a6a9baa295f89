"""Time arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.util import as_col

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

MICROS = {"us": 1, "ms": 1000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000}


def duration_us(value: str | int) -> int:
    """Parse ``'30 s'``, ``'10s'``, ``'2 min'``, ``'1 h'``, ``'500 ms'`` or microseconds."""
    if isinstance(value, int):
        return value
    text = value.strip().lower().replace("seconds", "s").replace("second", "s")
    text = text.replace("minutes", "min").replace("minute", "min").replace("hours", "h")
    text = text.replace("hour", "h")
    number = text.rstrip("abcdefghijklmnopqrstuvwxyz ")
    unit = text[len(number):].strip() or "s"
    return int(float(number) * MICROS[unit])


def epoch_us(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), as_col(col))


def from_epoch_us(col: str | Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` for microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", as_col(col), F.expr(_EPOCH))


def floor_time(col: str | Column, size: str | int) -> Column:
    """Start of the epoch-aligned interval of length ``size`` holding ``col``."""
    us = epoch_us(col)
    size_us = duration_us(size)
    return from_epoch_us(us - F.pmod(us, F.lit(size_us)))


def add_time(col: str | Column, amount: str | int) -> Column:
    """``col`` shifted by a duration (negative durations shift back)."""
    return F.timestamp_add("MICROSECOND", F.lit(duration_us(amount)), as_col(col))
