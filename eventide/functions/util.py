"""Small helpers for accepting column names or columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: Column, divisor: int) -> Column:
    """Exact floor division of an integral column by a positive constant."""
    return ((col - F.pmod(col, F.lit(divisor))) / F.lit(divisor)).cast("long")
