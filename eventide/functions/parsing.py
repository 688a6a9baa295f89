"""Strict and lenient parsing of message text, as column expressions.

Message values arrive as text.  Two policies exist: strict parsing, where a
value either is exactly an integer literal or is not a number at all, and the
table policy, where a field that does not parse becomes NULL.  Neither fails
the job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.util import as_col

# An integer literal: optional sign, then decimal digits only.  No spaces,
# no decimal point, no exponent.
INT_LITERAL = r"^[+-]?[0-9]+\z"
# The stricter form used for table rows: optional minus sign, digits only.
PLAIN_INT_LITERAL = r"^-?[0-9]+\z"


def strict_int(col: str | Column, pattern: str = INT_LITERAL) -> Column:
    """32-bit integer when ``col`` is exactly an integer literal in range, else NULL."""
    c = as_col(col)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def strict_long(col: str | Column, pattern: str = INT_LITERAL) -> Column:
    """64-bit integer when ``col`` is exactly an integer literal in range, else NULL."""
    c = as_col(col)
    return F.when(c.rlike(pattern), c.try_cast("long"))


def split_fields(col: str | Column, sep: str = ",") -> Column:
    """Fields of a delimited line, without quoting rules; empty fields are kept."""
    return F.split(as_col(col), sep, -1)


def field(fields: Column, position: int) -> Column:
    """1-based field of a ``split_fields`` array, NULL when missing."""
    return F.get(fields, position - 1)


def tokens(col: str | Column, separators: str = "[ ,]") -> Column:
    """Non-empty tokens of a line split at every separator; NULL lines give NULL."""
    parts = F.split(as_col(col), separators, -1)
    return F.filter(parts, lambda t: t != F.lit(""))
