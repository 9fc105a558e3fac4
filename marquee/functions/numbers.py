"""Numeric parsing of API text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Optional sign, digits, optional fraction: no exponent, no NaN or Infinity.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def coerce_number(col: Column | str) -> Column:
    """Plain decimal text as double; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_rating(col: Column | str) -> Column:
    """The number before the first '/': '7.3/10' and '7.3' give 7.3, 'N/A' null."""
    c = F.col(col) if isinstance(col, str) else col
    return coerce_number(F.substring_index(c, "/", 1))
