"""Display labels with exact half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even_ratio(num: Column, den: Column) -> Column:
    """Round num / den to the nearest integer, exact halves to even.

    Works on integral columns with integer arithmetic, so no binary floating
    point error can move a value across a half.  Null when den is 0 or null.
    """
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    r = F.pmod(n, d)
    q = ((n - r) / d).cast("decimal(38,0)")
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(d != 0, F.when(up, q + 1).otherwise(q)).cast("decimal(38,0)")


def thousands(col: Column) -> Column:
    """An integer with comma thousands separators: 12345 -> '12,345'."""
    return F.format_number(col.cast("decimal(38,0)"), 0)


def tenths_label(tenths: Column) -> Column:
    """An integer count of tenths as text with one decimal: 63 -> '6.3', -5 -> '-0.5'."""
    a = F.abs(tenths)
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.floor(a / 10).cast("string"), F.lit("."),
                    F.pmod(a, F.lit(10)).cast("string"))


def or_na(label: Column) -> Column:
    return F.coalesce(label, F.lit("N/A"))
