"""Genre lists: comma-separated text split into tokens."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from marquee.functions.text import strip_space


def genre_tokens(col: Column | str) -> Column:
    """Split on ',' and strip each piece; empty and repeated pieces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(c, ",", -1), lambda piece: strip_space(piece))


def genre_matches(col: Column | str, pattern: Column | str) -> Column:
    """Case-insensitive regular-expression search anywhere in the genre text."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(pattern, str):
        return c.rlike("(?iu)" + pattern)
    return F.regexp_like(c, F.concat(F.lit("(?iu)"), pattern))
