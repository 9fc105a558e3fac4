"""Surrogate keys: MD5 over pipe-joined text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NULL_TEXT = "None"


def hash_key(*cols: Column | str, null_text: str = NULL_TEXT, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the values joined by ``sep``.

    A null value is hashed as ``null_text`` (plain ``concat_ws`` would skip it
    and make ``("a", null)`` collide with ``("a",)``).  Text is hashed as stored.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
