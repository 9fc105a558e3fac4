"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does just that for pure ASCII text, and
    is much faster than a character map, which the other texts need."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: bytes | None) -> list[bytes]:
    """ASCII-lower-cased words between the white space 0x20 and 0x09-0x0D.

    ``bytes`` methods touch ASCII only, so UTF-8 text needs no decoding."""
    return text.lower().split() if text else []
