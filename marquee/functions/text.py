"""Text cleaning: missing-value tokens, integer text, white space and title keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Text that CSV readers conventionally treat as a missing value; a field equal
# to one of these (case-sensitive, whole value) becomes null.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]

# An integer written plainly or as a float with a zero fraction: "1234", "-15", "1234.0".
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?\z"

# Unicode white space, plus the four separator controls that Python also
# treats as white space.
SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_OUTER_SPACE = rf"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+\z"


def null_tokens(col: Column | str, tokens: list[str] | None = None) -> Column:
    """Null out values that are exactly one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def integer_text(col: Column | str) -> Column:
    """Read integer text as bigint; thousands commas, fractions or junk give null."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(INTEGER_TEXT), digits.try_cast("bigint"))


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_SPACE, "")


def title_key(col: Column | str) -> Column:
    """Matching key for respelled titles: NFKC, full lower-casing, trimmed,
    inner white-space runs collapsed to one space.

    Spark has no NFKC built-in, so this one small step runs as an
    Arrow-batched pandas UDF.  The function is built here so that it is
    shipped to the Python workers by value and needs only the standard library.
    """
    def keys(titles: pd.Series) -> pd.Series:
        import unicodedata as ud
        return titles.map(lambda t: " ".join(ud.normalize("NFKC", t).lower().split()),
                          na_action="ignore")

    c = F.col(col) if isinstance(col, str) else col
    return F.pandas_udf(keys, T.StringType())(c)
