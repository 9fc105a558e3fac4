"""Column functions on small literal inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.calendar import calendar_columns, epoch_to_date_text, iso_date
from marquee.functions.formatting import round_half_even_ratio, tenths_label, thousands
from marquee.functions.genres import genre_matches, genre_tokens
from marquee.functions.hashing import hash_key
from marquee.functions.numbers import parse_rating
from marquee.functions.text import integer_text, null_tokens, strip_space, title_key


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    got = one_column(spark, ["", "N/A", "n/a", "NA", "na", " N/A", "None", "x", None], null_tokens)
    assert got == [None, None, None, None, "na", " N/A", None, "x", None]


def test_integer_text(spark):
    values = ["1234", "1234.0", "-1500", "1234.00", "12,345", "12.5", "1e3", " 12", "12\n",
              "99999999999999999999", "-0", None]
    got = one_column(spark, values, integer_text)
    assert got == [1234, 1234, -1500, 1234, None, None, None, None, None, None, 0, None]


def test_iso_date_needs_a_real_day(spark):
    values = ["2024-03-05", "2024-02-29", "2023-02-29", "2024-02-30", "2024-3-5",
              "2024/03/05", " 2024-03-05", "05-03-2024", "0000-01-01", None]
    got = one_column(spark, values, lambda c: iso_date(c).isNotNull())
    assert got == [True, True, False, False, False, False, False, False, False, False]


def test_hash_vectors(spark):
    df = spark.createDataFrame([("Alpha", "2024-01-05", "Amélie", "-", None)],
                               "a string, d string, u string, dash string, n string")
    row = df.select(hash_key("a", "d"), hash_key("a"), hash_key("u"), hash_key("dash"),
                    hash_key("n")).first()
    assert list(row) == ["118a83dab78d9e898f0ac4eea1224cb3", "6132295fcf5570fb8b0a944ef322a598",
                         "dd48c54e27ceb33418abcb450ae4764f", "336d5ebc5436534e61d16e63ddfca327",
                         "6adf97f83acf6453d4a6a4b1070f3754"]


def test_parse_rating(spark):
    values = ["8.0/10", "7.3", "N/A", "NaN", "Infinity", "", None, "7.5d", "-1.5/10", "1e1"]
    assert one_column(spark, values, parse_rating) == [8.0, 7.3, None, None, None, None, None,
                                                       None, -1.5, None]


def test_genre_tokens_strip_unicode_space(spark):
    got = one_column(spark, ["Drama, Music", "A, B\t,", "N/A", "x,x"], genre_tokens)
    assert got == [["Drama", "Music"], ["A", "B", ""], ["N/A"], ["x", "x"]]
    assert one_column(spark, ["  a b　"], strip_space) == ["a b"]


def test_genre_pattern_is_a_case_insensitive_search(spark):
    got = one_column(spark, ["Drama, Musical", "Music", "Horror", None],
                     lambda c: genre_matches(c, "music"))
    assert got == [True, True, False, None]


def test_title_key_normalises_case_space_and_compatibility_forms(spark):
    # Invented titles: full-width letters, a ligature and odd spacing.
    got = one_column(spark, ["The  Matrix ", "ＴＨＥ matrix", "ﬁsh", "The X", None], title_key)
    assert got == ["the matrix", "the matrix", "fish", "the x", None]


def test_half_even_rounding_on_exact_values(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (1, 3), (2, 3), (10, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_half_even_ratio(F.col("n"), F.col("d"))).collect()]
    assert [None if g is None else int(g) for g in got] == [2, 4, -2, 0, 1, None]
    labels = spark.range(1).select(tenths_label(F.lit(63)), tenths_label(F.lit(-5)),
                                   thousands(F.lit(1234567))).first()
    assert list(labels) == ["6.3", "-0.5", "1,234,567"]


def test_calendar_columns_use_full_english_names(spark):
    df = calendar_columns(spark.createDataFrame([("2024-01-05",)], "date string"))
    row = df.first()
    assert (row.year, row.month, row.month_name, row.day_of_week) == (2024, 1, "January", "Friday")
    assert one_column(spark, [1672639919], epoch_to_date_text, "long") == ["2023-01-02"]
