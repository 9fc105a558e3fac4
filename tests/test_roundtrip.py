"""CSV and JSON Lines exports read back to exactly the rows written."""

from __future__ import annotations

from marquee import schemas
from marquee.sources.files import append_csv, append_json, json_scan, typed_csv_scan


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


# Invented rows with awkward text: empty versus null, quotes, commas, line
# breaks, outer spaces, backslashes, accents and an en dash.
AWKWARD = [
    ("i1", "2024-01-01", ' "Quoted", title ', 1, None, "-", 10, "1970-01-01"),
    ("i2", "2024-01-02", "line\nbreak", None, 2, "", 11, "1970-01-01"),
    ("i3", "2024-01-03", "Amélie – back\\slash", -5, 3, None, 12, None),
    ("", "2024-01-04", "  ", 0, 0, "N/A", None, "1970-01-01"),
]


def test_csv_export_round_trips_and_appends(spark, scratch):
    df = spark.createDataFrame(AWKWARD, schemas.REVENUE)
    folder = f"{scratch}/csv"
    append_csv(df, folder)
    assert rows_of(typed_csv_scan(spark, folder, schemas.REVENUE)) == rows_of(df)
    append_csv(df, folder)
    assert rows_of(typed_csv_scan(spark, folder, schemas.REVENUE)) == rows_of(df.unionAll(df))


def test_json_export_round_trips(spark, scratch):
    meta = spark.createDataFrame(
        [tuple([t[2], "N/A", None] + ["x \\ \"y\"" + "p" * 3000] + [None] * 19 + [5, "1970-01-01"])
         for t in AWKWARD], schemas.METADATA)
    folder = f"{scratch}/json"
    append_json(meta, folder)
    assert rows_of(json_scan(spark, folder, schemas.METADATA)) == rows_of(meta)
