"""Calendar columns for date reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def epoch_to_date_text(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch second as yyyy-mm-dd, whatever the session zone."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.date_from_unix_date(F.floor(e / 86400).cast("int")).cast("string")


def epoch_to_date(epoch: Column | str) -> Column:
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.date_from_unix_date(F.floor(e / 86400).cast("int"))


def iso_date(col: Column | str) -> Column:
    """yyyy-mm-dd text that names a real day, as a date; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~c.startswith("0000")
    return F.when(well_formed, F.try_to_date(c, "yyyy-MM-dd"))


def calendar_columns(df: DataFrame, column: str = "date") -> DataFrame:
    """Turn ``column`` into a date and add year, month, month_name and day_of_week."""
    d = F.to_date(F.col(column), "yyyy-MM-dd")
    return (df.withColumn(column, d)
              .withColumns({"year": F.year(column), "month": F.month(column),
                            "month_name": F.date_format(column, "MMMM"),
                            "day_of_week": F.date_format(column, "EEEE")}))
