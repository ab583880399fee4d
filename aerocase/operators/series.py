"""Day-over-day changes of cumulative daily series.

A series holds at most one row per key and calendar day. Its change on a day is
the value minus the value of the previous *calendar* day, or minus 0 when that
day has no row, so after a gap the whole value counts again. Negative changes
stay. This is a window over each series ordered by day, with the previous row
used only when it is exactly one day earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_day_value(keys: list[str], date: str, value: str) -> Column:
    """The series' value on the previous calendar day, NULL when absent."""
    w = Window.partitionBy(*keys).orderBy(date)
    prev_date = F.lag(F.col(date)).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    return F.when(prev_date == F.date_sub(F.col(date), 1), prev_value)


def daily_delta(df: DataFrame, keys: list[str], date: str, value: str, out: str) -> DataFrame:
    """Add ``out``: value minus the previous calendar day's value (or 0)."""
    return df.withColumn(out, F.col(value) - F.coalesce(previous_day_value(keys, date, value), F.lit(0)))


def with_previous_day(df: DataFrame, keys: list[str], date: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the previous calendar day's value, NULL when that day is absent."""
    return df.withColumn(out, previous_day_value(keys, date, value))
