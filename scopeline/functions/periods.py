"""Helpers for reporting years, and for UTC dates and quarters independent of the session time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def previous_year_value(value: ColumnOrName, *partition_keys: str) -> Column:
    """Return ``value`` from the previous calendar year in each partition; null if that year is missing.

    The input must already have one row per partition and year, which keeps window partitions small.
    """
    series_window = Window.partitionBy(*partition_keys).orderBy("reporting_year")
    is_consecutive = F.lag("reporting_year").over(series_window) + 1 == F.col(
        "reporting_year"
    )
    return F.when(is_consecutive, F.lag(value).over(series_window))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_quarter(timestamp: ColumnOrName) -> Column:
    """Return the UTC quarter as an index counted from year 0, so consecutive quarters differ by 1."""
    date = utc_date(timestamp)
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_label(quarter: ColumnOrName) -> Column:
    """Format a ``utc_quarter`` index as a label, such as ``2023Q2``."""
    quarter_index = as_column(quarter)
    return F.format_string(
        "%dQ%d", F.floor(quarter_index / 4), F.pmod(quarter_index, F.lit(4)) + 1
    )
