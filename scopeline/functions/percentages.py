"""Percentage expressions that return null instead of raising on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage for reports, rounded half away from zero to one decimal place.

    Multiplying before dividing keeps exact midpoints free of floating-point error before rounding.
    """
    return F.round(F.try_divide(as_column(numerator) * 100.0, denominator), 1)


def percent_change(current: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percentage change from ``baseline`` to ``current``."""
    return percent(as_column(current) - as_column(baseline), baseline)
