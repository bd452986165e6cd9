"""Number formatting for reports and number extraction from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName, as_column

_NUMBER = r"([0-9]++(?:\.[0-9]++)?)"
_PERCENTAGE = rf"(?<![0-9]){_NUMBER}%"
_DOLLARS = rf"\${_NUMBER}(?:[-–]{_NUMBER})?([KMB])"


def format_summary_line(ticker: ColumnOrName, share: ColumnOrName) -> Column:
    """Format a fixed-width line of the Scope 3 summary; null if the ticker or share is null."""
    padded_ticker = F.rpad(ticker, F.greatest(F.length(ticker), F.lit(6)), " ")
    is_complete = as_column(ticker).isNotNull() & as_column(share).isNotNull()
    return F.when(is_complete, F.format_string("  %s %5.1f%%", padded_ticker, share))


def format_decimal(value: ColumnOrName) -> Column:
    """Format a number with two decimal places and thousands separators. Rounding first avoids ``-0.00``."""
    return F.format_number(F.round(value, 2), 2)


def _extract_number(text: ColumnOrName, pattern: str, group: int) -> Column:
    # A non-match returns an empty string. Convert it to null, since a failed cast is much slower than casting null.
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("double")


def extract_percentage(text: ColumnOrName) -> Column:
    """Extract the first number directly followed by ``%``, ignoring any leading sign."""
    return _extract_number(text, _PERCENTAGE, 1)


def extract_dollar_range(text: ColumnOrName) -> tuple[Column, Column]:
    """Extract the lower and upper bounds, in millions, of the first amount like ``$750K``, ``$3-8M`` or ``$1.2B``."""
    low, high = (_extract_number(text, _DOLLARS, group) for group in (1, 2))
    magnitude = F.regexp_extract(text, _DOLLARS, 3)

    def to_millions(number: Column) -> Column:
        return (
            F.when(magnitude == "K", number / 1000)
            .when(magnitude == "B", number * 1000)
            .otherwise(number)
        )

    return to_millions(low), to_millions(F.coalesce(high, low))
