"""Strict parsing and serialization of CSV fields and numeric values.

Spark's CSV reader repairs malformed quoting and its casts accept ``NaN`` or ``1d``. Deliveries
with such input must be rejected, so fields are validated against regexes before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers prevent backtracking and keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# One record, allowing line breaks inside quotes and skipping the file's optional byte order mark.
_QUOTED_LINE = r'(?!\z)(?:\A﻿)?+((?:"[^"]*+"|[^\r\n"]++|")*+)(?:\r\n?|\n|\z)'

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def quote_field(value: Column) -> Column:
    """Serialize a value as a CSV field: empty if null, quoted if it contains a comma, quote or line break."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def split_records(text: str) -> Column:
    """Split a file's contents into CSV records, preserving line breaks inside quotes."""
    return F.regexp_extract_all(text, F.lit(_QUOTED_LINE), 1)


def split_fields(line: str) -> Column:
    """Split a CSV record into fields, preserving their quotes; null if the quoting is malformed."""
    return F.expr(f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'{_RECORD}' THEN regexp_extract_all({line} || ',', r'({_FIELD}),', 1)
        END
    """)


def unquote_field(field: str) -> Column:
    """Unquote and unescape a field from ``split_fields``; null if it is empty, whether quoted or not."""
    return F.expr(f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field}
        END
    """)


def is_integer(text: str) -> Column:
    """Return true where ``text`` is an optionally signed string of ASCII digits, of any length."""
    return F.col(text).rlike(_INTEGER)


def try_cast_value(text: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; invalid or non-finite numeric values become null."""
    if data_type == "string":
        return F.col(text)
    if data_type == "double":
        cast_expr = f"try_cast({text} AS double)"
        # Check the regex first, because a failed cast is much slower than a failed match.
        return F.expr(
            f"if({text} RLIKE r'{_DECIMAL}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
        )
    return F.expr(
        f"if({text} RLIKE r'{_INTEGER}', try_cast({text} AS {data_type}), NULL)"
    )
