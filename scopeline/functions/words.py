"""Word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName

_WORD = r"[\p{L}\p{M}\p{N}]++(?:['-][\p{L}\p{M}\p{N}]++)*+"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def tokenize_with_punctuation(text: ColumnOrName) -> Column:
    """Tokenize like ``words``, but also emit punctuation marks and line breaks as tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"{_WORD}|\H"), 0)


def is_word(token_col: str) -> Column:
    """Check whether a token from ``tokenize_with_punctuation`` is a word."""
    return F.col(token_col).rlike(_WORD)
