"""General-purpose helpers for column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that explodes each input row into ``rows`` of columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
