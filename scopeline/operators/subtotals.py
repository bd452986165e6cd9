"""Aggregation over named grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import first_matching_label


def aggregate_with_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each level's columns, with the level's name in a leading ``level`` column.

    The name distinguishes a subtotal from a group with a null key. A level without columns is the
    grand total, which produces a row even for empty input.
    """
    keys = list(dict.fromkeys(key for columns in levels.values() for key in columns))
    grouping_sets = {name: columns for name, columns in levels.items() if columns}

    def grouping_id(columns: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in columns
        )

    level = first_matching_label(
        {
            name: F.grouping_id() == grouping_id(columns)
            for name, columns in grouping_sets.items()
        }
    )
    result = df.groupingSets(list(grouping_sets.values()), *keys).agg(
        level.alias("level"), *aggregates
    )
    for name in levels.keys() - grouping_sets.keys():
        result = result.unionByName(
            df.agg(F.lit(name).alias("level"), *aggregates), allowMissingColumns=True
        )
    return result.select("level", *(name for name in result.columns if name != "level"))
