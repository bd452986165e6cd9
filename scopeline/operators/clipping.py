"""Iterative per-group outlier removal (sigma clipping).

Duplicate values are aggregated into one weighted row. A group of up to ``rowsPerTask`` distinct
values is clipped in a single task. Larger groups stay distributed: the retained values always
form a contiguous range, so each pass is one aggregation that narrows the range.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.scratch import materialize
from scopeline.session import rows_per_task

_SUMMARY_SCHEMA = {
    "size": "bigint",
    "kept": "bigint",
    "rounds": "int",
    "mean": "double",
    "highest": "double",
}

# Keep values that lie exactly on the threshold, regardless of floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-12

# Also keep values that differ from the mean only by rounding error, as mathematically equal sums can.
_FLOAT_TOLERANCE = 1e-14


def clip_outliers(
    df: DataFrame, by: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Iteratively remove values more than ``num_stddevs`` standard deviations from their group's mean.

    Returns each group's ``size``, the number of values ``kept``, the ``rounds`` that removed outliers,
    and the ``mean`` and ``highest`` of the kept values. Null keys form their own group.
    """
    if num_stddevs < 1:
        raise ValueError(
            "less than one standard deviation could remove every value of a group"
        )
    max_zscore = num_stddevs * _TOLERANCE_FACTOR
    non_null = df.filter(F.col(value_col).isNotNull())
    values = materialize(
        non_null.groupBy(*by, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        )
    )
    large_groups = materialize(
        values.groupBy(*by)
        .agg(F.count("*").alias("distinct"), F.sum("weight").alias("size"))
        .filter(F.col("distinct") > rows_per_task(df.sparkSession))
        .drop("distinct")
    )
    if large_groups.isEmpty():
        return _sigma_clip_in_memory(values, by, max_zscore)
    small_groups = lookup_join(values, large_groups, by, "left_anti", null_safe=True)
    return union_by_name(
        [
            _sigma_clip_in_memory(small_groups, by, max_zscore),
            _sigma_clip_distributed(values, large_groups, by, max_zscore),
        ]
    )


def _sigma_clip_in_memory(
    values: DataFrame, by: Sequence[str], max_zscore: float
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        value = group["value"].to_numpy()
        weight = group["weight"].to_numpy()
        size, rounds = weight.sum(), 0
        while True:
            mean = np.average(value, weights=weight)
            distance = np.abs(value - mean)
            is_outlier = (
                distance
                > max_zscore * np.sqrt(np.average(distance**2, weights=weight))
                + abs(mean) * _FLOAT_TOLERANCE
            )
            if not is_outlier.any():
                break
            value = value[~is_outlier]
            weight = weight[~is_outlier]
            rounds = rounds + 1
        summary = {
            "size": size,
            "kept": weight.sum(),
            "rounds": np.int32(rounds),
            "mean": mean,
            "highest": value.max(),
        }
        return pa.table(
            {name: group[name][:1] for name in by}
            | {name: [stat] for name, stat in summary.items()}
        )

    summary_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in _SUMMARY_SCHEMA.items())
    )
    return values.groupBy(*by).applyInArrow(
        clip_group, StructType([*values.select(*by).schema, *summary_schema])
    )


def _sigma_clip_distributed(
    values: DataFrame, groups: DataFrame, by: Sequence[str], max_zscore: float
) -> DataFrame:
    value = F.col("value")
    weight = F.col("weight")
    mean = F.col("mean")
    group_cols = [*by, "size"]

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        return lookup_join(values, ranges, by, null_safe=True).filter(
            value.between(F.col("lowest"), F.col("highest"))
        )

    ranges = groups.withColumns({"lowest": F.lit(-np.inf), "highest": F.lit(np.inf)})
    converged = []
    while not ranges.isEmpty():
        group_means = materialize(
            filter_to_ranges(ranges)
            .groupBy(*group_cols)
            .agg(
                (F.sum(value * weight) / F.sum(weight)).alias("mean"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
        )
        # Compute the variance around the mean in a second pass to avoid catastrophic cancellation.
        stddev = F.sqrt(F.sum(weight * (value - mean) ** 2) / F.sum(weight))
        stats = materialize(
            filter_to_ranges(group_means)
            .groupBy(*group_cols, "mean", "lowest", "highest")
            .agg(
                F.sum(weight).alias("kept"),
                (stddev * max_zscore + F.abs(mean) * _FLOAT_TOLERANCE).alias("limit"),
            )
        )
        lower = F.greatest("lowest", mean - F.col("limit"))
        upper = F.least("highest", mean + F.col("limit"))
        has_outliers = (lower > F.col("lowest")) | (upper < F.col("highest"))
        converged.append(
            stats.filter(~has_outliers)
            .withColumn("rounds", F.lit(len(converged)))
            .select(*by, *_SUMMARY_SCHEMA)
        )
        ranges = stats.filter(has_outliers).select(
            *group_cols, lower.alias("lowest"), upper.alias("highest")
        )
    return union_by_name(converged)
