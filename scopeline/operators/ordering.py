"""Row numbers, running totals, ranks and medians for groups that are too large for one task.

A window function processes a whole group in one task. These operators instead range-partition
the rows into evenly sized partitions, regardless of group. Each partition is processed
independently, then offset by the totals of the preceding partitions, which are held in a table
with one or two rows per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName
from scopeline.operators.joins import lookup_join
from scopeline.scratch import materialize

_GROUP = "_group"
_SLICE = "_slice"
_SEQUENCE = "_sequence"


def _range_partition(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, then materialize because sampled boundaries can change on recomputation."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    helper_cols = {
        _GROUP: F.struct(*by) if by else F.lit(0),
        _SLICE: F.spark_partition_id(),
        _SEQUENCE: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(helper_cols))


def _sum_preceding_partitions(value_col: ColumnOrName) -> Column:
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def _filter_boundary_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the rows of each partition's first and last group, the only ones that can span partitions."""
    if not by:
        return df
    boundaries = df.groupBy(_SLICE).agg(
        F.min(_GROUP).alias("_first"), F.max(_GROUP).alias("_last")
    )
    return df.join(F.broadcast(boundaries), _SLICE).filter(
        F.col(_GROUP).isin(F.col("_first"), F.col("_last"))
    )


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order`` must have no ties."""
    partitioned = _range_partition(df, (), order)
    stats = partitioned.groupBy(_GROUP, _SLICE).agg(
        F.count("*").alias("rows"), F.min(_SEQUENCE).alias("first")
    )
    offsets = stats.select(
        _SLICE,
        (_sum_preceding_partitions("rows") - F.col("first") + start).alias("_shift"),
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data volume.
    joined = partitioned.join(F.broadcast(offsets), _SLICE)
    return joined.select(
        *df.columns, (F.col(_SEQUENCE) + F.col("_shift")).alias(output_col)
    )


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    running: Mapping[str, ColumnOrName],
    totals: Mapping[str, ColumnOrName] | None = None,
    following: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add window columns computed over each group, sorted by ``order``, which must have no ties.

    Each mapping is from an output column name to a non-null expression. ``running`` computes its
    cumulative sum including the current row, ``totals`` its group total, and ``following`` its value
    in the next row (lead). Null keys form a regular group; an empty ``by`` means the whole table.
    """
    partitioned = _range_partition(df, by, order)
    local_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_SEQUENCE)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_window = Window.partitionBy(_GROUP)

    partial_aggs = {}
    carry_exprs = {}
    output_exprs = {}
    for name, value in running.items():
        partial_aggs[name] = F.sum(value)
        carry_exprs[name] = _sum_preceding_partitions(name)
        output_exprs[name] = F.sum(value).over(running_window) + F.coalesce(
            f"_carry_{name}", F.lit(0)
        )
    for name, value in (totals or {}).items():
        partial_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(group_window)
        output_exprs[name] = F.coalesce(
            f"_carry_{name}", F.sum(value).over(unbounded_window)
        )
    for name, value in (following or {}).items():
        partial_aggs[name] = F.min_by(value, _SEQUENCE)
        carry_exprs[name] = F.lead(name).over(group_window.orderBy(_SLICE))
        output_exprs[name] = F.coalesce(
            F.lead(value).over(local_window), f"_carry_{name}"
        )

    carry_values = (
        _filter_boundary_groups(partitioned, by)
        .groupBy(_GROUP, _SLICE)
        .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
        .select(
            _GROUP,
            _SLICE,
            *(expr.alias(f"_carry_{name}") for name, expr in carry_exprs.items()),
        )
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data volume.
    joined = partitioned.join(F.broadcast(carry_values), [_GROUP, _SLICE], "left")
    return joined.select(
        *df.columns, *(expr.alias(name) for name, expr in output_exprs.items())
    )


def with_rank(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by ``value_col`` descending; ties share a rank and leave a gap after it.

    Tied values are aggregated before sorting. ``df`` is read twice.
    """
    value_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_tied"))
    cumulative = with_window_columns(
        value_counts, by, [F.desc(value_col)], running={"_reached": "_tied"}
    )
    ranks = cumulative.select(
        *by, value_col, (F.col("_reached") - F.col("_tied") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [*by, value_col], null_safe=True)


def group_medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group's non-null values, omitting groups that have none."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("_tied"))
    )
    cumulative = with_window_columns(
        value_counts,
        by,
        [value_col],
        running={"_reached": "_tied"},
        totals={"_size": "_tied"},
    )
    covers_midpoint = (F.col("_size") / 2).between(
        F.col("_reached") - F.col("_tied"), F.col("_reached")
    )
    return (
        cumulative.filter(covers_midpoint)
        .groupBy(*by)
        .agg(F.avg(value_col).alias(output_col))
    )
