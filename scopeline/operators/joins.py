"""Equi-joins that salt skewed keys to distribute them across tasks.

Adaptive query execution splits a skewed partition only when both inputs come directly from a
shuffle, never on the nullable side of an outer join, and by input size rather than output size.
These joins detect and salt skewed keys themselves, so they do not depend on the surrounding
query plan. Detection runs a Spark job, which is skipped when no key can be skewed.

The salt is a hash of the whole row, so partitioning is deterministic across task retries.
Callers must include an id column, since identical rows would all get the same salt.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.operators.sizes import (
    fits_broadcast,
    fits_one_task,
    is_materialized,
    estimate_task_count,
)
from scopeline.operators.unions import union_by_name
from scopeline.scratch import materialize
from scopeline.session import rows_per_task


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Inner- or left-join on shared key columns. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup`` is broadcast only
    if its size is within the session's threshold; otherwise the skewed keys are salted.
    """
    if not fits_one_task(df) and not fits_broadcast(lookup):
        # Spark greatly overestimates the size of a filter or aggregate; materializing gives the actual size.
        lookup = lookup if is_materialized(lookup) else materialize(lookup)
        if (
            not fits_broadcast(lookup)
            and (skewed_keys := _find_skewed_keys([df], keys)) is not None
        ):
            salted = _add_salt(df, skewed_keys, keys, side=0)
            replicated = _add_salt(lookup, skewed_keys, keys)
            return join_on(
                salted, replicated, [*keys, "_salt0"], how, null_safe=null_safe
            ).drop("_salt0")
    return join_on(df, lookup, keys, how, null_safe=null_safe)


def left_join_children(
    parents: DataFrame, children: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join one or more child tables to ``parents``, which has one row per key.

    Each parent yields one row per combination of its children. Keys with high fan-out are
    salted, so each combination of the child tables' salt buckets can be joined in a separate task.
    """
    children = [child.dropna(subset=list(keys)) for child in children]
    is_multiway = len(children) > 1
    skewed_keys = (
        _find_skewed_keys(children, keys)
        if is_multiway or not fits_one_task(children[0])
        else None
    )
    salt_cols = (
        [] if skewed_keys is None else [f"_salt{side}" for side in range(len(children))]
    )
    result = parents if skewed_keys is None else _add_salt(parents, skewed_keys, keys)
    if is_multiway:
        # Repartition explicitly: Spark sizes tasks by their input, which may be far smaller than their output.
        result = result.repartition(
            estimate_task_count(parents, *children), *keys, *salt_cols
        )
    for side, child in enumerate(children):
        if skewed_keys is None:
            result = join_on(result, child, keys, "left")
            continue
        salted = _add_salt(child, skewed_keys, keys, side).withColumn(
            "_found", F.lit(True)
        )
        # A parent replicated for this table has matches in it, so unmatched replicas can safely be dropped.
        result = (
            join_on(result, salted, [*keys, *salt_cols], "left")
            .filter(f"_found OR _salt{side} < 0")
            .drop("_found")
        )
    return result.drop(*salt_cols)


def _find_skewed_keys(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys whose join output exceeds the per-task row limit, or ``None`` if there are none.

    ``_ways<n>`` is the number of salt buckets for the key on the n-th side.
    """
    row_limit = rows_per_task(sides[0].sparkSession)
    row_counts = [
        F.greatest(F.count_if(F.col("_side") == side), F.lit(1.0))
        for side in range(len(sides))
    ]
    num_tasks = math.prod(row_counts) / row_limit
    exponent = 1 / len(sides)

    def count_buckets(row_count: Column) -> Column:
        return F.ceil(F.least(num_tasks, row_count / row_limit**exponent))

    skewed_keys = (
        union_by_name(
            df.select(*keys, F.lit(side).alias("_side"))
            for side, df in enumerate(sides)
        )
        .groupBy(*keys)
        .agg(
            num_tasks.alias("_tasks"),
            *(
                count_buckets(count).alias(f"_ways{side}")
                for side, count in enumerate(row_counts)
            ),
        )
        .filter("_tasks > 1")
        .drop("_tasks")
    )
    if not all(map(fits_one_task, sides)):
        skewed_keys = materialize(skewed_keys.hint("rebalance"))
    return None if skewed_keys.isEmpty() else skewed_keys


def _add_salt(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], side: int | None = None
) -> DataFrame:
    """Assign each row one salt for its own ``side`` and replicate it across all salts of the other sides.

    The salt is -1 where the key is not split on that side.
    """
    salted = join_on(df, skewed_keys, keys, "left", null_safe=True)
    for index in range(len(skewed_keys.columns) - len(keys)):
        num_buckets = F.col(f"_ways{index}")
        salts = (
            F.array(F.pmod(F.xxhash64(*df.columns), num_buckets))
            if index == side
            else F.sequence(F.lit(0), num_buckets - 1)
        )
        salted = salted.withColumn(
            f"_salt{index}",
            F.explode(F.when(num_buckets > 1, salts).otherwise(F.array(F.lit(-1)))),
        )
        salted = salted.drop(f"_ways{index}")
    return salted
