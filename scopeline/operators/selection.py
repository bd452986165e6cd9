"""Row selection: the latest year, the latest record per key and the top N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName
from scopeline.operators.ordering import with_window_columns


def latest_year(facts: DataFrame) -> Column:
    """Return the table's maximum reporting year as a scalar subquery."""
    return facts.agg(F.max("reporting_year")).scalar()


def filter_latest_year(facts: DataFrame) -> DataFrame:
    """Filter to the table-wide latest year. Companies with no rows in that year are excluded."""
    return facts.filter(F.col("reporting_year") == latest_year(facts))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (
        df.groupBy(*keys).agg(latest_record.alias("_winner")).select(*keys, "_winner.*")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark limits each group before the shuffle only up to its window group limit threshold. For a
    larger ``n``, the rows are numbered across range partitions instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_window_columns(df, by, order, running={output_col: F.lit(1)})
    else:
        ranked = df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("int")
    )
