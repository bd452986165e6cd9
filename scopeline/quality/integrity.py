"""Checks on primary keys, foreign keys and grains, which Parquet cannot enforce. Input tables are keyed by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import explode_rows
from scopeline.functions.vocabulary import normalize_text
from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.session import run_concurrently
from scopeline.tables import (
    COMPANY,
    COMPANY_YEAR,
    FACT_TABLES,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
    STAR_SCHEMA,
    SUPPLIER_AUDIT,
    Table,
)

# Each parent table with the child tables that reference its key through a column of the same name.
FOREIGN_KEYS = ((COMPANY, FACT_TABLES), (RISK_MATRIX, (OPPORTUNITY,)))

# The columns that should uniquely identify a row of each yearly table.
GRAINS = (
    (PILLAR_SCORE, COMPANY_YEAR),
    (SUPPLIER_AUDIT, COMPANY_YEAR),
    (SCOPE_EMISSIONS, (*COMPANY_YEAR, "scope")),
    (RISK_MATRIX, (*COMPANY_YEAR, "stage", "risk_type")),
)

# A shuffle partition is skewed if its row count would exceed this multiple of the mean partition size.
_PARTITION_SKEW_FACTOR = 1.5


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count constraint violations: nulls in required columns and duplicate primary keys.

    For the ``unique`` rule, ``violations`` is the number of rows that must be removed to make the key unique.
    """

    def check_table(table: Table) -> DataFrame:
        required_columns = list(dict.fromkeys((table.key, *table.required)))
        counts = tables[table.name].agg(
            F.count("*").alias("_rows"),
            F.count_distinct(table.key).alias("_keys"),
            *(F.count(name).alias(name) for name in required_columns),
        )
        rules = [("unique", table.key, F.col(table.key) - F.col("_keys"))]
        rules += [
            ("not_null", name, F.col("_rows") - F.col(name))
            for name in required_columns
        ]
        results = [
            {
                "rule": rule,
                "column_name": name,
                "rows_checked": F.col("_rows"),
                "violations": violations,
            }
            for rule, name, violations in rules
        ]
        return counts.select(
            F.lit(table.name).alias("table_name"), explode_rows(results)
        )

    return union_by_name(
        check_table(table) for table in STAR_SCHEMA if table.name in tables
    )


def _foreign_key_values(
    tables: Mapping[str, DataFrame], parent: Table, children: Sequence[Table]
) -> DataFrame:
    references = union_by_name(
        tables[child.name].select(
            F.lit(child.name).alias("table_name"),
            F.col(child.key).alias("row_id"),
            parent.key,
        )
        for child in children
    )
    return references.filter(F.col(parent.key).isNotNull())


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each non-null foreign key reference that has no parent row.

    Only distinct keys are anti-joined to the parent. A semi join on the few missing keys then selects their rows.
    """

    def find_orphans(parent: Table, children: Sequence[Table]) -> DataFrame:
        references = _foreign_key_values(tables, parent, children)
        missing_keys = (
            references.select(parent.key)
            .distinct()
            .join(tables[parent.name], parent.key, "left_anti")
        )
        return lookup_join(references, missing_keys, [parent.key], "left_semi").select(
            "table_name",
            F.lit(parent.key).alias("link_column"),
            "row_id",
            F.col(parent.key).cast("string").alias("missing_value"),
        )

    return union_by_name(
        find_orphans(parent, children) for parent, children in FOREIGN_KEYS
    )


def ticker_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each unknown ticker in the fact tables with its likely match in the company table.

    A company is a candidate if its ticker differs only in ASCII case and leading or trailing spaces.
    It is suggested only if there is no other candidate.
    """
    known_tickers = tables[COMPANY.name].select("ticker")
    unknown_tickers = (
        _foreign_key_values(tables, COMPANY, FACT_TABLES)
        .groupBy("table_name", "ticker")
        .agg(F.count("*").alias("row_count"))
        .join(known_tickers, "ticker", "left_anti")
        .withColumn("spelling", normalize_text("ticker"))
    )
    candidates = known_tickers.groupBy(normalize_text("ticker").alias("spelling")).agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min("ticker")).alias("suggested_ticker"),
    )
    corrections = lookup_join(unknown_tickers, candidates, ["spelling"], "left").fillna(
        {"candidates": 0}
    )
    return corrections.select(
        "table_name", "ticker", "row_count", "candidates", "suggested_ticker"
    )


def _in_skewed_partition(df: DataFrame, grain: Sequence[str]) -> Column | None:
    """Return a predicate for rows that a shuffle by ``grain`` would send to a skewed partition, or ``None`` if no skew.

    Triggers a Spark job that reads only the grain columns and collects one count per partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_expr = F.pmod(F.hash(*grain), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_expr).count().collect())
    skew_threshold = (
        _PARTITION_SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions
    )
    skewed_partitions = [
        partition_id
        for partition_id, size in partition_sizes.items()
        if size > skew_threshold
    ]
    return partition_expr.isin(skewed_partitions) if skewed_partitions else None


def _find_duplicates_by_sorting(
    df: DataFrame, table: Table, grain: Sequence[str]
) -> DataFrame:
    """Find duplicates in one shuffle that sends each grain key to one task. The last row's rank is the version count."""
    ordered_window = Window.partitionBy(*grain).orderBy(
        *(name for name in table.content if name not in grain)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.select(
        *grain,
        F.count("*").over(unbounded_window).alias("row_count"),
        F.dense_rank().over(ordered_window).cast("bigint").alias("versions"),
        F.min(table.key).over(unbounded_window).alias("first_id"),
        F.max(table.key).over(unbounded_window).alias("last_id"),
        F.row_number().over(ordered_window).alias("place"),
    )
    return ranked.filter("row_count > 1 AND place = row_count").drop("place")


def _find_duplicates_by_aggregating(
    df: DataFrame, table: Table, grain: Sequence[str]
) -> DataFrame:
    """Find duplicates in two shuffles that pre-aggregate identical rows and spread a key's versions across tasks."""
    counts = df.groupBy(*grain).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(
            F.struct(*(name for name in table.content if name not in grain))
        ).alias("versions"),
        F.min(table.key).alias("first_id"),
        F.max(table.key).alias("last_id"),
    )
    return counts.filter("row_count > 1")


def repeated_grains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the grain keys shared by multiple rows. ``versions`` is 1 if the rows are identical apart from their id.

    Aggregation barely reduces a table whose grain keys are mostly unique, so it is used only for partitions
    skewed by a hot key. All other rows are sorted, which saves one shuffle.
    """

    def find_duplicates(table: Table, grain: tuple[str, ...]) -> DataFrame:
        df = tables[table.name]
        if (is_skewed := _in_skewed_partition(df, grain)) is None:
            duplicates = _find_duplicates_by_sorting(df, table, grain)
        else:
            duplicates = _find_duplicates_by_sorting(
                df.filter(~is_skewed), table, grain
            )
            duplicates = duplicates.unionByName(
                _find_duplicates_by_aggregating(df.filter(is_skewed), table, grain)
            )
        return duplicates.withColumn("table_name", F.lit(table.name))

    spark = tables[SCOPE_EMISSIONS.name].sparkSession
    return union_by_name(
        run_concurrently(
            spark, lambda table_grain: find_duplicates(*table_grain), GRAINS
        )
    ).select(
        "table_name",
        *COMPANY_YEAR,
        "scope",
        "stage",
        "risk_type",
        "row_count",
        "versions",
        "first_id",
        "last_id",
    )
