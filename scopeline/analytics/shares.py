"""Scope 3 (value chain) emissions as a share of the company or cluster footprint.

The Scope 3 share has three definitions, which agree on complete data and differ otherwise:

* ``scope3_share`` uses all available rows and treats missing Scope 3 as 0;
* ``latest_scope_breakdown`` returns a null share if Scope 3 is missing and rejects duplicate scopes;
* the master table requires all three scopes and ignores any other scope value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.errors import ContractViolation
from scopeline.functions.emissions import (
    AMOUNT,
    SCOPES,
    scope_columns,
    scope_sum_or_zero,
    share_sums,
    valid_scope,
)
from scopeline.functions.figures import format_decimal, format_summary_line
from scopeline.functions.percentages import percent, rounded_percent
from scopeline.operators.ordering import with_row_number, with_window_columns
from scopeline.operators.selection import filter_latest_year
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR


def scope3_share(emissions: DataFrame) -> DataFrame:
    """Compute Scope 3 emissions, total emissions and the unrounded share per ticker and year."""
    return (
        emissions.groupBy(*COMPANY_YEAR)
        .agg(*share_sums())
        .withColumn("scope3_pct", percent("scope3", "total"))
    )


def scope3_ranking(emissions: DataFrame) -> DataFrame:
    """Rank the latest year's tickers by Scope 3 share, adding a ``position`` and a report ``line``.

    Ranking uses the rounded share shown in the report, with ties broken by ticker and nulls last.
    """
    sums = (
        filter_latest_year(emissions)
        .groupBy(*COMPANY_YEAR)
        .agg(F.count("*").alias("emission_rows"), *share_sums())
    )
    shares = sums.select(
        *COMPANY_YEAR,
        "emission_rows",
        rounded_percent("scope3", "total").alias("pct_scope3"),
    )
    ranked = with_row_number(
        shares,
        [F.desc_nulls_last("pct_scope3"), F.asc_nulls_last("ticker")],
        "position",
    )
    return ranked.withColumn("line", format_summary_line("ticker", "pct_scope3"))


def aggregate_by_scope(emissions: DataFrame) -> DataFrame:
    """Sum emissions per ticker, year and scope, with the input row count in ``lines``."""
    return emissions.groupBy(*COMPANY_YEAR, "scope").agg(
        F.sum(AMOUNT).alias(AMOUNT), F.count("*").alias("lines")
    )


def _latest_breakdown(emissions: DataFrame, strict: bool) -> DataFrame:
    # Sum in a fixed order so the share, which is a sort key, is deterministic across retries.
    other_scopes = F.sum(F.when(valid_scope(), 0.0).otherwise(F.col(AMOUNT)))
    total = sum(map(scope_sum_or_zero, SCOPES)) + other_scopes
    pivoted = (
        aggregate_by_scope(filter_latest_year(emissions))
        .groupBy(*COMPANY_YEAR)
        .agg(
            *scope_columns(),
            total.alias("total"),
            (F.max("lines") > 1).alias("refused"),
        )
        .withColumn("scope3_pct", percent("scope3", "total"))
    )
    if strict and (rejected_count := pivoted.filter("refused").count()):
        raise ContractViolation("one line per ticker and scope", rejected_count)
    metric_names = ("scope1", "scope2", "scope3", "total", "scope3_pct")
    metric_columns = [
        F.when(~F.col("refused"), F.col(name)).alias(name) for name in metric_names
    ]
    return pivoted.select(*COMPANY_YEAR, *metric_columns, "refused")


def latest_scope_breakdown(
    emissions: DataFrame, *, strict: bool = False, with_year: bool = False
) -> DataFrame:
    """Pivot the latest year's emissions by scope, sorted by Scope 3 share descending.

    A ticker with multiple rows for a scope is flagged as ``refused`` and gets null metrics, because an
    extra row could be another site or a duplicate. With ``strict``, this raises ``ContractViolation``.
    """
    breakdown = _latest_breakdown(emissions, strict).orderBy(
        F.desc_nulls_last("scope3_pct"), "ticker"
    )
    return breakdown if with_year else breakdown.drop("reporting_year")


def cluster_scope3_average(emissions: DataFrame, *, strict: bool = False) -> DataFrame:
    """Compute the unweighted mean of company Scope 3 shares for the latest year."""
    return _latest_breakdown(emissions, strict).agg(
        F.max("reporting_year").alias("reporting_year"),
        F.count("scope3_pct").alias("companies"),
        F.count_if("refused").alias("refused"),
        F.avg("scope3_pct").alias("avg_scope3_pct"),
    )


def cluster_footprint(emissions: DataFrame) -> DataFrame:
    """Compute the cluster's total emissions and emissions-weighted Scope 3 share per year."""
    yearly_totals = (
        scope3_share(emissions)
        .groupBy("reporting_year")
        .agg(
            F.count("ticker").alias("companies"),
            F.sum("scope3").alias("scope3"),
            F.sum("total").alias("total"),
        )
    )
    return yearly_totals.withColumns(
        {
            "scope3_pct": percent("scope3", "total"),
            "total_text": format_decimal("total"),
        }
    )


def scope3_concentration_curve(emissions: DataFrame) -> DataFrame:
    """Rank the latest year's tickers by Scope 3 emissions descending, with a cumulative share."""
    scope3_totals = materialize(
        filter_latest_year(emissions)
        .filter((F.col("scope") == 3) & F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.sum(AMOUNT).alias("scope3"))
        .filter(F.col("scope3") > 0)
    )
    curve = with_window_columns(
        scope3_totals,
        by=[],
        order=[F.desc("scope3"), "ticker"],
        running={"position": F.lit(1), "so_far": "scope3"},
        totals={"total": "scope3"},
    )
    return curve.select(
        "ticker",
        "scope3",
        "position",
        percent("scope3", "total").alias("share_pct"),
        percent("so_far", "total").alias("cumulative_pct"),
    )
