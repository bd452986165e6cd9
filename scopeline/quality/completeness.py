"""Completeness and reconciliation checks that explain dropped rows, gaps and discrepancies in the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.shares import aggregate_by_scope
from scopeline.functions.columns import all_not_null, explode_rows
from scopeline.functions.emissions import AMOUNT, SCOPES, scope_columns, valid_scope
from scopeline.functions.percentages import percent
from scopeline.operators.selection import latest_year
from scopeline.operators.unions import union_by_name
from scopeline.tables import COMPANY_YEAR, PILLAR_SCORE, SCOPE_EMISSIONS, SUPPLIER_AUDIT


def master_dropped_rows(
    company: DataFrame, emissions: DataFrame, scores: DataFrame, audits: DataFrame
) -> DataFrame:
    """Count fact rows per table and year by outcome: used in the master table, or the reason they are dropped."""
    kinds = ("in_scope", "other_scope", "scores", "audits")
    facts = union_by_name(
        [
            emissions.select(
                *COMPANY_YEAR,
                F.when(valid_scope(), "in_scope")
                .otherwise("other_scope")
                .alias("kind"),
            ),
            scores.select(*COMPANY_YEAR, F.lit("scores").alias("kind")),
            audits.select(*COMPANY_YEAR, F.lit("audits").alias("kind")),
        ]
    )
    company_years = (
        facts.groupBy(*COMPANY_YEAR)
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds))
        .join(company.select("ticker", F.lit(True).alias("known")), "ticker", "left")
    )

    def resolve_outcome(matched_outcome: Column | str) -> Column:
        unmatched = F.when(F.col("ticker").isNull(), "no_ticker").when(
            F.col("known").isNull(), "no_company"
        )
        return unmatched.otherwise(matched_outcome)

    # Each outcome occurs at most once per ticker and year, so a distinct count of tickers is unnecessary.
    emission_rows = F.col("in_scope") + F.col("other_scope")
    other_scope = F.when(F.col("known"), F.col("other_scope")).otherwise(0)
    join_outcome = resolve_outcome(
        F.when(emission_rows > 0, "used").otherwise("no_emissions_year")
    )
    outcomes = [
        {
            "table_name": SCOPE_EMISSIONS.name,
            "outcome": resolve_outcome("used"),
            "rows": emission_rows - other_scope,
        },
        {
            "table_name": SCOPE_EMISSIONS.name,
            "outcome": "other_scope",
            "rows": other_scope,
        },
        {
            "table_name": PILLAR_SCORE.name,
            "outcome": join_outcome,
            "rows": F.col("scores"),
        },
        {
            "table_name": SUPPLIER_AUDIT.name,
            "outcome": join_outcome,
            "rows": F.col("audits"),
        },
    ]
    return (
        company_years.select(*COMPANY_YEAR, explode_rows(outcomes))
        .filter(F.col("rows") > 0)
        .groupBy("table_name", "reporting_year", "outcome")
        .agg(F.sum("rows").alias("row_count"), F.count("ticker").alias("tickers"))
    )


def reporting_gaps(
    company: DataFrame, emissions: DataFrame, lookback_years: int = 5
) -> DataFrame:
    """Return the scopes and years each company has not reported in the last ``lookback_years``, for follow-up."""
    scope_ages = {
        f"last_{scope}_{age}": (scope, age)
        for scope in SCOPES
        for age in range(lookback_years)
    }
    # For each scope and lookback year, find the last reported year up to it. Anything but that year means a gap.
    last_reported = [
        F.max(
            F.when(
                (F.col("scope") == scope) & (F.col("age") >= age),
                F.col("reporting_year"),
            )
        ).alias(column_name)
        for column_name, (scope, age) in scope_ages.items()
    ]
    emissions_with_age = emissions.withColumn(
        "age", latest_year(emissions).cast("bigint") - F.col("reporting_year")
    )
    expected_reports = [
        {
            "reporting_year": F.col("end_year") - age,
            "scope": scope,
            "last_reported_year": F.col(column_name),
        }
        for column_name, (scope, age) in scope_ages.items()
    ]
    return (
        company.select("ticker", latest_year(emissions).alias("end_year"))
        .join(
            emissions_with_age.groupBy("ticker").agg(*last_reported), "ticker", "left"
        )
        .select("ticker", explode_rows(expected_reports))
        .filter("last_reported_year IS DISTINCT FROM reporting_year")
    )


def scope3_share_reconciliation(emissions: DataFrame) -> DataFrame:
    """Return the company-years where the three Scope 3 share calculations can differ, with causes and shares."""
    company_years = (
        aggregate_by_scope(emissions.filter(F.col("ticker").isNotNull()))
        .groupBy(*COMPANY_YEAR)
        .agg(
            *scope_columns(),
            F.sum(AMOUNT).alias("total"),
            F.bool_or(~valid_scope()).alias("other_scope"),
            (F.max("lines") > 1).alias("repeated_scope"),
        )
        .withColumn("missing_scope", ~all_not_null("scope1", "scope2", "scope3"))
    )
    return company_years.filter(
        F.col("missing_scope") | F.col("other_scope") | F.col("repeated_scope")
    ).select(
        *COMPANY_YEAR,
        "missing_scope",
        "other_scope",
        "repeated_scope",
        percent("scope3", F.col("scope1") + F.col("scope2") + F.col("scope3")).alias(
            "master_pct"
        ),
        percent(F.coalesce("scope3", F.lit(0.0)), "total").alias("view_pct"),
        F.when(~F.col("repeated_scope"), percent("scope3", "total")).alias(
            "breakdown_pct"
        ),
    )
