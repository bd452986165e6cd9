"""Emissions and climate targets by industry and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.emissions import (
    AMOUNT,
    SCOPES,
    scope_sum,
    scope_sum_or_zero,
    valid_scope,
    valid_year,
)
from scopeline.functions.percentages import percent
from scopeline.operators.clipping import clip_outliers
from scopeline.operators.joins import lookup_join
from scopeline.operators.ordering import group_medians
from scopeline.operators.selection import filter_latest_year
from scopeline.operators.subtotals import aggregate_with_subtotals
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR

_ROLLUP_GROUPING_SETS = {
    "year": ["reporting_year"],
    "state": ["reporting_year", "hq_state"],
    "industry": ["reporting_year", "hq_state", "naics_code"],
}


def _tonnes_per_usd_m(million_tonnes_col: str) -> Column:
    revenue = F.col("revenue_usd_bn")
    return F.when(revenue > 0, F.col(million_tonnes_col) * 1000 / revenue)


def emissions_rollup(emissions: DataFrame, company: DataFrame) -> DataFrame:
    """Roll up emissions and their verified share over the year, state and industry hierarchy."""
    scope_names = [f"scope{scope}" for scope in SCOPES]
    verified_amount = F.when(
        F.col("third_party_verified") == 1, F.col(AMOUNT)
    ).otherwise(0.0)
    company_years = (
        emissions.filter(valid_scope() & valid_year())
        .groupBy(*COMPANY_YEAR)
        .agg(
            *(scope_sum_or_zero(scope).alias(f"scope{scope}") for scope in SCOPES),
            F.sum(verified_amount).alias("verified"),
        )
        .join(company.select("ticker", "hq_state", "naics_code"), "ticker")
    )
    sums = [F.sum(name).alias(name) for name in (*scope_names, "verified")]
    return (
        aggregate_with_subtotals(
            company_years, _ROLLUP_GROUPING_SETS, F.count("*").alias("companies"), *sums
        )
        .withColumn("total", F.col("scope1") + F.col("scope2") + F.col("scope3"))
        .withColumn("verified_pct", percent("verified", "total"))
        .drop("verified")
    )


def emission_intensity(emissions: DataFrame, company: DataFrame) -> DataFrame:
    """Compute latest-year tonnes per million dollars, with its exact industry median, and tonnes per employee.

    Only companies that report all three scopes are included, since the others are not comparable.
    """
    employees = F.col("employees")
    intensities = materialize(
        filter_latest_year(emissions)
        .groupBy("ticker")
        .agg((scope_sum(1) + scope_sum(2) + scope_sum(3)).alias("total_co2e"))
        .filter(F.col("total_co2e").isNotNull())
        .join(company, "ticker")
        .select(
            "ticker",
            "naics_code",
            "total_co2e",
            _tonnes_per_usd_m("total_co2e").alias("tonnes_per_usd_m"),
            F.when(employees > 0, F.col("total_co2e") * 1_000_000 / employees).alias(
                "tonnes_per_employee"
            ),
        )
    )
    medians = group_medians(
        intensities, ["naics_code"], "tonnes_per_usd_m", "industry_median"
    )
    return lookup_join(intensities, medians, ["naics_code"], "left", null_safe=True)


def clipped_intensity_benchmark(
    emissions: DataFrame, company: DataFrame, max_deviations: float = 3.0
) -> DataFrame:
    """Compute mean tonnes per million dollars by industry and scope, after removing all outliers."""
    intensities = materialize(
        filter_latest_year(emissions)
        .filter(valid_scope())
        .groupBy("ticker", "scope")
        .agg(F.sum(AMOUNT).alias("co2e"))
        .join(company.filter(F.col("revenue_usd_bn") > 0), "ticker")
        .select("naics_code", "scope", _tonnes_per_usd_m("co2e").alias("intensity"))
    )
    clipped_stats = clip_outliers(
        intensities, ["naics_code", "scope"], "intensity", max_deviations
    )
    return clipped_stats.withColumnsRenamed(
        {"size": "companies", "mean": "mean_intensity", "highest": "max_intensity"}
    )


def target_coverage(company: DataFrame) -> DataFrame:
    """Count companies with a validated climate target, overall and per industry."""
    counts = aggregate_with_subtotals(
        company,
        {"industry": ["naics_code"], "all": []},
        F.count("*").alias("companies"),
        F.count_if(F.col("sbti_validated") == 1).alias("validated"),
    )
    return counts.withColumn("validated_pct", percent("validated", "companies"))
