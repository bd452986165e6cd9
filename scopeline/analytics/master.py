"""Company-level views that combine multiple fact tables."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import all_not_null, explode_rows
from scopeline.functions.emissions import (
    AMOUNT,
    scope_columns,
    scope_sum_or_zero,
    share_sums,
)
from scopeline.functions.percentages import percent, rounded_percent
from scopeline.functions.scoring import (
    HOTSPOT_THRESHOLD,
    PILLARS,
    inherent_score,
    is_hotspot,
)
from scopeline.operators.joins import left_join_children
from scopeline.operators.selection import filter_latest_year
from scopeline.operators.unions import union_by_name
from scopeline.tables import COMPANY_YEAR, Table

MASTER = Table(
    "master",
    {
        "ticker": "string",
        "name": "string",
        "hq_city": "string",
        "sbti_validated": "int",
        "reporting_year": "int",
        "scope1": "double",
        "scope2": "double",
        "scope3": "double",
        "total_co2e": "double",
        "scope3_pct": "double",
        "pillar_e": "double",
        "pillar_s": "double",
        "pillar_g": "double",
        "composite": "double",
        "supplier_compliance_pct": "double",
    },
)

# Means of equal values can differ by floating-point error; treat a relative range within this tolerance as zero.
_FLOAT_TOLERANCE = 1e-14


def master_table(
    company: DataFrame,
    emissions: DataFrame,
    scores: DataFrame,
    audits: DataFrame,
    *,
    with_ids: bool = False
) -> DataFrame:
    """Build the denormalized company-year table for reporting tools. Row order is not guaranteed.

    Each company has a row per year with emissions, or a single row with a null year if it has none.
    Totals require all three scopes. Multiple ratings or audits in a year fan out to one row per
    combination; ``with_ids`` adds ``score_id`` and ``audit_id`` to distinguish those rows.
    """
    footprints = (
        emissions.groupBy(*COMPANY_YEAR)
        .agg(*scope_columns())
        .withColumn("total_co2e", F.col("scope1") + F.col("scope2") + F.col("scope3"))
        .withColumn("scope3_pct", rounded_percent("scope3", "total_co2e"))
    )
    company_years = company.join(footprints, "ticker", "left")
    ratings = scores.select("score_id", *COMPANY_YEAR, *PILLARS, "composite")
    compliance = audits.select(
        "audit_id",
        *COMPANY_YEAR,
        F.col("pass_rate_pct").alias("supplier_compliance_pct")
    )
    id_columns = ["score_id", "audit_id"] if with_ids else []
    return left_join_children(
        company_years, [ratings, compliance], COMPANY_YEAR
    ).select(*MASTER.columns, *id_columns)


def company_scorecard(
    company: DataFrame,
    emissions: DataFrame,
    scores: DataFrame,
    audits: DataFrame,
    risks: DataFrame,
    opportunities: DataFrame,
    threshold: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Return one row per company with metrics from the latest year of each fact table.

    Each table is pre-aggregated by ticker, so all joins share the same partitioning.
    """
    footprint = filter_latest_year(emissions).groupBy("ticker").agg(*share_sums())
    rating = (
        filter_latest_year(scores)
        .groupBy("ticker")
        .agg(F.max_by("composite", "score_id").alias("composite"))
    )
    audit = (
        filter_latest_year(audits)
        .groupBy("ticker")
        .agg(F.max_by("pass_rate_pct", "audit_id").alias("pass_rate_pct"))
    )
    value_per_risk = opportunities.groupBy("risk_id").agg(
        F.sum("quantified_value_usd_m").alias("value")
    )
    exposure = (
        filter_latest_year(risks)
        .join(value_per_risk, "risk_id", "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("risks"),
            F.count_if(is_hotspot(threshold)).alias("hotspots"),
            F.sum(F.when(is_hotspot(threshold), F.col("value"))).alias(
                "opportunity_value_usd_m"
            ),
        )
    )
    scorecard = company
    for summary in (footprint, rating, audit, exposure):
        scorecard = scorecard.join(summary, "ticker", "left")
    return scorecard.select(
        "ticker",
        "name",
        F.col("total").alias("total_co2e"),
        percent("scope3", "total").alias("scope3_pct"),
        "composite",
        "pass_rate_pct",
        F.coalesce("risks", F.lit(0)).alias("risks"),
        F.coalesce("hotspots", F.lit(0)).alias("hotspots"),
        "opportunity_value_usd_m",
    )


def metric_correlations(
    scores: DataFrame, audits: DataFrame, emissions: DataFrame, risks: DataFrame
) -> DataFrame:
    """Compute pairwise Pearson correlations of four key metrics across companies, per year."""
    metrics = {
        "composite": F.avg("composite"),
        "inherent_risk": F.avg("inherent_score"),
        "pass_rate": F.avg("pass_rate_pct"),
        "scope3_pct": percent(scope_sum_or_zero(3), F.sum(AMOUNT)),
    }
    # Union the tables and aggregate once to avoid three full outer joins.
    facts = union_by_name(
        [
            scores.select(*COMPANY_YEAR, "composite"),
            risks.select(*COMPANY_YEAR, inherent_score().alias("inherent_score")),
            audits.select(*COMPANY_YEAR, "pass_rate_pct"),
            emissions.select(*COMPANY_YEAR, "scope", AMOUNT),
        ]
    )
    pairs = [
        {"metric_a": a, "metric_b": b, "a": F.col(a), "b": F.col(b)}
        for a, b in combinations(sorted(metrics), 2)
    ]

    def has_variance(name: str) -> Column:
        return F.max(name) - F.min(name) > F.max(F.abs(name)) * _FLOAT_TOLERANCE

    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        facts.filter(F.col("ticker").isNotNull())
        .groupBy(*COMPANY_YEAR)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("reporting_year", explode_rows(pairs))
        .filter(all_not_null("a", "b"))
        .groupBy("reporting_year", "metric_a", "metric_b")
        .agg(
            F.count("*").alias("companies"),
            F.when(has_variance("a") & has_variance("b"), pearson).alias("correlation"),
        )
    )
