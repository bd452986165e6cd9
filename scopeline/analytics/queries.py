"""Report entry points that read their input tables from a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from scopeline.analytics import (
    disclosures,
    estimates,
    grids,
    industries,
    master,
    opportunities,
    risks,
    scores,
    shares,
    suppliers,
    trends,
)
from scopeline.functions.scoring import HOTSPOT_THRESHOLD
from scopeline.sources.parquet import read_table, read_tables
from scopeline.tables import (
    COMPANY,
    DISCLOSURE_FEED,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_CELLS,
    RISK_MATRIX,
    SASB_WEIGHTS,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
    UNIT_FACTOR,
)


def scope3_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Scope 3 share of emissions per company and year."""
    return shares.scope3_share(read_table(spark, data_dir, SCOPE_EMISSIONS))


def latest_scope_breakdown(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Pivot the latest year's emissions by scope, sorted by descending Scope 3 share."""
    return shares.latest_scope_breakdown(
        read_table(spark, data_dir, SCOPE_EMISSIONS), strict=strict
    )


def cluster_scope3_average(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Compute the unweighted mean of companies' Scope 3 shares in the latest year."""
    return shares.cluster_scope3_average(
        read_table(spark, data_dir, SCOPE_EMISSIONS), strict=strict
    )


def cluster_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster-wide yearly footprint and its Scope 3 share."""
    return shares.cluster_footprint(read_table(spark, data_dir, SCOPE_EMISSIONS))


def scope3_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by latest Scope 3 emissions, with their cumulative share of the total."""
    return shares.scope3_concentration_curve(
        read_table(spark, data_dir, SCOPE_EMISSIONS)
    )


def emissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's emissions per scope with the previous year and its first year."""
    return trends.emissions_trend(read_table(spark, data_dir, SCOPE_EMISSIONS))


def emission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yearly emissions that are outliers relative to the company's typical level."""
    return trends.emission_outliers(read_table(spark, data_dir, SCOPE_EMISSIONS))


def emissions_trajectory_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each company's emissions trend per scope and extrapolate it to 2030."""
    return trends.emissions_trajectory_fit(read_table(spark, data_dir, SCOPE_EMISSIONS))


def footprint_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year emissions change into like-for-like change, entries and exits."""
    return trends.footprint_change_bridge(read_table(spark, data_dir, SCOPE_EMISSIONS))


def target_cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five-year emission reductions of companies with and without a validated climate target."""
    return trends.target_cohort_progress(
        *read_tables(spark, data_dir, COMPANY, SCOPE_EMISSIONS)
    )


def emissions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up emissions and their verified share by year, state and industry."""
    return industries.emissions_rollup(
        *read_tables(spark, data_dir, SCOPE_EMISSIONS, COMPANY)
    )


def emission_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latest-year emissions intensity by revenue and headcount, with the industry median by revenue."""
    return industries.emission_intensity(
        *read_tables(spark, data_dir, SCOPE_EMISSIONS, COMPANY)
    )


def clipped_intensity_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry benchmarks of emissions intensity by revenue, excluding outliers."""
    return industries.clipped_intensity_benchmark(
        *read_tables(spark, data_dir, SCOPE_EMISSIONS, COMPANY)
    )


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies with a validated climate target, overall and per industry."""
    return industries.target_coverage(read_table(spark, data_dir, COMPANY))


def latest_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with their stored composite score for the latest scored year."""
    return scores.latest_composite(*read_tables(spark, data_dir, COMPANY, PILLAR_SCORE))


def composite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute composite scores from the stored weights for comparison with the stored scores."""
    pillar_scores, weights = read_tables(spark, data_dir, PILLAR_SCORE, SASB_WEIGHTS)
    return scores.composite_check(pillar_scores, scores.get_pillar_weights(weights))


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each company's yearly composite score against its industry and all companies."""
    return scores.peer_benchmark(*read_tables(spark, data_dir, COMPANY, PILLAR_SCORE))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each company's rank changes when the pillar weights are permuted."""
    return scores.weight_sensitivity(read_table(spark, data_dir, PILLAR_SCORE))


def pillar_pareto_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign companies to Pareto tiers on the three pillars within their regional industry peer group."""
    return scores.pillar_pareto_tiers(
        *read_tables(spark, data_dir, PILLAR_SCORE, COMPANY)
    )


def compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's supplier audit results by year."""
    return suppliers.compliance_trend(read_table(spark, data_dir, SUPPLIER_AUDIT))


def supplier_engagement_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose Scope 3 emissions rose while their audit pass rate fell."""
    tables = (COMPANY, SCOPE_EMISSIONS, SUPPLIER_AUDIT)
    return suppliers.supplier_engagement_watchlist(
        *read_tables(spark, data_dir, *tables)
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its latest emissions, score, compliance, risks and opportunities."""
    tables = (
        COMPANY,
        SCOPE_EMISSIONS,
        PILLAR_SCORE,
        SUPPLIER_AUDIT,
        RISK_MATRIX,
        OPPORTUNITY,
    )
    return master.company_scorecard(*read_tables(spark, data_dir, *tables))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly correlations between scores, compliance, Scope 3 share and inherent risk."""
    tables = (PILLAR_SCORE, SUPPLIER_AUDIT, SCOPE_EMISSIONS, RISK_MATRIX)
    return master.metric_correlations(*read_tables(spark, data_dir, *tables))


def top_hotspots(
    spark: SparkSession, data_dir: str, *, min_score: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Return all company risk hotspots by descending score."""
    return risks.top_hotspots(read_table(spark, data_dir, RISK_MATRIX), min_score)


def dashboard_risk_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Collection[str] | None = None,
    min_score: int | None = 15
) -> DataFrame:
    """Filter risks by ``min_score`` and ``tickers``, defaulting to companies without a validated climate target."""
    risk_matrix, company = read_tables(spark, data_dir, RISK_MATRIX, COMPANY)
    selected_companies = (
        company.filter("sbti_validated IS DISTINCT FROM 1")
        if tickers is None
        else tickers
    )
    return risks.filter_risks(risk_matrix, selected_companies, min_score)


def hotspot_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top three stage and risk-type cells and their share of total risk."""
    return risks.hotspot_concentration(read_table(spark, data_dir, RISK_MATRIX))


def company_top_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring risks per company and year."""
    return risks.company_top_risks(read_table(spark, data_dir, RISK_MATRIX))


def likelihood_impact_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 5x5 likelihood-impact matrix for each year."""
    return risks.likelihood_impact_matrix(read_table(spark, data_dir, RISK_MATRIX))


def stage_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk by supply-chain stage, including the reduction achieved by controls."""
    return risks.stage_risk_profile(read_table(spark, data_dir, RISK_MATRIX))


def compound_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages where a company has concurrent hotspots in three or more risk types."""
    return risks.compound_hotspots(read_table(spark, data_dir, RISK_MATRIX))


def hotspot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each company's hotspots and whether they are still open."""
    return risks.hotspot_streaks(read_table(spark, data_dir, RISK_MATRIX))


def cluster_hotspots(
    spark: SparkSession, data_dir: str, *, min_score: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Return the hotspots of each cluster-wide grid by descending score."""
    return grids.cluster_hotspots(read_table(spark, data_dir, RISK_CELLS), min_score)


def risk_heatmap_cells(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the cell data needed to render each heatmap."""
    return grids.heatmap_cells(read_table(spark, data_dir, RISK_CELLS), strict=strict)


def risk_grid_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten cells of each grid with their scores."""
    return grids.grid_preview(read_table(spark, data_dir, RISK_CELLS))


def risk_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hotspot with its opportunities and recommended actions."""
    return opportunities.risk_opportunities(
        *read_tables(spark, data_dir, RISK_MATRIX, OPPORTUNITY)
    )


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top three opportunities by value for its latest-year hotspots."""
    return opportunities.top_opportunities(
        *read_tables(spark, data_dir, RISK_MATRIX, OPPORTUNITY)
    )


def opportunity_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate opportunity counts and value by owner function and impact class."""
    return opportunities.opportunity_portfolio(read_table(spark, data_dir, OPPORTUNITY))


def footprint_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time footprint as of each quarter end."""
    return disclosures.footprint_as_known(
        *read_tables(spark, data_dir, DISCLOSURE_FEED, UNIT_FACTOR)
    )


def provider_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility figures that differ across providers by more than 5%."""
    return disclosures.provider_disagreement(
        *read_tables(spark, data_dir, DISCLOSURE_FEED, UNIT_FACTOR)
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of companies' Scope 3 shares."""
    return estimates.share_quantiles(read_table(spark, data_dir, SCOPE_EMISSIONS))


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and facility counts for each provider."""
    return estimates.reporting_coverage(read_table(spark, data_dir, DISCLOSURE_FEED))


def verification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of unverified emission records, stratified by year and scope."""
    return estimates.verification_sample(read_table(spark, data_dir, SCOPE_EMISSIONS))
