"""Approximate analytics that use sketches and sampling to keep memory usage bounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.shares import scope3_share
from scopeline.functions.columns import all_not_null, explode_rows
from scopeline.functions.emissions import AMOUNT, valid_scope, valid_year
from scopeline.operators.selection import top_n_per_group
from scopeline.operators.subtotals import aggregate_with_subtotals

# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

_COVERAGE_GROUPING_SETS = {
    "both": ["provider", "reporting_year"],
    "provider": ["provider"],
    "year": ["reporting_year"],
    "all": [],
}


def share_quantiles(
    emissions: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate yearly percentiles of companies' Scope 3 shares, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "scope3_pct", [percentile / 100 for percentile in percentiles], 10_000
    )
    yearly_quantiles = (
        scope3_share(emissions)
        .filter(all_not_null("ticker", "scope3_pct"))
        .groupBy("reporting_year")
        .agg(F.count("*").alias("companies"), quantiles.alias("bands"))
    )
    rows = [
        {
            "percentile": percentile,
            "companies": F.col("companies"),
            "scope3_pct": F.col("bands")[index],
        }
        for index, percentile in enumerate(percentiles)
    ]
    return yearly_quantiles.select("reporting_year", explode_rows(rows))


def reporting_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct company and facility counts for each provider, per year and overall.

    HyperLogLog sketches are built once per provider and year, then merged for the subtotals.
    """

    def build_hll_sketch(name: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _HLL_LG_CONFIG_K
        )

    sketches = (
        feed.filter(~F.col("withdrawn"))
        .groupBy("provider", "reporting_year")
        .agg(
            F.count("*").alias("rows"),
            build_hll_sketch("ticker").alias("companies"),
            build_hll_sketch("facility_id").alias("facilities"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("companies", "facilities")
    ]
    return aggregate_with_subtotals(
        sketches,
        _COVERAGE_GROUPING_SETS,
        F.coalesce(F.sum("rows"), F.lit(0)).alias("deliveries"),
        *estimates,
    )


def verification_sample(
    emissions: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample unverified emission records for external assurance, stratified by year and scope.

    Records are ranked by a hash of the seed and their id, so the sample is independent of
    partitioning, and a larger sample is a superset of a smaller one.
    """
    stratum_keys = ["reporting_year", "scope"]
    unverified = emissions.filter(
        valid_scope() & valid_year() & ~F.col("third_party_verified").eqNullSafe(1)
    )
    population_counts = unverified.groupBy(*stratum_keys).agg(
        F.count("*").alias("population")
    )
    sample = top_n_per_group(
        unverified,
        stratum_keys,
        [F.xxhash64(F.lit(seed), "em_id"), "em_id"],
        sample_size,
        "draw_no",
    )
    return sample.join(population_counts, stratum_keys).select(
        *stratum_keys, "draw_no", "population", "em_id", "ticker", AMOUNT
    )
