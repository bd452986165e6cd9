"""ESG score analytics: composite scores and peer benchmarks."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import all_not_null
from scopeline.functions.scoring import (
    PILLAR_WEIGHTS,
    PILLARS,
    Weights,
    weighted_composite,
)
from scopeline.operators.joins import lookup_join
from scopeline.operators.ordering import with_window_columns, with_rank
from scopeline.operators.pareto import with_pareto_tier
from scopeline.operators.selection import filter_latest_year, latest_per_key
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR

# Stored composites have one decimal place, so allow for a rounding error of up to 0.05.
COMPOSITE_TOLERANCE = 0.051


def latest_composite(company: DataFrame, scores: DataFrame) -> DataFrame:
    """Return all stored composite scores for the latest scored year, joined to company details."""
    latest_scores = filter_latest_year(scores).select(
        "score_id", "ticker", "composite", "reporting_year"
    )
    enriched = lookup_join(
        latest_scores, company.select("ticker", "name", "hq_city"), ["ticker"]
    )
    return enriched.select("name", "hq_city", "composite", "reporting_year")


def get_pillar_weights(weight_table: DataFrame) -> Weights:
    """Return the pillar weights in a ``sasb_weights`` table as scalar subqueries; null for a missing pillar."""
    return {
        pillar: weight_table.agg(
            F.max(F.when(F.col("pillar") == pillar, F.col("weight")))
        ).scalar()
        for pillar in PILLAR_WEIGHTS
    }


def composite_check(scores: DataFrame, weights: Weights = PILLAR_WEIGHTS) -> DataFrame:
    """Recompute each composite score and flag mismatches with the stored value."""
    recomputed = weighted_composite(weights).alias("composite_check")
    checked = scores.select(
        "score_id", *COMPANY_YEAR, *PILLARS, "composite", recomputed
    )
    return checked.withColumn(
        "disagrees",
        F.abs(F.col("composite") - F.col("composite_check")) > COMPOSITE_TOLERANCE,
    )


def latest_profiles(scores: DataFrame) -> DataFrame:
    """Return each ticker's three pillar scores from its last complete record in the latest year."""
    complete = (
        filter_latest_year(scores)
        .filter(all_not_null("ticker", *PILLARS))
        .select("ticker", "score_id", *PILLARS)
    )
    return latest_per_key(complete, ["ticker"], ["score_id"]).drop("score_id")


def peer_benchmark(company: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each company's yearly composite with its industry rank and the industry and overall averages."""
    peer_keys = ["reporting_year", "naics_code"]
    valid_scores = scores.filter(all_not_null("ticker", "composite")).select(
        *COMPANY_YEAR, "score_id", "composite"
    )
    company_scores = materialize(
        latest_per_key(valid_scores, COMPANY_YEAR, ["score_id"]).join(
            company.select("ticker", "naics_code"), "ticker"
        )
    )
    score_counts = company_scores.groupBy(*peer_keys, "composite").agg(
        F.count("*").alias("tied")
    )
    subtotal = F.col("tied") * F.col("composite")
    ranked = with_window_columns(
        score_counts,
        peer_keys,
        [F.desc("composite")],
        running={"reached": "tied"},
        totals={"peers": "tied", "sum": subtotal},
    ).withColumns(
        {
            "industry_rank": F.expr("reached - tied + 1"),
            "industry_avg": F.expr("sum / peers"),
        }
    )
    yearly_averages = ranked.groupBy("reporting_year").agg(
        (F.sum(subtotal) / F.sum("tied")).alias("overall_avg")
    )
    benchmarks = lookup_join(ranked, yearly_averages, ["reporting_year"])
    return lookup_join(
        company_scores, benchmarks, [*peer_keys, "composite"], null_safe=True
    ).select(
        *COMPANY_YEAR,
        "naics_code",
        "composite",
        "peers",
        "industry_rank",
        "industry_avg",
        "overall_avg"
    )


def weight_sensitivity(
    scores: DataFrame, weights: Weights = PILLAR_WEIGHTS
) -> DataFrame:
    """Compute each company's base, best and worst rank across all permutations of the pillar weights.

    Scores are rounded to six decimals so that floating-point noise does not break true ties.
    """
    weightings = [
        dict(zip(weights, permutation, strict=True))
        for permutation in permutations(weights.values())
    ]
    composites = F.array(
        *(F.round(weighted_composite(weighting), 6) for weighting in weightings)
    )
    scored = materialize(
        latest_profiles(scores).select(
            "ticker", F.posexplode(composites).alias("weighting", "score")
        )
    )
    return (
        with_rank(scored, ["weighting"], "score", "rank")
        .groupBy("ticker")
        .agg(
            F.min_by("score", "weighting").alias("base_score"),
            F.min_by("rank", "weighting").alias("base_rank"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
    )


def pillar_pareto_tiers(scores: DataFrame, company: DataFrame) -> DataFrame:
    """Rank companies within their state and industry by Pareto dominance on unweighted pillar scores."""
    peer_keys = ["hq_state", "naics_code"]
    profiles = latest_profiles(scores).join(
        company.select("ticker", *peer_keys), "ticker"
    )
    return with_pareto_tier(profiles, peer_keys, PILLARS).select(
        "ticker", *peer_keys, *PILLARS, "tier"
    )
