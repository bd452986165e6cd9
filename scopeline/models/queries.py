"""Query entry points that fit and apply the models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scopeline.models import consensus, forecast, gaps, narratives, peers, suggestions
from scopeline.scratch import scratch_folder
from scopeline.sources.parquet import read_table, read_tables
from scopeline.sources.versions import publish
from scopeline.tables import (
    COMPANY,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
)


def consensus_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one score per company and year, corrected for rater bias, and publish ``source_offsets``."""
    fitted = consensus.fit_consensus(read_table(spark, data_dir, PILLAR_SCORE))
    publish(
        fitted.offsets,
        f"{output_dir or scratch_folder(spark, 'output')}/source_offsets",
    )
    return fitted.scores


def scope3_gap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Scope 3 emissions from Scope 1 and 2 emissions and company attributes."""
    return gaps.estimate_scope3(*read_tables(spark, data_dir, SCOPE_EMISSIONS, COMPANY))


def residual_score_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate residual risk scores, including those that assessors did not provide."""
    return gaps.estimate_residual_scores(read_table(spark, data_dir, RISK_MATRIX))


def hotspot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company risk cell is a hotspot next year."""
    return forecast.forecast_hotspots(read_table(spark, data_dir, RISK_MATRIX))


def narrative_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each risk's taxonomy code from its narrative."""
    return narratives.classify_narratives(read_table(spark, data_dir, RISK_MATRIX))


def narrative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring themes of hotspot narratives, with their weight by stage and year."""
    return narratives.narrative_themes(read_table(spark, data_dir, RISK_MATRIX))


def esg_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five peer groups by their pillar scores."""
    return peers.peer_clusters(read_table(spark, data_dir, PILLAR_SCORE))


def opportunity_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend opportunities and actions for hotspots that have none, based on similar hotspots."""
    return suggestions.suggest_opportunities(
        *read_tables(spark, data_dir, RISK_MATRIX, OPPORTUNITY)
    )
