"""Normalization of units, risk types and assurance levels to the schema's standard values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopeline.analytics.disclosures import convert_to_million_tonnes
from scopeline.functions.emissions import AMOUNT
from scopeline.functions.percentages import percent
from scopeline.functions.vocabulary import assurance_tag, risk_code
from scopeline.tables import DISCLOSURE_FEED, PILLAR_SCORE


def conform_risk_types(risks: DataFrame) -> DataFrame:
    """Add each risk's taxonomy ``risk_code`` and a ``status``: valid, mapped or unknown."""
    code = F.col("risk_code")
    status = (
        F.when(code.isNull(), "unknown")
        .when(code == F.col("risk_type"), "valid")
        .otherwise("mapped")
    )
    return risks.withColumn("risk_code", risk_code()).withColumn("status", status)


def normalize_units(feed: DataFrame, factors: DataFrame) -> DataFrame:
    """Deduplicate non-withdrawn amounts and convert them to million tonnes. ``status`` explains any failure."""
    amounts = (
        feed.filter(~F.col("withdrawn"))
        .select("disclosure_id", "amount", "unit")
        .distinct()
    )
    status = F.when(F.col("factor").isNull(), "unknown_unit").when(
        F.col("amount").isNull(), "no_amount"
    )
    return convert_to_million_tonnes(amounts, factors).select(
        *amounts.columns, AMOUNT, status.otherwise("ok").alias("status")
    )


def unknown_units(normalized: DataFrame) -> DataFrame:
    """Count the ``violations`` for each unit that ``normalize_units`` had no conversion factor for."""
    unknown = normalized.filter(F.col("status") == "unknown_unit")
    return unknown.groupBy("unit").agg(F.count("*").alias("violations"))


def assurance_mix(scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distribution of assurance levels for each rater and provider, by year."""
    group_keys = ["table_name", "source", "reporting_year"]
    ratings = scores.select(
        F.lit(PILLAR_SCORE.name).alias("table_name"),
        "source",
        "reporting_year",
        "assurance",
    )
    disclosures = (
        feed.filter(~F.col("withdrawn"))
        .select(
            "disclosure_id",
            F.col("provider").alias("source"),
            "reporting_year",
            "assurance",
        )
        .distinct()
        .select(
            F.lit(DISCLOSURE_FEED.name).alias("table_name"),
            "source",
            "reporting_year",
            "assurance",
        )
    )
    grouped_by_tag = ratings.unionByName(disclosures).groupBy(
        *group_keys, assurance_tag().alias("tag")
    )
    # The window runs after aggregation, so each partition has at most five rows, one per tag.
    share = percent(
        "row_count", F.sum("row_count").over(Window.partitionBy(*group_keys))
    )
    return grouped_by_tag.agg(F.count("*").alias("row_count")).withColumn(
        "share_pct", share
    )
