"""Jobs that turn raw feeds into conformed tables and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.disclosures import (
    build_emission_facts,
    validate_disclosures,
    get_current_figures,
)
from scopeline.quality.conformance import (
    conform_risk_types,
    normalize_units,
    unknown_units,
)
from scopeline.sources.versions import publish, publish_all


def ingest_disclosures(
    feed: DataFrame, factors: DataFrame, output_dir: str
) -> DataFrame:
    """Build, publish and return ``emission_facts`` from the disclosure feed.

    ``standing_disclosures`` lists the source filings for each fact row, and ``quarantine`` holds
    the deduplicated invalid disclosures with their rejection reasons.
    """
    validated = validate_disclosures(feed, factors)
    rejected = (
        validated.filter(F.col("reason").isNotNull())
        .select(*feed.columns, "reason")
        .distinct()
    )
    outputs = {
        "quarantine/disclosure_feed": rejected,
        "standing_disclosures": get_current_figures(validated),
    }
    current_figures = publish_all(feed.sparkSession, outputs, output_dir)[
        "standing_disclosures"
    ]
    return publish(
        build_emission_facts(current_figures), f"{output_dir}/emission_facts"
    )


def convert_units(feed: DataFrame, factors: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``normalized_amounts``, and publish a count per unrecognized unit as ``unknown_units``."""
    normalized = publish(
        normalize_units(feed, factors), f"{output_dir}/normalized_amounts"
    )
    publish(unknown_units(normalized), f"{output_dir}/unknown_units")
    return normalized


def conform_risks(risks: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``conformed_risks`` with risk types mapped to taxonomy codes, and quarantine unknown types.

    Returns every risk's original type with its code and status.
    """
    conformed = conform_risk_types(risks)
    is_mapped = F.col("risk_code").isNotNull()
    outputs = {
        "conformed_risks": conformed.filter(is_mapped)
        .withColumn("risk_type", F.col("risk_code"))
        .select(*risks.columns),
        "quarantine/unknown_risk_types": conformed.filter(~is_mapped)
        .select(*risks.columns)
        .hint("rebalance"),
    }
    publish_all(risks.sparkSession, outputs, output_dir)
    return conformed.select("risk_id", "risk_type", "risk_code", "status")
