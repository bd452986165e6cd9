"""Source lineage for the metrics in the master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.emissions import AMOUNT, valid_scope
from scopeline.functions.vocabulary import assurance_tag
from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.tables import COMPANY_YEAR

_METRIC_KEYS = (*COMPANY_YEAR, "figure")


def get_lineage_records(
    company: DataFrame, emissions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the emission and rating records, identified by ``fact_id``, that feed each master table ``figure``.

    ``source`` is the record's cited source, or null if it has none. ``assured`` flags third-party verification.
    """

    def lineage_columns(
        metric: Column, id_col: str, source_col: str, assured: Column
    ) -> list[Column]:
        source = F.nullif(source_col, F.lit("")).alias("source")
        return [
            metric.alias("figure"),
            source,
            F.col(id_col).alias("fact_id"),
            assured.alias("assured"),
        ]

    scope = F.concat(F.lit("scope"), "scope")
    verified = F.col("third_party_verified").eqNullSafe(1)
    valid_emissions = emissions.filter(valid_scope()).select(
        *COMPANY_YEAR,
        *lineage_columns(scope, "em_id", "source_disclosure", verified),
        AMOUNT
    )
    ratings = scores.dropna(subset="composite").select(
        *COMPANY_YEAR,
        *lineage_columns(
            F.lit("composite"), "score_id", "source", assurance_tag() == "Third-party"
        )
    )
    matched = lookup_join(
        ratings, emissions.select(*COMPANY_YEAR).distinct(), COMPANY_YEAR, "left_semi"
    )
    return lookup_join(
        union_by_name([valid_emissions, matched]),
        company.select("ticker"),
        ["ticker"],
        "left_semi",
    )


def summarize_lineage_by_source(lineage: DataFrame) -> DataFrame:
    """Aggregate ``get_lineage_records`` output by metric and source, adding each metric's distinct source count."""
    by_source = lineage.groupBy(*_METRIC_KEYS, "source").agg(
        F.count("*").alias("source_rows"),
        F.count_if("assured").alias("assured_rows"),
        F.sum(AMOUNT).alias(AMOUNT),
    )
    source_counts = by_source.groupBy(*_METRIC_KEYS).agg(
        F.count("source").alias("figure_sources")
    )
    return lookup_join(by_source, source_counts, _METRIC_KEYS).select(
        *by_source.columns, "figure_sources"
    )
