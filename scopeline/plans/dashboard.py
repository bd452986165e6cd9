"""Dashboard data: one JSON document per company, with the data points for its four charts."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.analytics.risks import filter_by_tickers
from scopeline.errors import ContractViolation
from scopeline.functions.columns import first_matching_label
from scopeline.functions.emissions import (
    AMOUNT,
    contract_violations,
    valid_scope,
    valid_year,
)
from scopeline.functions.scoring import PILLARS, exact_inherent_score
from scopeline.operators.unions import union_by_name
from scopeline.sources.exports import write_json
from scopeline.sources.versions import VersionedFolder
from scopeline.tables import COMPANY_YEAR

log = logging.getLogger(__name__)

CHARTS = ("emissions", "score", "compliance", "risk")

_POINT_COLUMNS = {
    "reporting_year": "int",
    "stage": "string",
    "series": "string",
    "value": "double",
}


def _yearly_means(facts: DataFrame, *value_cols: str) -> DataFrame:
    means = facts.groupBy(*COMPANY_YEAR).agg(
        *(F.avg(name).alias(name) for name in value_cols)
    )
    return means.unpivot(list(COMPANY_YEAR), list(value_cols), "series", "value")


def _chart_points(
    emissions: DataFrame,
    scores: DataFrame,
    audits: DataFrame,
    risks: DataFrame,
    min_score: int | None,
) -> DataFrame:
    scope = F.concat(F.lit("scope"), "scope").alias("series")
    totals = (
        emissions.filter(valid_scope() & valid_year())
        .groupBy(*COMPANY_YEAR, scope)
        .agg(F.sum(AMOUNT).alias("value"))
    )
    filtered_risks = (
        risks
        if min_score is None
        else risks.filter(exact_inherent_score() >= min_score)
    )
    grouped_risks = filtered_risks.groupBy(
        *COMPANY_YEAR, "stage", F.col("risk_type").alias("series")
    )
    max_risks = grouped_risks.agg(
        F.max(exact_inherent_score()).cast("double").alias("value")
    )
    charts = (
        totals,
        _yearly_means(scores, *PILLARS, "composite"),
        _yearly_means(audits, "pass_rate_pct"),
        max_risks,
    )
    points = union_by_name(
        df.withColumn("chart", F.lit(name))
        for name, df in zip(CHARTS, charts, strict=True)
    )
    return points.dropna(subset="value")


def publish_dashboard(
    company: DataFrame,
    emissions: DataFrame,
    scores: DataFrame,
    audits: DataFrame,
    risks: DataFrame,
    output_dir: str,
    *,
    tickers: DataFrame | Collection[str] | None = None,
    min_score: int | None = None,
    strict: bool = False,
) -> int:
    """Overwrite the documents in ``dashboard`` and return the number of excluded emission rows.

    ``tickers`` filters companies and ``min_score`` filters risks; ``None`` disables a filter. Emissions
    whose scope or year violates the contract are excluded and counted, regardless of ``tickers``. With
    ``strict`` they raise an error and nothing is written. Facts are aggregated into chart points before
    being collected per company.
    """
    violation_counts = dict(
        emissions.groupBy(first_matching_label(contract_violations()))
        .count()
        .dropna()
        .collect()
    )
    if strict and violation_counts:
        rule = next(rule for rule in contract_violations() if rule in violation_counts)
        raise ContractViolation(rule.removeprefix("bad_"), violation_counts[rule])

    point = F.struct(*_POINT_COLUMNS)
    charts = [
        F.sort_array(F.collect_list(F.when(F.col("chart") == name, point))).alias(name)
        for name in CHARTS
    ]
    selected_companies = filter_by_tickers(company.select("ticker", "name"), tickers)
    points = filter_by_tickers(
        _chart_points(emissions, scores, audits, risks, min_score), tickers
    )
    documents = (
        selected_companies.join(points, "ticker", "left")
        .groupBy("ticker", "name")
        .agg(*charts)
    )
    folder = write_json(documents, f"{output_dir}/dashboard")
    log.info(
        "dashboard: %s; %d emission lines were set aside",
        folder,
        sum(violation_counts.values()),
    )
    return sum(violation_counts.values())


def read_dashboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published documents as one row per point. A company without points gets one row with a null chart."""
    point_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _POINT_COLUMNS.items()
    )
    schema = ", ".join(
        [
            "ticker string, name string",
            *(f"{name} array<struct<{point_ddl}>>" for name in CHARTS),
        ]
    )
    folder = VersionedFolder(spark, f"{output_dir}/dashboard").current_path()
    points = F.concat(
        *(
            F.expr(f"transform({name}, point -> struct('{name}' AS chart, point))")
            for name in CHARTS
        )
    )
    exploded = spark.read.json(folder, schema, mode="FAILFAST").select(
        "ticker", "name", F.inline_outer(points)
    )
    return exploded.select("ticker", "name", "chart", "point.*")
