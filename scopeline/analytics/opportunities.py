"""Reports on risk mitigation opportunities and their value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.risks import COMPANY_CELL_KEY, filter_hotspots
from scopeline.functions.figures import extract_dollar_range, extract_percentage
from scopeline.functions.scoring import HOTSPOT_THRESHOLD, exact_inherent_score
from scopeline.operators.joins import left_join_children, lookup_join
from scopeline.operators.selection import filter_latest_year, top_n_per_group
from scopeline.operators.subtotals import aggregate_with_subtotals
from scopeline.operators.unions import union_by_name
from scopeline.tables import COMPANY_YEAR

_PORTFOLIO_GROUPING_SETS = {
    "both": ["owner_function", "impact_class"],
    "owner": ["owner_function"],
    "class": ["impact_class"],
    "all": [],
}


def risk_opportunities(
    risks: DataFrame, opportunities: DataFrame, threshold: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Left join hotspots to their opportunities, keeping hotspots that have none."""
    hotspots = filter_hotspots(risks, threshold).select(
        "risk_id", *COMPANY_YEAR, "stage", "risk_type", "inherent_score"
    )
    opp_details = opportunities.select(
        "risk_id",
        "opp_id",
        "opp_name",
        "impact_class",
        "quantified_value_usd_m",
        "quantified_pct_reduction",
        "recommended_action",
        "owner_function",
    )
    return left_join_children(hotspots, [opp_details], ["risk_id"])


def risk_links(risks: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Return every opportunity joined to its risk, plus all risks without an opportunity.

    ``link`` is ``paired``, ``no_risk`` (null ``risk_id``), ``unknown_risk`` or ``no_opportunity``. Uses
    two joins because a full outer join could not split a skewed ``risk_id``.
    """
    score_columns = [
        "likelihood",
        "impact",
        exact_inherent_score().alias("inherent_score"),
        "residual_score",
    ]
    scored_risks = risks.select(
        "risk_id", *COMPANY_YEAR, "stage", "risk_type", *score_columns, "narrative"
    )
    opp_details = opportunities.withColumnRenamed("ticker", "opp_ticker")
    unmatched_label = F.when(F.isnull("risk_id"), "no_risk").otherwise("unknown_risk")
    joined = lookup_join(
        opp_details,
        scored_risks.withColumn("link", F.lit("paired")),
        ["risk_id"],
        "left",
    )
    unmatched_risks = scored_risks.join(
        opp_details.select("risk_id").distinct(), "risk_id", "left_anti"
    )
    link_dfs = [
        joined.withColumn("link", F.coalesce("link", unmatched_label)),
        unmatched_risks.withColumn("link", F.lit("no_opportunity")),
    ]
    return union_by_name(link_dfs).select(
        "risk_id",
        "link",
        *scored_risks.columns[1:],
        *opp_details.drop("risk_id").columns
    )


def top_opportunities(
    risks: DataFrame,
    opportunities: DataFrame,
    limit: int = 3,
    threshold: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Return each company's top ``limit`` opportunities by value for its latest-year hotspots."""
    detail_columns = ["opp_name", "quantified_value_usd_m", "recommended_action"]
    order_by = [F.desc("quantified_value_usd_m"), "opp_id"]
    latest_hotspots = filter_hotspots(filter_latest_year(risks), threshold).filter(
        F.col("ticker").isNotNull()
    )
    positive_value_opps = opportunities.filter(
        F.col("quantified_value_usd_m") > 0
    ).select("risk_id", "opp_id", *detail_columns)
    # A company's top N is a subset of its risks' top N, so limit each risk to N rows before the join.
    top_per_risk = top_n_per_group(
        positive_value_opps, ["risk_id"], order_by, limit
    ).drop("position")
    candidates = top_per_risk.join(
        latest_hotspots.select("risk_id", *COMPANY_CELL_KEY, "inherent_score"),
        "risk_id",
    )
    return top_n_per_group(candidates, ["ticker"], order_by, limit).select(
        "ticker",
        "position",
        "opp_id",
        "risk_id",
        "stage",
        "risk_type",
        "inherent_score",
        *detail_columns
    )


def opportunity_portfolio(opportunities: DataFrame) -> DataFrame:
    """Aggregate opportunity counts and value by owner function and impact class, with subtotals."""
    return aggregate_with_subtotals(
        opportunities,
        _PORTFOLIO_GROUPING_SETS,
        F.count("*").alias("opportunities"),
        F.count_distinct("risk_id").alias("risks"),
        F.count("quantified_value_usd_m").alias("quantified"),
        F.sum("quantified_value_usd_m").alias("value_usd_m"),
        F.avg("quantified_pct_reduction").alias("avg_pct_reduction"),
    )


def quantify_register(register: DataFrame) -> DataFrame:
    """Add the percentage and dollar range parsed from each register entry's free-text ``quantified_value``."""
    low, high = extract_dollar_range("quantified_value")
    return register.withColumns(
        {
            "pct": extract_percentage("quantified_value"),
            "usd_m_low": low,
            "usd_m_high": high,
        }
    )
