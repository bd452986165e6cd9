"""Company risk analytics: hotspots, risk concentration and multi-year streaks."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import all_not_null
from scopeline.functions.percentages import percent
from scopeline.functions.scoring import (
    HOTSPOT_THRESHOLD,
    RISK_SCALE,
    inherent_score,
    is_hotspot,
)
from scopeline.operators.joins import lookup_join
from scopeline.operators.selection import latest_year, top_n_per_group
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR

COMPANY_CELL_KEY = ("ticker", "stage", "risk_type")


def with_inherent_score(risks: DataFrame) -> DataFrame:
    """Add or recompute the ``inherent_score`` column for risks or grid cells."""
    return risks.withColumn("inherent_score", inherent_score())


def filter_hotspots(risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD) -> DataFrame:
    """Return the risks or grid cells with an inherent score of at least ``threshold``."""
    return with_inherent_score(risks).filter(F.col("inherent_score") >= threshold)


def top_hotspots(risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD) -> DataFrame:
    """Return the hotspots from all years, sorted by inherent score descending."""
    # Scores have low cardinality; adding risk_id to the sort key avoids skewed partitions.
    ordered = filter_hotspots(risks, threshold).orderBy(
        F.desc("inherent_score"), "risk_id"
    )
    return ordered.select(*COMPANY_CELL_KEY, "inherent_score", "narrative")


def filter_by_tickers(
    df: DataFrame, tickers: DataFrame | Collection[str] | None
) -> DataFrame:
    """Filter to the given tickers, or return all rows if ``tickers`` is ``None``.

    Pass a small collection or, for a set of any size, a DataFrame with a ``ticker`` column.
    """
    if isinstance(tickers, DataFrame):
        return lookup_join(
            df, tickers.select("ticker").distinct(), ["ticker"], "left_semi"
        ).select(*df.columns)
    return df if tickers is None else df.filter(F.col("ticker").isin(list(tickers)))


def filter_risks(
    risks: DataFrame,
    tickers: DataFrame | Collection[str] | None = None,
    min_score: int | None = None,
) -> DataFrame:
    """Filter risks by ticker and minimum inherent score; ``None`` disables a filter."""
    columns = [
        "risk_id",
        *COMPANY_YEAR,
        "stage",
        "risk_type",
        "inherent_score",
        "residual_score",
        "narrative",
    ]
    return filter_by_tickers(
        (
            with_inherent_score(risks)
            if min_score is None
            else filter_hotspots(risks, min_score)
        ).select(*columns),
        tickers,
    )


def hotspot_concentration(risks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each year's top (stage, risk type) cells with their share of inherent and residual risk."""
    group_keys = ["reporting_year", "measure"]
    cell_scores = materialize(
        risks.groupBy("reporting_year", "stage", "risk_type")
        .agg(
            F.sum(inherent_score()).alias("inherent"),
            F.sum("residual_score").alias("residual"),
        )
        .unpivot(
            ["reporting_year", "stage", "risk_type"],
            ["inherent", "residual"],
            "measure",
            "score",
        )
        .filter(F.col("score").isNotNull())
    )
    totals = cell_scores.groupBy(*group_keys).agg(F.sum("score").alias("total"))
    cumulative_score = F.sum("score").over(
        Window.partitionBy(*group_keys).orderBy("position")
    )
    top_cells = top_n_per_group(
        cell_scores, group_keys, [F.desc("score"), "stage", "risk_type"], top_n
    )
    return top_cells.join(totals, group_keys).select(
        *group_keys,
        "position",
        "stage",
        "risk_type",
        "score",
        percent("score", "total").alias("share_pct"),
        percent(cumulative_score, "total").alias("cumulative_pct"),
    )


def company_top_risks(risks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top risks per company and year with their share of its total inherent risk."""
    scored = with_inherent_score(
        risks.filter(all_not_null("ticker", "likelihood", "impact"))
    )
    totals = scored.groupBy(*COMPANY_YEAR).agg(F.sum("inherent_score").alias("total"))
    top_risks = top_n_per_group(
        scored,
        COMPANY_YEAR,
        [F.desc("inherent_score"), "stage", "risk_type", "risk_id"],
        top_n,
    )
    share = percent("inherent_score", "total").alias("share_pct")
    return top_risks.join(totals, list(COMPANY_YEAR)).select(
        *COMPANY_YEAR,
        "position",
        "risk_id",
        "stage",
        "risk_type",
        "inherent_score",
        share,
    )


def likelihood_impact_matrix(
    risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Build each year's 5x5 matrix of risk and company counts, including empty cells."""
    in_range = F.col("likelihood").isin(*RISK_SCALE) & F.col("impact").isin(*RISK_SCALE)
    # Map out-of-range ratings to cell (0, 0) so their year still appears in the result.
    cell_key = F.struct(
        *(
            F.when(in_range, F.col(axis)).otherwise(0).alias(axis)
            for axis in ("likelihood", "impact")
        )
    )
    yearly_counts = (
        risks.groupBy("reporting_year", cell_key.alias("square"))
        .agg(F.count("*").alias("risks"), F.count_distinct("ticker").alias("companies"))
        .groupBy("reporting_year")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("square", F.struct("risks", "companies")))
            ).alias("squares")
        )
    )
    scale = F.lit(list(RISK_SCALE))
    cell_counts = F.try_element_at("squares", F.struct("likelihood", "impact"))
    return (
        yearly_counts.withColumn("likelihood", F.explode(scale))
        .withColumn("impact", F.explode(scale))
        .select(
            "reporting_year",
            "likelihood",
            "impact",
            F.coalesce(cell_counts["risks"], F.lit(0)).alias("risks"),
            F.coalesce(cell_counts["companies"], F.lit(0)).alias("companies"),
            is_hotspot(threshold).alias("hotspot"),
        )
    )


def stage_risk_profile(
    risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Compute each stage's share of yearly inherent risk and the percentage mitigated by controls."""
    has_residual = F.col("residual_score").isNotNull()
    stage_totals = materialize(
        with_inherent_score(risks.filter(all_not_null("likelihood", "impact")))
        .groupBy("reporting_year", "stage")
        .agg(
            F.count("*").alias("risks"),
            F.count_if(is_hotspot(threshold)).alias("hotspots"),
            F.sum("inherent_score").alias("inherent_sum"),
            F.count_if(has_residual).alias("assessed"),
            F.sum(F.when(has_residual, F.col("inherent_score"))).alias(
                "before_controls"
            ),
            F.sum("residual_score").alias("after_controls"),
        )
    )
    # Stages are free text, so a year may have too many for a single window partition.
    yearly_totals = stage_totals.groupBy("reporting_year").agg(
        F.sum("inherent_sum").alias("year_sum")
    )
    risk_reduction = F.col("before_controls") - F.col("after_controls")
    return lookup_join(stage_totals, yearly_totals, ["reporting_year"]).select(
        "reporting_year",
        "stage",
        "risks",
        "hotspots",
        "inherent_sum",
        percent("inherent_sum", "year_sum").alias("share_pct"),
        "assessed",
        percent(risk_reduction, "before_controls").alias("control_effect_pct"),
    )


def _yearly_hotspot_scores(risks: DataFrame, threshold: int) -> DataFrame:
    hotspots = filter_hotspots(risks, threshold).filter(F.col("ticker").isNotNull())
    return hotspots.groupBy(*COMPANY_CELL_KEY, "reporting_year").agg(
        F.max("inherent_score").alias("score")
    )


def compound_hotspots(
    risks: DataFrame, min_types: int = 3, threshold: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Find stages where a company has hotspots of at least ``min_types`` risk types in the same year."""
    return (
        _yearly_hotspot_scores(risks, threshold)
        .groupBy(*COMPANY_YEAR, "stage")
        .agg(
            F.count("*").alias("type_count"),
            F.array_join(F.sort_array(F.collect_list("risk_type")), ",").alias(
                "risk_types"
            ),
            F.sum("score").alias("combined_score"),
        )
        .filter(F.col("type_count") >= min_types)
    )


def hotspot_streaks(risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD) -> DataFrame:
    """Find streaks of consecutive hotspot years per ticker, stage and risk type, and flag ongoing ones."""
    # Gaps and islands: year minus row number is constant across consecutive years.
    row_number = F.row_number().over(
        Window.partitionBy(*COMPANY_CELL_KEY).orderBy("reporting_year")
    )
    return (
        _yearly_hotspot_scores(risks, threshold)
        .withColumn("run", F.col("reporting_year").cast("bigint") - row_number)
        .groupBy(*COMPANY_CELL_KEY, "run")
        .agg(
            F.min("reporting_year").alias("first_year"),
            F.max("reporting_year").alias("last_year"),
            F.count("*").cast("int").alias("years"),
            F.max("score").alias("peak_score"),
        )
        .drop("run")
        .withColumn("still_open", F.col("last_year") == latest_year(risks))
    )
