"""Facility disclosures from providers: unit conversion, restatements and point-in-time reporting.

A *figure* is one facility's amount for one year and scope. Any provider can file, restate or withdraw
it any number of times; the latest filing takes precedence, regardless of arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import all_not_null, first_matching_label
from scopeline.functions.emissions import AMOUNT, contract_violations
from scopeline.functions.percentages import percent_change
from scopeline.functions.periods import quarter_label, utc_quarter
from scopeline.functions.vocabulary import assurance_tag
from scopeline.operators.joins import lookup_join
from scopeline.operators.ordering import with_window_columns
from scopeline.operators.selection import latest_per_key
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR

FIGURE_KEY = ("ticker", "facility_id", "reporting_year", "scope")
FILING_ORDER = ("filed_at", "disclosure_id")


def with_unit_factor(feed: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the conversion ``factor`` for each row's unit, or null if the unit is unknown.

    Units are case-sensitive: ``Mt`` is a million times ``MT``.
    """
    factor_lookup = factors.select(F.col("unit").alias("_unit"), "factor")
    return lookup_join(
        feed.withColumn("_unit", F.trim("unit")), factor_lookup, ["_unit"], "left"
    ).drop("_unit")


def convert_to_million_tonnes(feed: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each row's conversion ``factor`` and its amount in million tonnes."""
    return with_unit_factor(feed, factors).withColumn(
        AMOUNT, F.col("amount") * F.col("factor")
    )


def validate_disclosures(feed: DataFrame, factors: DataFrame) -> DataFrame:
    """Convert the feed's units and add a rejection ``reason``, which is null for valid rows.

    Withdrawals do not require an amount or unit.
    """
    requires_amount = ~F.col("withdrawn")
    rejection_rules = {
        "no_ticker": F.col("ticker").isNull(),
        "no_facility": F.col("facility_id").isNull(),
        **contract_violations(),
        "no_amount": requires_amount & F.col("amount").isNull(),
        "unknown_unit": requires_amount & F.col("factor").isNull(),
    }
    return convert_to_million_tonnes(feed, factors).withColumn(
        "reason", first_matching_label(rejection_rules)
    )


def get_current_figures(validated_feed: DataFrame) -> DataFrame:
    """Return the latest valid filing for each figure, omitting the figure if that filing is a withdrawal."""
    valid_rows = validated_feed.filter(F.col("reason").isNull())
    filings = valid_rows.select(
        *FIGURE_KEY, *FILING_ORDER, "provider", AMOUNT, "assurance", "withdrawn"
    )
    current_figures = (
        latest_per_key(filings, FIGURE_KEY, FILING_ORDER)
        .filter(~F.col("withdrawn"))
        .drop("withdrawn")
    )
    return current_figures.withColumn("assurance", assurance_tag())


def build_emission_facts(current_figures: DataFrame) -> DataFrame:
    """Sum current facility figures by company, year and scope; a total is verified only if all its figures are."""
    return current_figures.groupBy(*COMPANY_YEAR, "scope").agg(
        F.count("*").alias("facilities"),
        F.sum(AMOUNT).alias(AMOUNT),
        F.bool_and(F.col("assurance") == "Third-party")
        .cast("int")
        .alias("third_party_verified"),
    )


def restatement_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each figure, with a validity interval for every version."""
    filing_columns = [
        "disclosure_id",
        *FIGURE_KEY,
        "provider",
        "amount",
        "unit",
        "withdrawn",
    ]
    filings = (
        feed.filter(all_not_null(*FIGURE_KEY))
        .select(*filing_columns, "filed_at")
        .distinct()
    )
    versions = with_window_columns(
        filings,
        FIGURE_KEY,
        FILING_ORDER,
        running={"version": F.lit(1)},
        following={"valid_to": "filed_at"},
    )
    return versions.select(
        *filing_columns,
        F.col("version").cast("int"),
        F.col("filed_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & ~F.col("withdrawn")).alias("is_current"),
    )


def footprint_as_known(feed: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the point-in-time footprint per year and scope as of each quarter end.

    Each figure is reduced to one row per quarter in which a filing was received. The resulting
    validity intervals are aggregated before being exploded into the quarters they cover.
    """
    valid_rows = validate_disclosures(feed, factors).filter(F.col("reason").isNull())
    filing = F.struct(*FILING_ORDER, "withdrawn", AMOUNT)
    figure_window = Window.partitionBy(*FIGURE_KEY).orderBy("known_from")
    intervals = materialize(
        valid_rows.groupBy(*FIGURE_KEY, utc_quarter("received_at").alias("known_from"))
        .agg(F.max(filing).alias("filing"))
        .withColumns(
            {
                "filing": F.max("filing").over(figure_window),
                "known_to": F.lead("known_from").over(figure_window) - 1,
            }
        )
        .withColumn(AMOUNT, F.when(~F.col("filing.withdrawn"), F.col("filing")[AMOUNT]))
        .groupBy("reporting_year", "scope", "known_from", "known_to")
        .agg(F.count(AMOUNT).alias("figures"), F.sum(AMOUNT).alias(AMOUNT))
    )
    last_quarter = intervals.agg(F.max("known_from")).scalar()
    return (
        intervals.filter(F.col("figures") > 0)
        .withColumn("known_to", F.coalesce("known_to", last_quarter))
        .withColumn("quarter", F.explode(F.sequence("known_from", "known_to")))
        .groupBy(quarter_label("quarter").alias("quarter"), "reporting_year", "scope")
        .agg(F.sum("figures").alias("figures"), F.sum(AMOUNT).alias(AMOUNT))
    )


def provider_disagreement(
    feed: DataFrame, factors: DataFrame, tolerance_pct: float = 5.0
) -> DataFrame:
    """Return figures whose latest values differ across providers by more than ``tolerance_pct``."""
    filings = feed.filter(all_not_null(*FIGURE_KEY)).select(
        *FIGURE_KEY, "provider", *FILING_ORDER, "amount", "unit", "withdrawn"
    )
    latest_filings = latest_per_key(filings, [*FIGURE_KEY, "provider"], FILING_ORDER)
    positive_filings = latest_filings.filter(
        ~F.col("withdrawn") & (F.col("amount") > 0)
    )
    return (
        convert_to_million_tonnes(positive_filings, factors)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.count(AMOUNT).alias("providers"),
            F.min(AMOUNT).alias("low_co2e"),
            F.max(AMOUNT).alias("high_co2e"),
        )
        .withColumn("gap_pct", percent_change("high_co2e", "low_co2e"))
        .filter(
            (F.col("providers") > 1)
            & (F.col("low_co2e") > 0)
            & (F.col("gap_pct") > tolerance_pct)
        )
    )
