"""Supplier audit trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.functions.emissions import AMOUNT
from scopeline.functions.percentages import percent
from scopeline.functions.periods import previous_year_value
from scopeline.operators.selection import latest_per_key
from scopeline.tables import COMPANY_YEAR


def get_latest_audits(audits: DataFrame) -> DataFrame:
    """Deduplicate audits by ticker and year, keeping the latest by ``audit_id``."""
    return latest_per_key(
        audits.filter(F.col("ticker").isNotNull()), COMPANY_YEAR, ["audit_id"]
    )


def compliance_trend(audits: DataFrame) -> DataFrame:
    """Return the pass rate, its yearly percentage-point change, and the supplier flag and remediation rates."""
    return get_latest_audits(audits).select(
        *COMPANY_YEAR,
        "pass_rate_pct",
        (F.col("pass_rate_pct") - previous_year_value("pass_rate_pct", "ticker")).alias(
            "pass_rate_change"
        ),
        percent("suppliers_flagged_high_risk", "suppliers_total").alias("flagged_pct"),
        percent("suppliers_remediated", "suppliers_flagged_high_risk").alias(
            "remediated_pct"
        ),
    )


def supplier_engagement_watchlist(
    company: DataFrame, emissions: DataFrame, audits: DataFrame
) -> DataFrame:
    """Find the years in which a company's Scope 3 emissions rose while its audit pass rate fell."""
    scope3_totals = (
        emissions.filter(F.col("scope") == 3)
        .groupBy(*COMPANY_YEAR)
        .agg(F.sum(AMOUNT).alias("scope3"))
    )
    flagged_suppliers = F.col("suppliers_flagged_high_risk").alias("flagged_suppliers")
    latest_audits = get_latest_audits(
        audits.select(*COMPANY_YEAR, "audit_id", "pass_rate_pct", flagged_suppliers)
    )
    return (
        scope3_totals.join(latest_audits, list(COMPANY_YEAR))
        .withColumns(
            {
                f"prior_{name}": previous_year_value(name, "ticker")
                for name in ("scope3", "pass_rate_pct")
            }
        )
        .filter(
            (F.col("scope3") > F.col("prior_scope3"))
            & (F.col("pass_rate_pct") < F.col("prior_pass_rate_pct"))
        )
        .join(company.select("ticker", "name"), "ticker")
        .select(
            *COMPANY_YEAR,
            "name",
            "scope3",
            "prior_scope3",
            "pass_rate_pct",
            "prior_pass_rate_pct",
            "flagged_suppliers",
        )
    )
