"""Data quality gate that validates emissions against the contract before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.errors import ContractViolation
from scopeline.functions.columns import explode_rows
from scopeline.functions.emissions import CONTRACT_YEARS, valid_scope, valid_year


def validation_report(
    emissions: DataFrame, years: tuple[int, int] = CONTRACT_YEARS
) -> DataFrame:
    """Return one row per rule from a single scan. ``blocks`` marks the first violated rule, scope before year."""
    counts = emissions.agg(
        F.count("*").alias("rows"),
        F.count_if(~valid_scope()).alias("bad_scopes"),
        F.count_if(~valid_year(years)).alias("bad_years"),
    )
    row_count, bad_scopes, bad_years = map(F.col, counts.columns)
    rules = [
        {
            "rule": "scope",
            "rows_checked": row_count,
            "violations": bad_scopes,
            "blocks": bad_scopes > 0,
        },
        {
            "rule": "year",
            "rows_checked": row_count,
            "violations": bad_years,
            "blocks": (bad_scopes == 0) & (bad_years > 0),
        },
    ]
    return counts.select(explode_rows(rules))


def enforce_contract(
    emissions: DataFrame,
    *,
    enabled: bool = True,
    years: tuple[int, int] = CONTRACT_YEARS,
) -> DataFrame:
    """Return ``emissions`` if they satisfy the contract; otherwise raise ``ContractViolation`` for the blocking rule."""
    if enabled and (
        blocking := validation_report(emissions, years).filter("blocks").first()
    ):
        raise ContractViolation(blocking.rule, blocking.violations)
    return emissions
