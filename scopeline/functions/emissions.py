"""Emissions data contract checks and aggregate expressions shared by all emissions reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "co2e_mt_million"

# Greenhouse gas scopes and the inclusive range of reporting years allowed by the data contract.
SCOPES = (1, 2, 3)
CONTRACT_YEARS = (2015, 2030)


def valid_scope() -> Column:
    return F.col("scope").isin(*SCOPES)


def valid_year(year_range: tuple[int, int] = CONTRACT_YEARS) -> Column:
    return F.col("reporting_year").between(*year_range)


def contract_violations(
    year_range: tuple[int, int] = CONTRACT_YEARS,
) -> dict[str, Column]:
    """Return contract violation predicates by name, with the scope check first. Nulls count as violations."""
    return {
        "bad_scope": ~valid_scope().eqNullSafe(True),
        "bad_year": ~valid_year(year_range).eqNullSafe(True),
    }


def scope_sum(scope: int) -> Column:
    """Sum the emissions for ``scope``; null if the group has no matching rows."""
    return F.sum(F.when(F.col("scope") == scope, F.col(AMOUNT)))


def scope_sum_or_zero(scope: int) -> Column:
    """Sum the emissions for ``scope``; 0 if the group has no matching rows."""
    return F.coalesce(scope_sum(scope), F.lit(0.0))


def scope_columns() -> list[Column]:
    """Return aggregates ``scope1`` to ``scope3``, which pivot by scope in one shuffle instead of two."""
    return [scope_sum(scope).alias(f"scope{scope}") for scope in SCOPES]


def share_sums() -> list[Column]:
    """Return aggregates ``scope3`` (0 if missing) and ``total`` (all rows, regardless of scope)."""
    return [scope_sum_or_zero(3).alias("scope3"), F.sum(AMOUNT).alias("total")]
