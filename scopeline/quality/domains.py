"""Checks for the ranges and allowed values that the schema documents but does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import explode_rows
from scopeline.functions.scoring import PILLARS, RISK_SCALE
from scopeline.functions.vocabulary import (
    ASSURANCE_LEVELS,
    FRAMEWORKS,
    IMPACT_CLASSES,
    RISK_TYPES,
)
from scopeline.operators.unions import union_by_name


@dataclass(frozen=True)
class Between:
    low: float
    high: float

    def allows(self, value: Column) -> Column:
        return value.between(self.low, self.high)


@dataclass(frozen=True)
class OneOf:
    values: tuple

    def allows(self, value: Column) -> Column:
        return value.isin(*self.values)


type Domains = Mapping[str, Mapping[str, Between | OneOf]]

_FLAG = OneOf((0, 1))
_PERCENTAGE = Between(0, 100)
_RATING = OneOf(RISK_SCALE)

DOMAINS: Domains = {
    "company": {"sbti_validated": _FLAG, "public_listed": _FLAG},
    "pillar_score": {
        **dict.fromkeys(PILLARS, _PERCENTAGE),
        "assurance": OneOf(ASSURANCE_LEVELS),
    },
    "scope_emissions": {"third_party_verified": _FLAG},
    "supplier_audit": {"pass_rate_pct": _PERCENTAGE},
    "risk_matrix": {
        "likelihood": _RATING,
        "impact": _RATING,
        "risk_type": OneOf(tuple(RISK_TYPES)),
    },
    "opportunity": {
        "impact_class": OneOf(IMPACT_CLASSES),
        "framework_alignment": OneOf(FRAMEWORKS),
    },
}


def domain_report(
    tables: Mapping[str, DataFrame], domains: Domains = DOMAINS
) -> DataFrame:
    """Count each column's nulls and values outside its domain, with one scan per table."""

    def check_table(table_name: str) -> DataFrame:
        columns = domains[table_name]
        counts = tables[table_name].agg(
            F.count("*").alias("rows"),
            *(F.count(name).alias(f"{name}_filled") for name in columns),
            *(
                F.count_if(~domain.allows(F.col(name))).alias(f"{name}_outside")
                for name, domain in columns.items()
            ),
        )
        results = [
            {
                "table_name": table_name,
                "column_name": name,
                "rows_checked": F.col("rows"),
                "null_values": F.col("rows") - F.col(f"{name}_filled"),
                "violations": F.col(f"{name}_outside"),
            }
            for name in columns
        ]
        return counts.select(explode_rows(results))

    return union_by_name(map(check_table, domains))
