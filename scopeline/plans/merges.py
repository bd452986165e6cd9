"""Upserts that merge a delivery into an existing table while preserving its other rows.

Both jobs read the current table version and write the next one atomically. They are idempotent:
applying the same delivery again leaves the same rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.functions.emissions import AMOUNT, contract_violations
from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.scratch import materialize
from scopeline.sources.delivery import get_max_id, with_dense_ids
from scopeline.sources.records import Rules, get_accepted_records, get_rejected_records
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import COMPANY, COMPANY_YEAR, SCOPE_EMISSIONS

_MERGE_KEYS = [*COMPANY_YEAR, "scope"]


def merge_rules() -> Rules:
    """Return the validation rules, beyond schema checks, that an emissions record must pass to be merged."""
    return {"no_ticker": F.col("ticker").isNull(), **contract_violations()}


def merge_emissions(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Upsert emissions by ticker, year and scope, replacing the existing rows of each incoming group.

    ``validated`` holds emissions records checked against ``merge_rules``. Only years with changes
    are rewritten. Retained rows keep their ids, as do groups that are redelivered unchanged.
    Returns each group of the merged table with its ``action``: kept, inserted or replaced.
    """
    table = SCOPE_EMISSIONS
    existing = warehouse.read(table, with_origin=True)
    incoming = get_accepted_records(validated)
    groups = materialize(
        _classify_delivered_groups(
            existing.filter(F.col("reporting_year").isin(_collect_years(incoming))),
            incoming,
        )
    )
    changed_keys = groups.filter("changed").select(*_MERGE_KEYS)
    years = _collect_years(changed_keys)
    retained = lookup_join(
        existing.filter(F.col("reporting_year").isin(years)),
        changed_keys,
        _MERGE_KEYS,
        "left_anti",
    )
    upserts = with_dense_ids(
        lookup_join(incoming, changed_keys, _MERGE_KEYS, "left_semi"),
        table,
        after=get_max_id(existing, table),
    )

    warehouse.quarantine(table, get_rejected_records(validated))
    return (
        warehouse.replace_years(table, retained.unionByName(upserts), years)
        .groupBy(*_MERGE_KEYS)
        .agg(F.count("*").alias("row_count"), F.sum(AMOUNT).alias(AMOUNT))
        .join(groups.drop("changed"), _MERGE_KEYS, "left")
        .fillna({"action": "kept"})
    )


def _collect_years(df: DataFrame) -> list[int]:
    """Collect the distinct reporting years to the driver. The contract allows at most sixteen."""
    return df.agg(F.collect_set("reporting_year")).first()[0]


def _classify_delivered_groups(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming group with its merge ``action`` and whether its rows have ``changed``."""
    content_cols = SCOPE_EMISSIONS.content
    matched = lookup_join(
        existing, incoming.select(*_MERGE_KEYS).distinct(), _MERGE_KEYS, "left_semi"
    )
    signed_dfs = [
        df.select(*content_cols, F.lit(sign).alias("sign"))
        for df, sign in ((matched, -1), (incoming, 1))
    ]
    return (
        union_by_name(signed_dfs)
        .groupBy(*content_cols)
        .agg(
            (F.sum("sign") != 0).alias("changed"),
            (F.min("sign") < 0).alias("was_stored"),
        )
        .groupBy(*_MERGE_KEYS)
        .agg(
            F.when(F.bool_or("was_stored"), "replaced")
            .otherwise("inserted")
            .alias("action"),
            F.bool_or("changed").alias("changed"),
        )
    )


def upsert_companies(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Upsert the accepted company records by ticker.

    Returns the resulting table with an ``action``: kept, inserted, unchanged or updated.
    """
    value_cols = [name for name in COMPANY.columns if name != "ticker"]
    existing = warehouse.read(COMPANY).select(
        "ticker", F.struct(*value_cols).alias("old")
    )
    incoming = get_accepted_records(validated).select(
        "ticker", F.struct(*value_cols).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
    )
    merged = materialize(
        existing.join(incoming, "ticker", "full")
        .select(
            "ticker",
            F.coalesce(new, old).alias("row"),
            action.otherwise("updated").alias("action"),
        )
        .select("ticker", "row.*", "action")
    )
    warehouse.quarantine(COMPANY, get_rejected_records(validated))
    warehouse.replace(COMPANY, merged)
    return merged
