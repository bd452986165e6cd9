"""Warehouse loads: seeding from existing tables and full reloads from delivered files."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.operators.joins import lookup_join
from scopeline.operators.sizes import count_stored_rows
from scopeline.operators.unions import union_by_name
from scopeline.scratch import scratch_scope
from scopeline.session import run_concurrently
from scopeline.sources.delivery import Delivery, with_ids
from scopeline.sources.grids import validate_grid_files
from scopeline.sources.records import get_accepted_records, get_rejected_records
from scopeline.sources.versions import publish
from scopeline.sources.views import VIEWS
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import OPPORTUNITY, RISK_CELLS, RISK_MATRIX, STAR_SCHEMA, Table

log = logging.getLogger(__name__)


def seed_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> Warehouse:
    """Write each of ``tables``, keyed by name, that has never been populated in the warehouse."""
    missing = [
        table
        for table in STAR_SCHEMA
        if table.name in tables and not warehouse.is_filled(table)
    ]
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.replace(table, tables[table.name]),
        missing,
    )
    return warehouse


def initialize_warehouse(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> Warehouse:
    """Seed the warehouse and create its tables and views. This is idempotent."""
    return seed_tables(warehouse, tables).create()


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """List every table and view as exposed in the SQL catalog, with its columns and row count."""

    def describe(name: str, kind: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.sql_name(name))
        return df.agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(
        [describe(table.name, "table") for table in STAR_SCHEMA]
        + [describe(name, "view") for name in VIEWS]
    )


def store_records(
    warehouse: Warehouse,
    table: Table,
    validated: DataFrame | None,
    *,
    dense_ids: bool = False,
    run_id: str | None = None,
) -> int | None:
    """Overwrite a table with its accepted records, quarantine the rest and return the loaded row count.

    If nothing was delivered, leave the table unchanged and return ``None``. The table is written
    last, so its commit marks the whole load as complete.
    """
    if validated is None:
        log.warning(
            "%s: no file was delivered, so the table is left as it is", table.name
        )
        return None
    warehouse.quarantine(table, get_rejected_records(validated))
    if table == RISK_MATRIX:
        # Providers that omit ids reference a risk by its record position, counting rejected records too.
        records = get_accepted_records(with_ids(validated, table, dense=True))
    else:
        records = with_ids(get_accepted_records(validated), table, dense=dense_ids)
    rows_loaded = count_stored_rows(warehouse.replace(table, records, run_id))
    log.info("%s: loaded %d rows", table.name, rows_loaded)
    return rows_loaded


def load_table(
    warehouse: Warehouse, delivery: Delivery, table: Table, *, dense_ids: bool = False
) -> int | None:
    """Overwrite one table from its delivered files. Return the loaded row count, or ``None`` if there are no files."""
    with scratch_scope(warehouse.spark):
        return store_records(
            warehouse, table, delivery.screen(table), dense_ids=dense_ids
        )


class LinkedLoadResult(NamedTuple):
    """Loaded row counts (``None`` for a table without files) and the number of opportunities with an unknown risk."""

    risks: int | None
    opportunities: int | None
    unknown_risks: int


def load_linked_risks(warehouse: Warehouse, delivery: Delivery) -> LinkedLoadResult:
    """Overwrite risks and opportunities using their source ids, so that foreign keys stay valid across reloads.

    A record is quarantined if its id is missing or duplicates that of an earlier valid record.
    """
    tables = [table.with_own_ids(required=True) for table in (RISK_MATRIX, OPPORTUNITY)]
    row_counts = run_concurrently(
        warehouse.spark, lambda table: load_table(warehouse, delivery, table), tables
    )
    links = (
        warehouse.read(OPPORTUNITY).select("opp_id", "risk_id").dropna(subset="risk_id")
    )
    orphan_count = lookup_join(
        links, warehouse.read(RISK_MATRIX).select("risk_id"), ["risk_id"], "left_anti"
    ).count()
    log.info("%s: %d rows name an unknown risk", OPPORTUNITY.name, orphan_count)
    return LinkedLoadResult(*row_counts, orphan_count)


def full_reload(
    warehouse: Warehouse, delivery: Delivery, tables: Sequence[Table] = STAR_SCHEMA
) -> DataFrame:
    """Overwrite every table that has delivered files, and report each table's status, row counts and year range."""

    def reload(table: Table) -> DataFrame:
        previous = warehouse.read(table)
        rows_loaded = load_table(warehouse, delivery, table)
        year = (
            F.col("reporting_year")
            if "reporting_year" in table.columns
            else F.lit(None).cast("int")
        )
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit("skipped" if rows_loaded is None else "replaced").alias("status"),
            (F.count("*") if rows_loaded is None else F.lit(previous.count()))
            .cast("bigint")
            .alias("rows_before"),
            F.lit(rows_loaded or 0).cast("bigint").alias("rows_loaded"),
            F.count("*").alias("rows_after"),
            F.min(year).alias("min_year"),
            F.max(year).alias("max_year"),
        )

    return union_by_name(run_concurrently(warehouse.spark, reload, tables))


def load_risk_grids(
    delivery: Delivery, output_dir: str, *, quoted: bool = False
) -> DataFrame | None:
    """Publish the delivered grid files as ``risk_cells``, one grid per file, and return the cells.

    Malformed lines go to ``quarantine``. If there are no files, write nothing and return ``None``.
    """
    scanned = delivery.scan(RISK_CELLS.name)
    if scanned is None:
        log.warning(
            "%s: no file was delivered, so the table is left as it is", RISK_CELLS.name
        )
        return None
    validated = validate_grid_files(scanned, quoted=quoted)
    publish(
        get_rejected_records(validated), f"{output_dir}/quarantine/{RISK_CELLS.name}"
    )
    grids = get_accepted_records(validated).withColumnsRenamed(
        {"file_id": "grid_id", "line_no": "cell_no"}
    )
    # Rebalance so that the many small grid files do not produce many small output files.
    cells = publish(grids.hint("rebalance"), f"{output_dir}/{RISK_CELLS.name}")
    log.info("%s: loaded %d cells", RISK_CELLS.name, count_stored_rows(cells))
    return cells
