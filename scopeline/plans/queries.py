"""Entry points for the batch jobs, which run on a directory of stored tables.

Each job writes under ``output_dir``, by default a new scratch directory, and returns its result
as read back from there. Jobs that load CSV files take them from the ``csv_line`` archive.
"""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scopeline.analytics import disclosures, grids
from scopeline.analytics.opportunities import quantify_register, risk_links
from scopeline.functions.scoring import HOTSPOT_THRESHOLD
from scopeline.plans import dashboard, ingest, loads, merges, preflight, publishing
from scopeline.plans.batch import BatchJob, ValidationMode
from scopeline.plans.risk_scoring import run_risk_scoring, score_delivery
from scopeline.quality.deliveries import reject_report, validate_tables
from scopeline.quality.provenance import (
    get_lineage_records,
    summarize_lineage_by_source,
)
from scopeline.scratch import scratch_folder
from scopeline.sources.archive import unpack
from scopeline.sources.delivery import Delivery
from scopeline.sources.grids import GRID_FILE
from scopeline.sources.literals import empty_dataframe
from scopeline.sources.parquet import read_table, read_tables, read_tables_by_name
from scopeline.sources.records import validate_archive
from scopeline.sources.versions import publish
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import (
    BATCH_TABLES,
    COMPANY,
    CSV_LINE,
    DISCLOSURE_FEED,
    FACT_TABLES,
    LINKED_CSV_LINE,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_CELLS,
    RISK_MATRIX,
    RISK_REGISTER,
    SCOPE_EMISSIONS,
    STAR_SCHEMA,
    SUPPLIER_AUDIT,
    UNIT_FACTOR,
    Table,
)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "output")


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, f"{_resolve_output_dir(spark, output_dir)}/warehouse")


def _unpack_delivery(
    spark: SparkSession, data_dir: str, tables: Sequence[Table], lines: Table = CSV_LINE
) -> Delivery:
    archive = read_table(spark, data_dir, lines)
    return Delivery(
        spark,
        unpack(
            archive, [table.name for table in tables], scratch_folder(spark, "delivery")
        ),
    )


def _build_batch_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    validation: ValidationMode,
) -> BatchJob:
    output_path = _resolve_output_dir(spark, output_dir)
    delivery = _unpack_delivery(spark, data_dir, BATCH_TABLES)
    return BatchJob(
        delivery,
        _open_warehouse(spark, output_path),
        output_path,
        validation,
        run_id=uuid4().hex,
    )


def esg_batch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivery, quarantining records that violate a contract, and return the master export."""
    job = _build_batch_job(spark, data_dir, output_dir, ValidationMode.QUARANTINE)
    job.run()
    return publishing.read_master_export(spark, job.output_dir)


def esg_batch_gated_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivery only if its emissions satisfy the contract, and return the run report."""
    return (
        _build_batch_job(spark, data_dir, output_dir, ValidationMode.STRICT)
        .run()
        .report
    )


def esg_batch_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivery, stopping after two tables and then resuming, and return the Scope 3 summary."""
    job = _build_batch_job(spark, data_dir, output_dir, ValidationMode.QUARANTINE)
    job.run(stop_after=2)
    job.run()
    return publishing.read_summary(spark, job.output_dir).drop("position", "line")


def warehouse_setup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and populate the star schema, rerun the idempotent setup, and describe the warehouse."""
    tables = read_tables_by_name(spark, data_dir, (COMPANY, *FACT_TABLES))
    warehouse = loads.initialize_warehouse(_open_warehouse(spark, output_dir), tables)
    return loads.describe_warehouse(loads.initialize_warehouse(warehouse, tables))


def warehouse_full_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each stored table that has delivered files, and report on all seven tables."""
    warehouse = loads.initialize_warehouse(
        _open_warehouse(spark, output_dir),
        read_tables_by_name(spark, data_dir, STAR_SCHEMA),
    )
    return loads.full_reload(warehouse, _unpack_delivery(spark, data_dir, STAR_SCHEMA))


def csv_load_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the emissions files with sequential ids from 1, and return each row with its source file and line."""
    warehouse = _open_warehouse(spark, output_dir)
    loads.load_table(
        warehouse,
        _unpack_delivery(spark, data_dir, [SCOPE_EMISSIONS]),
        SCOPE_EMISSIONS,
        dense_ids=True,
    )
    return warehouse.read(SCOPE_EMISSIONS, with_origin=True)


def csv_load_company(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the company files, keeping each ticker's first valid record."""
    warehouse = _open_warehouse(spark, output_dir)
    loads.load_table(warehouse, _unpack_delivery(spark, data_dir, [COMPANY]), COMPANY)
    return warehouse.read(COMPANY)


def csv_load_linked_risks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load risks and opportunities, preserving their source ids, and return them with their links."""
    warehouse = _open_warehouse(spark, output_dir)
    tables = (RISK_MATRIX, OPPORTUNITY)
    loads.load_linked_risks(
        warehouse, _unpack_delivery(spark, data_dir, tables, LINKED_CSV_LINE)
    )
    return risk_links(*map(warehouse.read, tables))


def delivery_preflight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the delivered files against the stored tables without loading them, and return a verdict per file."""
    delivery = _unpack_delivery(spark, data_dir, BATCH_TABLES)
    stored = read_tables_by_name(spark, data_dir, BATCH_TABLES)
    return preflight.check_delivery(
        delivery, stored, _resolve_output_dir(spark, output_dir)
    )


def csv_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every delivered record that fails schema validation."""
    report = reject_report(
        validate_tables(read_table(spark, data_dir, CSV_LINE), BATCH_TABLES)
    )
    return publish(
        report, f"{_resolve_output_dir(spark, output_dir)}/quarantine/{CSV_LINE.name}"
    )


def risk_grid_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the hand-edited risk grid files and return each rescored cell with its source file and line."""
    cells = loads.load_risk_grids(
        _unpack_delivery(spark, data_dir, [RISK_CELLS]),
        _resolve_output_dir(spark, output_dir),
    )
    if cells is None:
        cells = empty_dataframe(spark, f"{RISK_CELLS.ddl}, inherent_score bigint")
    return cells.selectExpr(
        "grid_id AS file_id", "cell_no AS line_no", *GRID_FILE.columns
    )


def emissions_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered emissions into the stored table and return the merge outcome for each group."""
    warehouse = loads.seed_tables(
        _open_warehouse(spark, output_dir),
        read_tables_by_name(spark, data_dir, [SCOPE_EMISSIONS]),
    )
    validated = validate_archive(
        read_table(spark, data_dir, CSV_LINE), SCOPE_EMISSIONS, merges.merge_rules()
    )
    return merges.merge_emissions(warehouse, validated)


def company_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered companies into the stored table and report which are new or changed."""
    warehouse = loads.seed_tables(
        _open_warehouse(spark, output_dir),
        read_tables_by_name(spark, data_dir, [COMPANY]),
    )
    return merges.upsert_companies(
        warehouse, validate_archive(read_table(spark, data_dir, CSV_LINE), COMPANY)
    )


def master_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide company-by-year table as CSV and return the export."""
    output_path = _resolve_output_dir(spark, output_dir)
    tables = read_tables(
        spark, data_dir, COMPANY, SCOPE_EMISSIONS, PILLAR_SCORE, SUPPLIER_AUDIT
    )
    publishing.export_master(*tables, output_path)
    return publishing.read_master_export(spark, output_path)


def master_source_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the lineage records for the master table's values and return a summary by cited source."""
    lineage = get_lineage_records(
        *read_tables(spark, data_dir, COMPANY, SCOPE_EMISSIONS, PILLAR_SCORE)
    )
    return summarize_lineage_by_source(
        publish(lineage, f"{_resolve_output_dir(spark, output_dir)}/backing_rows")
    )


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Collection[str] | None = None,
    min_score: int | None = HOTSPOT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Publish each company's dashboard charts as a JSON document, and return their data points."""
    output_path = _resolve_output_dir(spark, output_dir)
    tables = read_tables(
        spark,
        data_dir,
        COMPANY,
        SCOPE_EMISSIONS,
        PILLAR_SCORE,
        SUPPLIER_AUDIT,
        RISK_MATRIX,
    )
    dashboard.publish_dashboard(
        *tables, output_path, tickers=tickers, min_score=min_score, strict=strict
    )
    return dashboard.read_dashboard(spark, output_path)


def scope3_ranking_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest year's Scope 3 ranking as a text report and return it."""
    ranking = publishing.publish_summary(
        read_table(spark, data_dir, SCOPE_EMISSIONS),
        _resolve_output_dir(spark, output_dir),
    )
    return ranking.select("position", "ticker", "pct_scope3", "line")


def risk_scoring_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the whole risk-scoring analysis and return its headline figures."""
    inputs = read_tables(
        spark, data_dir, RISK_CELLS, PILLAR_SCORE, SCOPE_EMISSIONS, RISK_REGISTER
    )
    return run_risk_scoring(*inputs, _resolve_output_dir(spark, output_dir))


def delivery_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the risk-scoring analysis of the delivered files, before they are loaded anywhere."""
    delivery = _unpack_delivery(
        spark, data_dir, (RISK_CELLS, PILLAR_SCORE, SCOPE_EMISSIONS)
    )
    return score_delivery(delivery, _resolve_output_dir(spark, output_dir)).drop(
        "register_entries"
    )


def disclosure_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the providers' site disclosures into emission facts per company, year and scope."""
    feed, factors = read_tables(spark, data_dir, DISCLOSURE_FEED, UNIT_FACTOR)
    return ingest.ingest_disclosures(
        feed, factors, _resolve_output_dir(spark, output_dir)
    )


def normalize_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert disclosed amounts to million tonnes and report the units that have no conversion factor."""
    feed, factors = read_tables(spark, data_dir, DISCLOSURE_FEED, UNIT_FACTOR)
    return ingest.convert_units(feed, factors, _resolve_output_dir(spark, output_dir))


def risk_taxonomy_conform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the risks conformed to the five taxonomy codes and report how each type was mapped."""
    return ingest.conform_risks(
        read_table(spark, data_dir, RISK_MATRIX), _resolve_output_dir(spark, output_dir)
    )


def opportunity_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the risk and opportunity register with its free-text values parsed as numbers."""
    register = quantify_register(read_table(spark, data_dir, RISK_REGISTER))
    return publish(register, f"{_resolve_output_dir(spark, output_dir)}/register")


def restatement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each disclosed value with its validity period."""
    history = disclosures.restatement_history(
        read_table(spark, data_dir, DISCLOSURE_FEED)
    )
    return publish(
        history, f"{_resolve_output_dir(spark, output_dir)}/restatement_history"
    )


def risk_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] = grids.STAGES,
    strict: bool = False,
) -> DataFrame:
    """Pivot each grid to risk types by stages, and report the grids rejected for duplicate cells."""
    cells = read_table(spark, data_dir, RISK_CELLS)
    duplicates = publish(
        grids.find_duplicate_cells(cells),
        f"{_resolve_output_dir(spark, output_dir)}/refused_grids",
    )
    return grids.pivot_stages(
        grids.get_heatmap_scores(cells, duplicates, strict=strict), stages
    )
