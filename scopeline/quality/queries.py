"""Entry points that run the data quality reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scopeline.quality import (
    completeness,
    conformance,
    deliveries,
    domains,
    gate,
    integrity,
)
from scopeline.sources.parquet import read_table, read_tables, read_tables_by_name
from scopeline.tables import (
    BATCH_TABLES,
    COMPANY,
    CSV_LINE,
    DISCLOSURE_FEED,
    FACT_TABLES,
    PILLAR_SCORE,
    SCOPE_EMISSIONS,
    STAR_SCHEMA,
    SUPPLIER_AUDIT,
)


def emissions_validation_gate(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate stored emissions against the scope and year rules and report which rule blocks publication.

    With ``strict``, a blocking violation raises an error.
    """
    return gate.validation_report(
        gate.enforce_contract(
            read_table(spark, data_dir, SCOPE_EMISSIONS), enabled=strict
        )
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns and duplicate keys for each star schema table."""
    return integrity.constraint_report(
        read_tables_by_name(spark, data_dir, STAR_SCHEMA)
    )


def ticker_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely company for each unknown ticker in the fact tables."""
    return integrity.ticker_repairs(
        read_tables_by_name(spark, data_dir, (COMPANY, *FACT_TABLES))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key has no matching company or risk."""
    return integrity.orphan_references(
        read_tables_by_name(spark, data_dir, (COMPANY, *FACT_TABLES))
    )


def repeated_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that violate their table's grain."""
    return integrity.repeated_grains(
        read_tables_by_name(spark, data_dir, [table for table, _ in integrity.GRAINS])
    )


def domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the documented ranges and sets of allowed values."""
    return domains.domain_report(
        read_tables_by_name(spark, data_dir, (COMPANY, *FACT_TABLES))
    )


def assurance_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of assurance levels by source and year."""
    return conformance.assurance_mix(
        *read_tables(spark, data_dir, PILLAR_SCORE, DISCLOSURE_FEED)
    )


def master_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows reach the master table and why the rest are dropped."""
    tables = (COMPANY, SCOPE_EMISSIONS, PILLAR_SCORE, SUPPLIER_AUDIT)
    return completeness.master_dropped_rows(*read_tables(spark, data_dir, *tables))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emission scopes missing from each company's last five years."""
    return completeness.reporting_gaps(
        *read_tables(spark, data_dir, COMPANY, SCOPE_EMISSIONS)
    )


def scope3_share_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three Scope 3 share calculations for each company and year."""
    return completeness.scope3_share_reconciliation(
        read_table(spark, data_dir, SCOPE_EMISSIONS)
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from its values."""
    archive = read_table(spark, data_dir, CSV_LINE)
    return deliveries.infer_file_schemas(
        archive, [table.name for table in BATCH_TABLES]
    ).drop("text_fields")


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a full reload would keep, remove and add in each year."""
    archive = read_table(spark, data_dir, CSV_LINE)
    yearly_tables = (PILLAR_SCORE, SCOPE_EMISSIONS, SUPPLIER_AUDIT)
    stored = read_tables_by_name(spark, data_dir, yearly_tables)
    return deliveries.reload_diff(
        deliveries.compare_with_stored(
            archive, deliveries.validate_tables(archive, yearly_tables), stored
        )
    )
