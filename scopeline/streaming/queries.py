"""Run the streaming jobs on a folder of stored tables until all available input is processed.

Tables and checkpoints are written to ``output_dir``, which defaults to a new scratch folder.
Rerunning a job with the same folder processes only the input files added since the last run.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scopeline.folders import make_folder
from scopeline.scratch import scratch_folder
from scopeline.sources.archive import unpack
from scopeline.sources.lines import list_file_chunks
from scopeline.sources.parquet import read_table, stream_table
from scopeline.streaming import alerts, disclosures, emissions
from scopeline.streaming.intake import EmissionsIntake
from scopeline.tables import (
    COMPANY,
    CSV_LINE,
    DISCLOSURE_FEED,
    PILLAR_SCORE,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
    UNIT_FACTOR,
)


def _resolve_location(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "stream")


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract new emissions files from the archive to the landing folder, ingest them, and return the ledger."""
    location = _resolve_location(spark, output_dir)
    make_folder(spark, landing_dir := f"{location}/landing")
    archive = read_table(spark, data_dir, CSV_LINE)
    existing_chunks = list_file_chunks(spark, landing_dir)
    unpack(
        archive,
        [SCOPE_EMISSIONS.name],
        f"{landing_dir}/{uuid4().hex}",
        without=existing_chunks,
    )
    return EmissionsIntake(spark, location).start(landing_dir).finish()


def stream_scope3_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each company's yearly Scope 3 share."""
    emissions_df = stream_table(spark, data_dir, SCOPE_EMISSIONS)
    return emissions.track_scope3_share(
        emissions_df, _resolve_location(spark, output_dir)
    ).finish()


def stream_master_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the master table with new emissions, scores and audits."""
    company = read_table(spark, data_dir, COMPANY)
    fact_streams = [
        stream_table(spark, data_dir, table)
        for table in (SCOPE_EMISSIONS, PILLAR_SCORE, SUPPLIER_AUDIT)
    ]
    return emissions.refresh_master(
        company, *fact_streams, _resolve_location(spark, output_dir)
    ).finish()


def stream_disclosure_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new disclosures into the table of current facility figures."""
    feed = stream_table(spark, data_dir, DISCLOSURE_FEED)
    return disclosures.track_current_figures(
        feed, _resolve_location(spark, output_dir)
    ).finish()


def stream_contract_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each provider's daily counts of data contract violations and late arrivals."""
    feed = stream_table(spark, data_dir, DISCLOSURE_FEED)
    factors = read_table(spark, data_dir, UNIT_FACTOR)
    return disclosures.monitor_contracts(
        feed, factors, _resolve_location(spark, output_dir)
    ).finish()


def stream_filing_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the filing status table, which shows the facilities that filed all three scopes for a year."""
    feed = stream_table(spark, data_dir, DISCLOSURE_FEED)
    return disclosures.track_filing_completeness(
        feed, _resolve_location(spark, output_dir)
    ).finish()


def stream_hotspot_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an alert for each newly critical cell in a company's risk matrix."""
    risks = stream_table(spark, data_dir, RISK_MATRIX)
    company = read_table(spark, data_dir, COMPANY)
    return alerts.raise_hotspot_alerts(
        risks, company, _resolve_location(spark, output_dir)
    ).finish()
