"""Warehouse exports: the master table CSV and the Scope 3 summary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.analytics.master import MASTER, master_table
from scopeline.analytics.shares import scope3_ranking
from scopeline.operators.sizes import count_stored_rows
from scopeline.scratch import materialize
from scopeline.sources.exports import read_csv_export, write_csv, write_text
from scopeline.sources.versions import publish, read_published
from scopeline.tables import COMPANY_YEAR

log = logging.getLogger(__name__)


def export_master(
    company: DataFrame,
    emissions: DataFrame,
    scores: DataFrame,
    audits: DataFrame,
    output_dir: str,
) -> int:
    """Overwrite the master table's CSV export, ordered by ticker and year, and return its row count."""
    # Materialize first, because sorting samples its input and would run the joins twice.
    master = materialize(
        master_table(company, emissions, scores, audits, with_ids=True)
    )
    # The ids make the order within a company-year deterministic and let a skewed one span several partitions.
    ordered = master.orderBy(*COMPANY_YEAR, "score_id", "audit_id").select(
        *MASTER.columns
    )
    log.info("master export: %s", write_csv(ordered, f"{output_dir}/master"))
    return count_stored_rows(master)


def read_master_export(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_csv_export(spark, f"{output_dir}/master", MASTER.ddl)


def publish_summary(emissions: DataFrame, output_dir: str) -> DataFrame:
    """Publish the latest year's Scope 3 ranking as a table and a text report, and return the table."""
    ranking = publish(scope3_ranking(emissions), f"{output_dir}/scope3_summary")
    lines = ranking.filter(F.col("line").isNotNull()).orderBy("position").select("line")
    log.info("Scope 3 report: %s", write_text(lines, f"{output_dir}/scope3_report"))
    return ranking


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_published(spark, f"{output_dir}/scope3_summary")
