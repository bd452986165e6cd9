"""Preflight validation of delivered files before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.functions.columns import any_of, first_matching_label
from scopeline.functions.emissions import contract_violations
from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.quality.deliveries import (
    compare_with_stored,
    summarize_comparison,
    infer_file_schemas,
    reject_report,
    reload_diff,
    validate_tables,
)
from scopeline.scratch import materialize, scratch_scope
from scopeline.session import run_concurrently
from scopeline.sources.delivery import Delivery
from scopeline.sources.records import get_accepted_records
from scopeline.sources.versions import publish, publish_all
from scopeline.tables import BATCH_TABLES, COMPANY, SCOPE_EMISSIONS, Table

_FILE_KEYS = ("dataset", "file_id")
_COUNT_COLUMNS = ("records", "rejected", "out_of_contract", "changed", "text_columns")


def _materialize_lines(lines: DataFrame) -> DataFrame:
    """Materialize the lines for reuse, storing headers separately so that reading them does not scan the records."""
    lines = materialize(lines)
    headers = materialize(lines.filter("line_no = 1"))
    return headers.unionByName(lines.filter("line_no > 1"))


def _materialize_comparisons(
    spark: SparkSession, comparisons: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize each comparison's summary for the preview and verdicts, so each stored table is scanned once."""
    summaries = {
        table.name: summarize_comparison(table, comparisons[table.name])
        for table in BATCH_TABLES
    }
    return dict(
        zip(
            summaries,
            run_concurrently(spark, materialize, summaries.values()),
            strict=True,
        )
    )


def _record_counts(
    table: Table, validated: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Return partial counts of accepted, out-of-contract and changed records for each of a table's files."""
    violations = contract_violations().values() if table == SCOPE_EMISSIONS else ()
    # Aggregate duplicates before the join so that a heavily duplicated record does not become a hot key.
    delivered = (
        get_accepted_records(validated)
        .groupBy("file_id", *table.content)
        .agg(F.count("*").alias("records"))
    )
    new_rows = comparison.filter("is_new").select(*table.content, "is_new")
    return lookup_join(
        delivered, new_rows, table.content, "left", null_safe=True
    ).select(
        F.lit(table.name).alias("dataset"),
        "file_id",
        "records",
        F.when(any_of(violations), F.col("records")).alias("out_of_contract"),
        F.when(F.col("is_new"), F.col("records")).alias("changed"),
    )


def check_delivery(
    delivery: Delivery, stored_tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Validate the four batch tables' files, compare them with ``stored_tables`` and return a verdict per file.

    A file is ``empty`` if it has no records, ``refused`` if all are rejected, ``faulty`` if some are rejected or
    violate the emissions contract, and ``clean`` otherwise. ``changed`` counts its accepted records that match no
    stored row. All outputs go under ``output_dir``: ``files`` (each file's path), ``inferred_types``,
    ``rejected_records``, ``reload_preview`` and ``verdicts``.
    """
    spark = delivery.spark
    datasets = [table.name for table in BATCH_TABLES]
    with scratch_scope(spark):
        lines = _materialize_lines(delivery.lines(datasets))
        headers = lines.filter("line_no = 1")
        validated = validate_tables(lines, BATCH_TABLES)
        # Materialize the company records so that each consumer does not rerun the duplicate ticker check.
        validated[COMPANY.name] = materialize(validated[COMPANY.name])
        comparisons = _materialize_comparisons(
            spark, compare_with_stored(headers, validated, stored_tables)
        )
        yearly_comparisons = {
            name: df for name, df in comparisons.items() if name != COMPANY.name
        }
        reports = {
            "files": headers.select(*_FILE_KEYS, "source_file"),
            "inferred_types": infer_file_schemas(lines, datasets),
            "rejected_records": reject_report(validated),
            "reload_preview": reload_diff(yearly_comparisons),
        }
        published = publish_all(spark, reports, output_dir)

        text_counts = (
            published["inferred_types"]
            .filter("text_fields > 0")
            .select(*_FILE_KEYS, F.lit(1).alias("text_columns"))
        )
        reject_counts = published["rejected_records"].selectExpr(
            *_FILE_KEYS, "1 AS records", "1 AS rejected"
        )
        counts = [
            _record_counts(table, validated[table.name], comparisons[table.name])
            for table in BATCH_TABLES
        ]
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS
        ]
        files = (
            union_by_name([published["files"], text_counts, reject_counts, *counts])
            .groupBy(*_FILE_KEYS)
            .agg(*totals)
        )
        rules = {
            "empty": "records = 0",
            "refused": "rejected = records",
            "faulty": "rejected + out_of_contract > 0",
        }
        verdict = F.coalesce(
            first_matching_label({name: F.expr(rule) for name, rule in rules.items()}),
            F.lit("clean"),
        )
        verdicts = files.withColumns(
            {"text_columns": F.col("text_columns").cast("int"), "verdict": verdict}
        )
        return publish(verdicts, f"{output_dir}/verdicts")
