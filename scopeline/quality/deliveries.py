"""Pre-load validation and profiling of a delivery. ``Delivery.lines`` reads a directory of files as an archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.fields import (
    unquote_field,
    is_integer,
    split_fields,
    try_cast_value,
)
from scopeline.operators.joins import lookup_join
from scopeline.operators.unions import union_by_name
from scopeline.session import run_concurrently
from scopeline.sources.archive import dataset_lines
from scopeline.sources.lines import is_record
from scopeline.sources.records import (
    get_accepted_records,
    get_rejected_records,
    validate_archive,
)
from scopeline.tables import STAR_SCHEMA, Table

# From narrowest to widest: a column takes the widest type among its fields.
_INFERRED_TYPES = ("unknown", "integer", "double", "string")


def validate_tables(
    archive: DataFrame, tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Validate each table's records and return the results keyed by table name."""
    validated = run_concurrently(
        archive.sparkSession, lambda table: validate_archive(archive, table), tables
    )
    return {table.name: df for table, df in zip(tables, validated, strict=True)}


def reject_report(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Return every record that a load would reject, with its rejection reason and raw text."""
    return union_by_name(
        get_rejected_records(df).select(F.lit(name).alias("dataset"), "*")
        for name, df in validated.items()
    )


def infer_file_schemas(archive: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Infer each file's column types from its values, to detect schema drift."""
    file_keys = ["dataset", "file_id"]
    lines = dataset_lines(archive, *datasets)
    headers = lines.filter((F.col("line_no") == 1) & (F.col("line") != "")).select(
        *file_keys, "line"
    )
    column_counts = headers.select(
        *file_keys, F.array_size(split_fields("line")).alias("width")
    )

    text = F.col("text")
    type_rank = (
        F.when(text.isNull(), 0)
        .when(is_integer("text"), 1)
        .when(try_cast_value("text", "double").isNotNull(), 2)
    )
    well_formed_fields = F.when(
        F.array_size("fields") == F.col("width"), F.col("fields")
    )
    column_stats = (
        lookup_join(lines.filter(is_record()), column_counts, file_keys)
        .withColumn("fields", split_fields("line"))
        .select(*file_keys, F.posexplode(well_formed_fields).alias("place", "field"))
        .withColumn("text", unquote_field("field"))
        .groupBy(*file_keys, "place")
        .agg(
            F.max(type_rank.otherwise(3)).alias("breadth"),
            F.count(text).alias("filled_fields"),
            F.count_if(text.isNull()).alias("empty_fields"),
            (F.count(text) - F.count(try_cast_value("text", "double"))).alias(
                "text_fields"
            ),
        )
    )
    return (
        headers.select(
            *file_keys, F.posexplode(split_fields("line")).alias("place", "name")
        )
        .join(column_stats, [*file_keys, "place"], "left")
        .fillna(0, ["breadth", "filled_fields", "empty_fields", "text_fields"])
        .select(
            *file_keys,
            (F.col("place") + 1).alias("column_no"),
            unquote_field("name").alias("column_name"),
            F.get(F.lit(list(_INFERRED_TYPES)), "breadth").alias("inferred_type"),
            "filled_fields",
            "empty_fields",
            "text_fields",
        )
    )


def compare_with_stored(
    archive: DataFrame,
    validated: Mapping[str, DataFrame],
    stored_tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """For each ``validated`` table's distinct rows, count the occurrences a full reload would keep, remove and add.

    Rows are compared as multisets on all columns except the id; ``is_new`` marks those that match no
    stored row. A table without a delivered file would not be reloaded, so its result is empty.
    """

    def compare_table(table: Table) -> DataFrame:
        is_delivered = dataset_lines(archive, table.name).exists()
        existing = (
            stored_tables[table.name]
            .filter(is_delivered)
            .select(*table.content, F.lit(True).alias("is_stored"))
        )
        incoming = get_accepted_records(validated[table.name]).select(
            *table.content, F.lit(False).alias("is_stored")
        )
        unchanged = F.least("stored", "delivered")
        return (
            existing.unionByName(incoming)
            .groupBy(*table.content)
            .agg(
                F.count_if("is_stored").alias("stored"),
                F.count_if(~F.col("is_stored")).alias("delivered"),
            )
            .select(
                *table.content,
                (F.col("stored") == 0).alias("is_new"),
                unchanged.alias("unchanged"),
                (F.col("stored") - unchanged).alias("removed"),
                (F.col("delivered") - unchanged).alias("added"),
            )
        )

    return {
        table.name: compare_table(table)
        for table in STAR_SCHEMA
        if table.name in validated
    }


def summarize_comparison(table: Table, comparison: DataFrame) -> DataFrame:
    """Summarize a ``compare_with_stored`` result, keeping new rows in full and aggregating the rest per year."""
    detail_columns = {
        name: F.when(F.col("is_new"), F.col(name))
        for name in table.content
        if name != "reporting_year"
    }
    return (
        comparison.withColumns(detail_columns)
        .groupBy(*table.content, "is_new")
        .agg(*_reload_sums())
    )


def reload_diff(comparisons: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows a full reload would keep, remove and add, per year, for each yearly table in ``comparisons``."""
    return union_by_name(
        df.groupBy(F.lit(name).alias("table_name"), "reporting_year").agg(
            *_reload_sums()
        )
        for name, df in comparisons.items()
    )


def _reload_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("unchanged", "removed", "added")]
