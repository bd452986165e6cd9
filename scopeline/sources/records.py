"""Parse CSV lines into typed records and tag invalid ones with a rejection reason.

*Validated records* have ``file_id``, ``line_no``, the table's columns, ``reason`` (null when
accepted) and, when rejected, the original ``line``. The reason is the first match among:

``bad_header``
    The header is missing or contains a duplicate or unknown column name.
``ragged``
    The quoting is malformed, or the field count differs from the header's.
``bad_number``
    A numeric field cannot be parsed as its declared type.
``missing_value``
    A required column is empty or absent.
``repeated_key``
    The key duplicates that of an earlier accepted record.

Custom rules, such as the emissions contract, are evaluated before ``repeated_key``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName, any_of, first_matching_label
from scopeline.functions.fields import unquote_field, split_fields, try_cast_value
from scopeline.operators.joins import lookup_join
from scopeline.scratch import materialize
from scopeline.sources.archive import dataset_lines
from scopeline.sources.lines import first_lines, is_record, number_lines, short_file_id
from scopeline.tables import Table

POSITION = ("file_id", "line_no")

type Rules = Mapping[str, Column]


def validate_archive(
    archive: DataFrame, table: Table, rules: Rules | None = None
) -> DataFrame:
    """Parse and validate one table's records from a line archive."""
    lines = dataset_lines(archive, table.name).drop("dataset")
    headers = lines.filter(F.col("line_no") == 1).select("file_id", "line")
    validated = _screen(lines.filter(is_record()), headers, table, rules)
    return _reject_duplicate_keys(materialize(validated), table)


def validate_lines(
    raw_lines: DataFrame,
    table: Table,
    rules: Rules | None = None,
    file_key: ColumnOrName = "file_id",
) -> DataFrame:
    """Apply row-level validation to every scanned line. ``is_record`` is false for headers and blank lines."""
    headers = first_lines(raw_lines, _has_only_column_names(table.content), file_key)
    validated = _screen(
        raw_lines.withColumn("_filled", F.col("line") != ""), headers, table, rules
    )
    return (
        number_lines(validated)
        .withColumn("is_record", F.col("_filled") & (F.col("line_no") > 1))
        .drop("_filled")
    )


def validate_files(
    raw_lines: DataFrame, table: Table, rules: Rules | None = None
) -> DataFrame:
    """Parse and validate the records of scanned files. Rejected records also include their ``source_file``."""
    records = (
        validate_lines(raw_lines, table, rules, short_file_id())
        .filter("is_record")
        .drop("is_record")
    )
    return _reject_duplicate_keys(records, table)


def get_accepted_records(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop(
        "reason", "line", "source_file"
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return each rejected record's location, reason and raw text, so the provider can fix it."""
    columns = [
        name
        for name in ("source_file", *POSITION, "reason", "line")
        if name in validated.columns
    ]
    # Rejected records are sparse, so rebalance to avoid writing one small file per task.
    return (
        validated.filter(F.col("reason").isNotNull()).select(*columns).hint("rebalance")
    )


def _screen(
    lines: DataFrame, headers: DataFrame, table: Table, rules: Rules | None
) -> DataFrame:
    join_keys = [name for name in headers.columns if name != "line"]
    columns = table.content

    values = {
        name: try_cast_value(f"_text_{name}", table.columns[name]) for name in columns
    }
    for name, default in table.defaults.items():
        values[name] = F.when(F.col(f"_place_{name}") < 0, default).otherwise(
            values[name]
        )
    numeric_cols = [name for name in columns if table.columns[name] != "string"]
    reasons = {
        "bad_header": F.isnull("_width"),
        "ragged": ~F.array_size("_fields").eqNullSafe(F.col("_width")),
        "bad_number": any_of(
            F.expr(f"{name} IS NULL AND _text_{name} IS NOT NULL")
            for name in numeric_cols
        ),
        "missing_value": any_of(map(F.isnull, table.required)),
    }
    validated = (
        lookup_join(lines, _parse_header_layouts(headers, columns), join_keys, "left")
        .withColumn("_fields", split_fields("line"))
        .selectExpr(
            "*", *(f"get(_fields, _place_{name}) AS _field_{name}" for name in columns)
        )
        .withColumns(
            {f"_text_{name}": unquote_field(f"_field_{name}") for name in columns}
        )
        .withColumns(values)
        .select(
            *lines.columns,
            *columns,
            first_matching_label({**reasons, **(rules or {})}).alias("reason"),
        )
    )
    if table.key in columns:
        return validated
    # No duplicate key check follows, so only records already rejected need their raw text and path stored.
    audit_cols = [name for name in ("line", "source_file") if name in lines.columns]
    return validated.withColumns(
        {name: F.when(F.col("reason").isNotNull(), F.col(name)) for name in audit_cols}
    )


def _has_only_column_names(columns: list[str]) -> Column:
    """Return a predicate matching lines that contain only names from ``columns``, optionally quoted."""
    name_pattern = f"(?:{'|'.join(columns)})"
    field_pattern = f'(?:{name_pattern}|"{name_pattern}")'
    return F.col("line").rlike(rf"\A(?:{field_pattern},)*+{field_pattern}\z")


def _parse_header_layouts(headers: DataFrame, columns: list[str]) -> DataFrame:
    """Return each valid header's field count and the index of each column, or -1 if it is absent."""
    index_exprs = [
        f"int(array_position(_names, '{name}')) - 1 AS _place_{name}"
        for name in columns
    ]
    return (
        headers.filter(_has_only_column_names(columns))
        .withColumn("_names", F.split(F.replace("line", F.lit('"')), ","))
        .filter("_names = array_distinct(_names)")
        .selectExpr("*", "array_size(_names) AS _width", *index_exprs)
        .drop("line", "_names")
    )


def _reject_duplicate_keys(records: DataFrame, table: Table) -> DataFrame:
    if table.key not in table.content:
        return records
    position = F.struct(*POSITION)
    duplicates = (
        get_accepted_records(records)
        .groupBy(table.key)
        .agg(F.min(position).alias("_first"), F.count("*").alias("_records"))
        .filter(F.col("_records") > 1)
    )
    reason = F.coalesce("reason", F.when(position > F.col("_first"), "repeated_key"))
    return (
        lookup_join(records, duplicates, [table.key], "left")
        .withColumn("reason", reason)
        .select(*records.columns)
    )
