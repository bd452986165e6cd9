"""CSV, JSON and plain-text exports for end users and reporting tools.

Each export atomically supersedes the previous one. It is a directory of part files whose names
sort in row order, so no single task has to write the whole export.
"""

import csv
import io
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopeline.folders import resolve_path
from scopeline.functions.fields import (
    unquote_field,
    quote_field,
    split_fields,
    split_records,
)
from scopeline.session import rows_per_task
from scopeline.sources.versions import VersionedFolder

# CSV files with quoted line breaks are not splittable, so keep part files small.
_ROWS_PER_PART = 200_000


def write_csv(df: DataFrame, export_dir: str) -> str:
    """Write ``df`` in row order as UTF-8 RFC 4180 CSV, with nulls as empty fields, and return the output path.

    With CRLF line endings, Spark's CSV writer also rewrites line feeds inside string values. Records are
    therefore serialized with column expressions and written as text, with a header prepended to each part file.
    """
    spark, header = df.sparkSession, io.StringIO()
    csv.writer(header).writerow(df.columns)
    part_size = min(rows_per_task(spark), _ROWS_PER_PART)
    # The low 33 bits of this id are the row index within the partition.
    is_first_in_part = F.monotonically_increasing_id() % 2**33 % part_size == 0
    record = F.concat_ws(",", *(quote_field(df[i]) for i in range(len(df.columns))))
    # The explode stops the optimizer from evaluating the ids of a local relation before it is partitioned.
    records = df.select(F.explode(F.array(record)).alias("record"))
    lines = records.select(
        F.concat_ws("", F.when(is_first_in_part, header.getvalue()), "record")
    )
    writer = lines.write.format("text").options(
        lineSep="\r\n", maxRecordsPerFile=part_size, compression="none"
    )

    def finalize_part_files(version_dir: str) -> None:
        fs, pattern = resolve_path(spark, f"{version_dir}/part-*.txt")
        for part in fs.globStatus(pattern):
            if not part.getLen():
                with closing(fs.create(part.getPath())) as stream:
                    stream.write(header.getvalue().encode())
            _, csv_path = resolve_path(
                spark, f"{part.getPath().toString().removesuffix('.txt')}.csv"
            )
            if not fs.rename(part.getPath(), csv_path):
                raise OSError(f"could not write {csv_path.toString()}")

    return (
        VersionedFolder(spark, export_dir).add(writer, finish=finalize_part_files).path
    )


def read_csv_export(
    spark: SparkSession, export_dir: str, schema: str | StructType
) -> DataFrame:
    """Read the current export in ``export_dir``, preserving embedded line breaks. Empty strings are read as null."""
    columns = list(
        enumerate(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    )
    parts = spark.read.text(
        VersionedFolder(spark, export_dir).current_path(), wholetext=True
    )
    records = parts.select(
        F.posexplode(split_records("value")).alias("place", "line")
    ).filter("place > 0")
    fields = records.select(split_fields("line").alias("fields"))
    fields = fields.selectExpr(*(f"fields[{i}] AS field{i}" for i, _ in columns))
    return fields.select(
        *(
            unquote_field(f"field{i}").cast(col.dataType).alias(col.name)
            for i, col in columns
        )
    )


def write_json(documents: DataFrame, export_dir: str) -> str:
    """Write ``documents`` as JSON Lines and return the output path."""
    return (
        VersionedFolder(documents.sparkSession, export_dir)
        .add(documents.write.format("json"))
        .path
    )


def write_text(lines: DataFrame, export_dir: str) -> str:
    """Write a single-column DataFrame as a text report in row order and return the output path."""
    return (
        VersionedFolder(lines.sparkSession, export_dir)
        .add(lines.write.format("text"))
        .path
    )
