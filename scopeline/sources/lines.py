"""Read delivered text files as numbered lines.

Every file has its own header, and rejected records are reported by file and line number, so
files are read as text rather than with a single CSV schema. Large files are still split across
tasks: lines are counted per split, and the counts are converted to line numbers afterwards.
Headers and counts are joined back on numeric keys rather than paths, which keeps them small
enough to broadcast even for a very large delivery.

File ids are assigned in path order, unless ``file_id=<n>`` partition directories provide
them. A file may arrive in chunks, ``file_id=<n>/line_offset=<k>/``, that each repeat the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName
from scopeline.functions.fields import split_records
from scopeline.operators.joins import lookup_join
from scopeline.operators.ordering import with_row_number
from scopeline.scratch import materialize
from scopeline.session import session_defaults
from scopeline.sources.parquet import file_stream

_CHUNK_KEYS = ("file_id", "line_offset")


def is_record() -> Column:
    """Return a predicate matching non-null, non-empty lines after the header."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit partition discovery to one task per core instead of one per subdirectory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a batch or streaming text source."""
    metadata = {
        "source_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
    }
    return df.withColumns(metadata).withColumnRenamed("value", "line")


def with_read_order(lines: DataFrame) -> DataFrame:
    """Record the order in which lines are read. Must be called before any shuffle or filter."""
    return lines.withColumn("_read_order", F.monotonically_increasing_id())


def scan_files(spark: SparkSession, path: str, *, multiline: bool = False) -> DataFrame:
    """Read the raw lines of a file or directory, as input for ``first_lines`` and ``number_lines``.

    With ``multiline``, a line break inside quotes does not end a line. Such files are not
    splittable, so each must fit in a single task's memory.
    """
    with session_defaults(spark, listing_settings(spark)):
        lines = _with_file_metadata(spark.read.text(path, wholetext=multiline))
        if multiline:
            lines = lines.withColumn("line", F.explode(split_records("line")))
        lines = with_read_order(lines)
        if "file_id" not in lines.columns:
            lines = _with_file_ids_by_path(lines, path)
    if "line_offset" not in lines.columns:
        lines = lines.withColumn("line_offset", F.lit(0))
    return lines.select(
        F.col("file_id").cast("bigint"),
        "line_offset",
        "source_file",
        "_split",
        "_read_order",
        "line",
    )


def _with_file_ids_by_path(lines: DataFrame, path: str) -> DataFrame:
    # When only paths are selected, the binaryFile source lists files without opening them.
    files = (
        lines.sparkSession.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS source_file")
    )
    path_hash = F.xxhash64("source_file").alias("_path_hash")
    file_ids = with_row_number(files, ["source_file"], "file_id").select(
        path_hash, "file_id"
    )
    return lookup_join(lines.select("*", path_hash), file_ids, ["_path_hash"])


def stream_files(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of files arriving in ``input_dir``. Each micro-batch still needs ``with_read_order``.

    Path order cannot be known while files are still arriving, so a file outside a ``file_id=<n>``
    directory uses a hash of its path as its id.
    """
    with session_defaults(spark, listing_settings(spark)):
        lines = file_stream(spark, files_per_batch).text(
            input_dir, recursiveFileLookup=True
        )
    return _with_file_ids_by_folder(_with_file_metadata(lines))


def list_file_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file_id`` and ``line_offset`` that a stream assigns to each file in ``input_dir``."""
    with session_defaults(spark, listing_settings(spark)):
        files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    return _with_file_ids_by_folder(
        files.selectExpr("_metadata.file_path AS source_file")
    ).select(*_CHUNK_KEYS)


def _with_file_ids_by_folder(files: DataFrame) -> DataFrame:
    def parse_partition(name: str, default: Column) -> Column:
        return F.coalesce(
            F.regexp_extract("source_file", f"/{name}=(-?[0-9]+)/", 1).try_cast(
                "bigint"
            ),
            default,
        )

    file_id = parse_partition("file_id", F.xxhash64("source_file"))
    offset = parse_partition("line_offset", F.lit(0))
    return files.withColumns({"file_id": file_id, "line_offset": offset})


def short_file_id() -> Column:
    """Return the low 32 bits of ``file_id``, used to build record ids."""
    return F.col("file_id").bitwiseAND(2**32 - 1)


def first_lines(
    raw_lines: DataFrame, is_header_candidate: Column, file_key: ColumnOrName
) -> DataFrame:
    """Return each chunk's first ``line``, or null if it does not satisfy ``is_header_candidate``.

    Nulling out non-candidate lines first allows a hash aggregate and avoids sorting the text.
    The job fails if two files collide on ``file_key``, since that would corrupt their line numbers or ids.
    """
    collision_error = F.raise_error(
        F.concat(F.lit("another file has the same number as "), F.min("source_file"))
    )
    header = F.when(
        F.min("source_file") == F.max("source_file"), F.min_by("line", "first")
    ).otherwise(collision_error)
    return (
        raw_lines.filter(F.col("_split") == 0)
        .groupBy(
            *_CHUNK_KEYS,
            "source_file",
            F.when(is_header_candidate, F.col("line")).alias("line"),
        )
        .agg(F.min("_read_order").alias("first"))
        .groupBy(file_key, "line_offset")
        .agg(F.min("file_id").alias("_file_id"), header.alias("line"))
        .selectExpr("_file_id AS file_id", "line_offset", "line")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Materialize scanned lines, including any derived columns, and add ``line_no``.

    The input must be unfiltered, since each line number depends on the count of preceding lines.
    """
    materialized = materialize(lines)
    split_keys = [*_CHUNK_KEYS, "_split"]
    window = (
        Window.partitionBy(*_CHUNK_KEYS)
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.coalesce(F.sum("lines").over(window), F.lit(0))
    split_offsets = materialize(
        materialized.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("_read_order").alias("first"))
        .select(*split_keys, (lines_before - F.col("first") + 1).alias("_shift"))
    )
    chunk_line_no = F.col("_read_order") + F.col("_shift")
    line_no = (
        F.when(chunk_line_no == 1, chunk_line_no)
        .otherwise(chunk_line_no + F.col("line_offset"))
        .cast("int")
    )
    numbered = lookup_join(materialized, split_offsets, split_keys, "left").withColumn(
        "line_no", line_no
    )
    return numbered.drop("line_offset", "_split", "_read_order", "_shift")
