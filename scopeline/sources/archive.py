"""Access to deliveries archived line by line in a ``csv_line`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopeline.operators.sizes import estimate_task_count
from scopeline.session import rows_per_task
from scopeline.sources.lines import is_record


def dataset_lines(archive: DataFrame, *datasets: str) -> DataFrame:
    return archive.filter(F.col("dataset").isin(*datasets))


def unpack(
    archive: DataFrame,
    datasets: Sequence[str],
    output_dir: str,
    without: DataFrame | None = None,
) -> str:
    """Restore the files of ``datasets`` to the new directory ``output_dir`` and return its path.

    Lines missing from the archive are written as blank lines to preserve line numbers. A file
    too large for one task is split into chunks that each start with the header.
    ``without`` lists the chunks to exclude, by ``file_id`` and ``line_offset``.
    """
    chunk_size = rows_per_task(archive.sparkSession)
    line_offset = (
        F.floor((F.greatest("line_no", F.lit(2)) - 2) / chunk_size) * chunk_size
    )
    lines = dataset_lines(archive, *datasets).withColumn("line_offset", line_offset)

    chunk_keys = ["dataset", "file_id", "line_offset"]
    header = F.coalesce(
        F.max("header").over(Window.partitionBy("dataset", "file_id")), F.lit("")
    )
    # Readers strip one byte order mark (BOM), so double a leading BOM that is part of the header text.
    header = F.regexp_replace(header, r"\A\uFEFF", "$0$0")
    headers = (
        lines.select(
            *chunk_keys, F.when(F.col("line_no") == 1, F.col("line")).alias("header")
        )
        .distinct()
        .select(*chunk_keys, F.lit(1).alias("place"), header.alias("line"))
        .distinct()
    )
    records = lines.filter(is_record()).select(
        *chunk_keys, (F.col("line_no") - F.col("line_offset")).alias("place"), "line"
    )

    gap_size = (
        F.col("place")
        - F.lag("place", 1, 0).over(Window.partitionBy(*chunk_keys).orderBy("place"))
        - 1
    )
    text = F.concat(F.repeat(F.lit("\n"), gap_size.cast("int")), "line")
    output_lines = headers.unionByName(records)
    if without is not None:
        output_lines = output_lines.join(without, without.columns, "left_anti")
    # Set the partition count explicitly, since data size does not reflect the cost of opening many files.
    chunks = output_lines.repartition(estimate_task_count(archive), *chunk_keys)
    sorted_lines = chunks.withColumn("text", text).sortWithinPartitions(
        *chunk_keys, "place"
    )
    sorted_lines.select(*chunk_keys, "text").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy(*chunk_keys).text(output_dir)
    return output_dir
