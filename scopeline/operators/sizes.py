"""Size checks that use query plan statistics and Parquet footers without scanning rows."""

from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from scopeline.session import rows_per_task

# Text is stored uncompressed, so its size reflects its processing cost. This many bytes count as one row.
_TEXT_BYTES_PER_ROW = 32
# Above this many files, footers are read by Spark tasks rather than sequentially on the driver.
_MAX_SEQUENTIAL_FOOTER_READS = 32


@lru_cache(maxsize=4096)
def _count_file_rows(
    spark: SparkSession, files: tuple[str, ...], stored_bytes: int
) -> int:
    """Count rows from Parquet footers. ``stored_bytes`` only serves to invalidate the cache for rewritten files."""
    if len(files) > _MAX_SEQUENTIAL_FOOTER_READS:
        return spark.read.schema("nothing int").parquet(*files).count()
    class_names = (
        "java.net.URI",
        "org.apache.hadoop.fs.Path",
        "org.apache.parquet.hadoop.util.HadoopInputFile",
    )
    uri, path, input_file = (getattr(spark._jvm, name) for name in class_names)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    open_reader = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).open
    row_count = 0
    for file in files:
        reader = open_reader(input_file.fromPath(path(uri(file)), hadoop_conf), options)
        row_count += reader.getRecordCount()
        reader.close()
    return row_count


def _get_plan_leaves(rows: DataFrame) -> list[tuple[JavaObject, int]]:
    """Return the leaf nodes of the analyzed plan with their sizes in bytes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (leaf, int(leaf.computeStats().sizeInBytes()))
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def _estimate_leaf_rows(
    spark: SparkSession, leaf: JavaObject, stored_bytes: int
) -> int:
    if leaf.nodeName() == "LogicalRelation" and leaf.relation().toString() == "parquet":
        return _count_file_rows(
            spark, tuple(leaf.relation().inputFiles()), stored_bytes
        )
    row_count = leaf.computeStats().rowCount()
    return (
        int(row_count.get())
        if row_count.isDefined()
        else stored_bytes // _TEXT_BYTES_PER_ROW
    )


def count_stored_rows(df: DataFrame) -> int:
    """Count the rows in the Parquet files that ``df`` reads, ignoring any later transformations."""
    return sum(
        _estimate_leaf_rows(df.sparkSession, *leaf) for leaf in _get_plan_leaves(df)
    )


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain scan with no transformations, so that its size is known."""
    return rows._jdf.queryExecution().analyzed().children().isEmpty()


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the combined inputs of ``rows`` fit in one task, by both byte size and row count."""
    spark = rows.sparkSession
    leaves = _get_plan_leaves(rows)
    row_limit = rows_per_task(rows.sparkSession)
    if (
        sum(stored_bytes for _, stored_bytes in leaves)
        > row_limit * _TEXT_BYTES_PER_ROW
    ):
        return False
    return sum(_estimate_leaf_rows(spark, *leaf) for leaf in leaves) <= row_limit


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes()) <= plan.conf().autoBroadcastJoinThreshold()


def estimate_task_count(*inputs: DataFrame) -> int:
    """Choose a task count for operations whose cost is understated by the size of their ``inputs``."""
    spark = inputs[0].sparkSession
    if all(map(fits_one_task, inputs)):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
