"""Readers for the tables in a data directory, each stored as a ``<table>.parquet`` file or directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from scopeline.folders import exists
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. ``data_dir`` may also be a warehouse location."""
    path = f"{data_dir}/{table.name}.parquet"
    if not exists(spark, path) and (warehouse := Warehouse(spark, data_dir)).has(table):
        return warehouse.read(table).select(*table.columns)
    return spark.read.schema(table.ddl).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[str, DataFrame]:
    return {table.name: read_table(spark, data_dir, table) for table in tables}


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, even one moved in with an old modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # A streaming source accepts a single file only as a glob pattern, hence the braces.
    return (
        file_stream(spark, files_per_batch)
        .schema(table.ddl)
        .parquet(f"{data_dir}/{{{table.name}}}.parquet")
    )
