"""DataFrames built from literals rather than read from storage."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopeline.functions.columns import explode_rows
from scopeline.tables import Table


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .filter("false")
    )


def literal_table(
    spark: SparkSession, table: Table, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with the table's schema from a few literal records, such as seed or reference data."""
    rows = [
        {
            name: F.lit(record.get(name)).cast(dtype)
            for name, dtype in table.columns.items()
        }
        for record in records
    ]
    return (
        spark.range(1, numPartitions=1).select(explode_rows(rows))
        if rows
        else empty_dataframe(spark, table.ddl)
    )
