"""Helpers for building small inputs and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from scopeline.session import ROWS_PER_TASK
from scopeline.statements import read_plain_sql
from scopeline.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def make_arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build an Arrow table with a ``Table`` or DDL schema. Rows are dicts or tuples of the leading columns."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(column.split() for column in schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()),
    )


def make_df(spark, schema: Table | str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_df_with_ids(spark, table: Table, rows):
    """Build a DataFrame, prepending a sequential ID starting at 1 to each row."""
    return make_df(
        spark, table, [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    )


def append_parquet_file(data_dir, table: Table, rows) -> None:
    """Atomically add a Parquet file to a table's directory so a running stream never reads a partial file."""
    folder = Path(data_dir, f"{table.name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def write_files(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def part_files(folder: str) -> list[Path]:
    return sorted(Path(folder.removeprefix("file:")).glob("part-*"))


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def large_input_settings(spark, rows_per_task: int):
    """Temporarily configure Spark so small inputs exercise the large-input code paths."""
    return settings(
        spark,
        {
            ROWS_PER_TASK: rows_per_task,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        },
    )


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_key,
        [value is None for value in row],
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    )


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = actual if isinstance(actual, list) else collect_tuples(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@contextmanager
def only_scalable_writes():
    """Run ``assert_scalable`` on every DataFrame write, including writes to scratch space."""
    original_write = DataFrame.write.fget

    def checked_write(df):
        assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(checked_write))
        yield


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def normalize_timestamps(rows) -> list[tuple]:
    return [
        tuple(
            str(value.timestamp()) if hasattr(value, "timestamp") else value
            for value in row
        )
        for row in rows
    ]


def assert_matches_plain_sql(result_df, query_name: str, data_dir) -> None:
    """Assert that the result's columns, types and rows match the query's plain SQL run in DuckDB."""
    expected = open_tables(data_dir).sql(read_plain_sql(query_name))
    assert result_df.columns == list(expected.columns)
    assert [dtype for _, dtype in result_df.dtypes] == [
        _SPARK_TYPES[str(dtype)] for dtype in expected.types
    ]
    assert_same_rows(
        normalize_timestamps(result_df.collect()),
        normalize_timestamps(expected.fetchall()),
    )
