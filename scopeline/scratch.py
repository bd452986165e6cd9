"""Scratch space in the folder that all executors share, ``spark.checkpoint.dir``.

Scratch folders are made here under random names. They are all that the library ever removes.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scopeline.folders import make_folder, resolve_path
from scopeline.session import is_local

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a temporary directory for local mode, which needs no shared storage."""
    return Path(tempfile.mkdtemp(prefix="scopeline-")).as_uri()


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex[:12]}"


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    root = _shared_root(spark)
    if (app_id, root) not in _APPLICATION_FOLDERS:
        path = _unique_path(root, f"scopeline-{app_id}")
        make_folder(spark, path)
        fs, hadoop_path = resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
        _APPLICATION_FOLDERS.setdefault((app_id, root), path)
    return _APPLICATION_FOLDERS[app_id, root]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application or the enclosing scope ends."""
    return _unique_path(_SCOPE_FOLDER.get() or _application_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames that read it must not be used outside the block."""
    path = _unique_path(_application_folder(spark), "scope")
    make_folder(spark, path)
    token = _SCOPE_FOLDER.set(path)
    try:
        yield
    finally:
        _SCOPE_FOLDER.reset(token)
        fs, hadoop_path = resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size
    statistics. It also freezes floating-point sums, which is required before using one as a shuffle
    key: a retried task may sum in a different order and send a row to a different partition.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
