"""Path and directory utilities for any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so the catalog and all executors resolve it consistently."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Check recursively whether ``path`` is or contains a file that Spark would read."""
    file_system, hadoop_path = resolve_path(spark, path)

    def has_visible_files(root: JavaObject) -> bool:
        visible = (
            entry
            for entry in file_system.listStatus(root)
            if entry.getPath().getName()[0] not in "._"
        )
        return any(
            entry.isFile() or has_visible_files(entry.getPath()) for entry in visible
        )

    return file_system.exists(hadoop_path) and has_visible_files(hadoop_path)


def list_subfolders(
    spark: SparkSession, path: str, holding: str | None = None, named: str = "*"
) -> Iterator[str]:
    """Yield the names of subfolders of ``path`` that match the glob ``named``, in reverse order.

    If ``holding`` is set, only folders containing that file are included. Folders are checked lazily,
    so taking the first few is cheap even when there are many.
    """
    file_system, pattern = resolve_path(spark, f"{path}/{named}")
    for entry in reversed(file_system.globStatus(pattern) or ()):
        folder = entry.getPath()
        if entry.isDirectory() and (
            holding is None or file_system.exists(folder.suffix(f"/{holding}"))
        ):
            yield folder.getName()
