"""Atomic replacement of stored results using versioned directories.

Overwriting a directory in place exposes partial writes to readers and loses the old data if the
job fails. Instead, each write goes to a new numbered subdirectory, which is committed once its
``_SUCCESS`` marker exists. Nothing is ever deleted. Concurrent writers to one directory are not supported.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from scopeline.folders import resolve_path, list_subfolders
from scopeline.session import run_concurrently

_VERSION_NAME = re.compile(
    r"v(?P<number>[0-9]+)-[0-9a-f]{8}(?:-(?P<label>[\w.-]+))?", re.ASCII
)


class Version(NamedTuple):
    number: int
    path: str
    label: str | None


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for match in map(
            _VERSION_NAME.fullmatch,
            list_subfolders(self.spark, self.path, holding="_SUCCESS"),
        ):
            if match:
                yield Version(
                    int(match["number"]), f"{self.path}/{match[0]}", match["label"]
                )

    def since(self, is_start: Callable[[Version], bool]) -> list[Version]:
        """Return versions from the latest one matching ``is_start`` onward, oldest first, or all if none match."""
        versions = []
        for version in self.newest_first():
            versions.append(version)
            if is_start(version):
                break
        return versions[::-1]

    def current(self) -> Version | None:
        return next(self.newest_first(), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return current.path

    def add(
        self,
        writer: DataFrameWriter,
        *,
        number: int | None = None,
        label: str | None = None,
        finish: Callable[[str], None] | None = None,
    ) -> Version:
        """Write a new version with a configured writer. ``number`` defaults to the next version number.

        ``finish`` is a pre-commit hook that is called with the version's directory.
        """
        if number is None:
            current = self.current()
            number = current.number + 1 if current else 1
        # The random suffix keeps a retry from colliding with the partial output of a failed attempt.
        name = f"v{number:08d}-{uuid4().hex[:8]}" + (f"-{label}" if label else "")
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold only ASCII letters, digits, '_', '.' and '-': {label!r}"
            )
        version = Version(number, f"{self.path}/{name}", label)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finish is None
        ).save(version.path)
        if finish is not None:
            finish(version.path)
            fs, marker = resolve_path(self.spark, f"{version.path}/_SUCCESS")
            fs.create(marker).close()
        return version


def publish(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the new version of the Parquet table in ``table_dir`` and read it back."""
    spark = df.sparkSession
    version = VersionedFolder(spark, table_dir).add(df.write.format("parquet"))
    return spark.read.schema(df.schema).parquet(version.path)


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Publish tables concurrently, each to ``<base_dir>/<name>``, and return the published DataFrames by name."""
    published = run_concurrently(
        spark, lambda name: publish(tables[name], f"{base_dir}/{name}"), tables
    )
    return dict(zip(tables, published, strict=True))


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest published version of the table in ``table_dir``."""
    return spark.read.parquet(VersionedFolder(spark, table_dir).current_path())
