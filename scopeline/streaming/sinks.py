"""Parquet sinks with exactly-once micro-batch writes.

Each batch is stored as a version numbered by its batch ID. Writes are idempotent: if Spark replays
the last batch after a restart and its version is already committed, the write is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scopeline.folders import list_subfolders
from scopeline.operators.joins import lookup_join
from scopeline.operators.selection import latest_per_key
from scopeline.scratch import materialize
from scopeline.sources.literals import empty_dataframe
from scopeline.sources.versions import Version, VersionedFolder

_BATCH = "_batch"
_SNAPSHOT = "snapshot"


class AppendSink:
    """Append-only sink that keeps the rows of every batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        current = self._folder.current()
        return current.number if current else -1

    def write(self, df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.last_batch()
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self._folder.path} is ahead of batch {batch_id}: its checkpoint was lost or replaced"
            )
        if last_batch_id == batch_id:
            # Stateful operators commit a batch's state only when its rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._add(df, batch_id)

    def read(self) -> DataFrame:
        return self._scan(list(self._folder.newest_first())).drop(_BATCH)

    def read_last_batch(self) -> DataFrame:
        """Read the version written by the last committed batch."""
        return self._scan([self._folder.current()]).drop(_BATCH)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        self._store(df, batch_id)

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *self._schema.names, F.lit(batch_id).cast("bigint").alias(_BATCH)
        )

    def _store(self, df: DataFrame, batch_id: int, label: str | None = None) -> None:
        self._folder.add(
            self._writer(self._tagged(df, batch_id)), number=batch_id, label=label
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan_folders([version.path for version in versions])

    def _scan_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema, StructField(_BATCH, LongType())])
        if not folders:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )


class UpsertSink(AppendSink):
    """Merge-on-read sink that keeps one row per key, from the latest batch containing that key.

    Each batch writes only a delta, which readers merge into the latest snapshot. To bound the
    number of deltas, they are compacted into a new snapshot every ``snapshot_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        versions = self._live_versions()
        if len(versions) <= 1:
            return self._scan(versions).drop(_BATCH)
        return self._apply(self._scan(versions[:1]), self._scan(versions[1:]))

    def _add(self, df: DataFrame, batch_id: int) -> None:
        versions = self._live_versions()
        if len(versions) < self._snapshot_every:
            self._store(df, batch_id)
        else:
            changes = materialize(self._tagged(df, batch_id)).unionByName(
                self._scan(versions[1:])
            )
            self._store(
                self._apply(self._scan(versions[:1]), changes), batch_id, _SNAPSHOT
            )

    def _live_versions(self) -> list[Version]:
        return self._folder.since(lambda version: version.label == _SNAPSHOT)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge only the changed keys, passing the remaining snapshot rows through unchanged."""
        changed_keys = (
            changes.select(*self._keys).distinct().withColumn("_changed", F.lit(True))
        )
        flagged = lookup_join(
            snapshot, changed_keys, self._keys, "left", null_safe=True
        )
        merged = self._merge(
            flagged.filter("_changed").drop("_changed").unionByName(changes)
        )
        columns = self._schema.names
        return (
            flagged.filter("_changed IS NULL")
            .select(*columns)
            .unionByName(merged.select(*columns))
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, [_BATCH])


class ReplaceByKeySink(UpsertSink):
    """Sink that replaces all rows for a key with those from the latest batch containing that key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_batch_per_key = df.groupBy(*self._keys).agg(F.max(_BATCH).alias(_BATCH))
        return lookup_join(
            df, latest_batch_per_key, [*self._keys, _BATCH], "left_semi", null_safe=True
        )


class SumSink(UpsertSink):
    """Sink that keeps one row per key, summing the non-key columns across batches."""

    def _merge(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._schema.names if name not in self._keys]
        return df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )


class BucketedSumSink(SumSink):
    """A ``SumSink`` that partitions each version into hash buckets on the first key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int,
    ):
        super().__init__(spark, path, schema, keys)
        self._buckets = buckets
        self._bucket_column = f"bucket_of_{buckets}"
        partition = next(
            (
                name
                for version in self._live_versions()
                for name in list_subfolders(spark, version.path)
            ),
            None,
        )
        if partition and not partition.startswith(f"{self._bucket_column}="):
            raise ValueError(
                f"{path} was begun with another number of buckets than {buckets}"
            )

    def read_touched_buckets(self) -> DataFrame:
        """Read the unmerged rows from only the buckets that the last batch wrote to."""
        versions = self._live_versions()
        touched = ",".join(list_subfolders(self._spark, versions[-1].path))
        paths = [version.path for version in versions] if touched else []
        folders = [
            f"{path}/{name}"
            for path in paths
            for name in list_subfolders(self._spark, path, named=f"{{{touched}}}")
        ]
        return self._scan_folders(folders).drop(_BATCH)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        bucketed = df.withColumn(
            self._bucket_column, F.pmod(F.xxhash64(self._keys[0]), self._buckets)
        )
        return (
            bucketed.hint("rebalance", self._bucket_column)
            .write.format("parquet")
            .partitionBy(self._bucket_column)
        )
