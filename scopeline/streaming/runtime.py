"""Helpers for starting streaming jobs and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scopeline.scratch import scratch_scope
from scopeline.session import is_local, session_defaults
from scopeline.sources.lines import listing_settings

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one memory budget, regardless of the partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """Handle to a running job. ``table`` and ``quarantine`` read the output committed so far."""

    queries: Sequence[StreamingQuery]
    table: Callable[[], DataFrame]
    quarantine: Callable[[], DataFrame] | None = None

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def finish(self) -> DataFrame:
        """Await termination and return the output table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.table()


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes the available data and terminates, to be restarted by a scheduler.
    """
    spark = stream.sparkSession

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    defaults = _STATE_SETTINGS | listing_settings(spark)
    if is_local(spark):
        # Each shuffle partition has its own state store, so the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_cleanup)
        .trigger(**trigger)
    )
    with session_defaults(spark, defaults):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged.filter("_new").drop("_new")
