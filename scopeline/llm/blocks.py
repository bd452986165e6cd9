"""Helpers for applying Arrow functions to each partition in blocks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 128
# Maximum number of distinct keys a task buffers before flushing its partial counts.
_TALLY_KEYS = 800_000
# Spark's default is 64 MB, and a task holds several copies of a batch outside the JVM heap.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def _release_memory() -> None:
    """Return freed memory to the OS, as workers are reused. ``malloc`` retains what NumPy and tokenizers free."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the lists of columns it yields to ``schema``.

    Sets ``ARROW_BATCH_BYTES`` to 1 MB for the session if it is unset. The setting must persist
    after this call because Spark reads it only when the result is computed.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_BYTES, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_BYTES, str(MEGABYTE))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(apply_and_cast, schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each block with the row that brings it to ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        running_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        while (
            n_rows := int(np.searchsorted(running_bytes, remaining_bytes)) + 1
        ) <= len(batch):
            yield (
                pa.concat_batches([*pending, batch[:n_rows]])
                if pending
                else batch[:n_rows]
            )
            batch = batch[n_rows:]
            running_bytes = running_bytes[n_rows:] - running_bytes[n_rows - 1]
            pending, remaining_bytes = [], block_bytes
        if len(batch):
            pending.append(batch)
            remaining_bytes -= running_bytes[-1]
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric ``key`` so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
    carry: Sequence[str | Column] = ("doc_id",),
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each block of texts, returning the ``carry`` columns followed by those in ``result_schema``."""
    rows = docs.select(*carry, sanitize_text())

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in rebatch_by_bytes(batches, block_bytes):
            yield [*block.columns[:-1], *func(block["text"])]

    return map_partitions(
        rows,
        process_partition,
        StructType([*rows.schema.fields[:-1], *StructType.fromDDL(result_schema)]),
    )


def count_units_per_partition(
    docs: DataFrame,
    label: Column,
    extract_units: Callable[[pa.Array], pa.Array],
    unit_type: str,
) -> DataFrame:
    """Return partial counts ``n`` per ``label`` and text ``unit``, such as a word.

    Counts are pre-aggregated within each task, so a very frequent unit is shuffled about once per task.
    """
    rows = docs.select(label.alias("label"), sanitize_text()).dropna(subset="label")

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["label", "unit"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_counts = []
        for block in rebatch_by_bytes(batches, 2 * MEGABYTE):
            for value in block["label"].unique():
                units, counts = (
                    extract_units(block["text"].filter(pc.equal(block["label"], value)))
                    .value_counts()
                    .flatten()
                )
                partial_counts.append(
                    pa.table(
                        {
                            "label": pa.repeat(value, len(units)),
                            "unit": units,
                            "n": counts,
                        }
                    )
                )
            if sum(map(len, partial_counts)) > _TALLY_KEYS:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0]) > _TALLY_KEYS // 2:
                    yield from (
                        batch.columns for batch in partial_counts.pop().to_batches()
                    )
        if partial_counts:
            yield from (
                batch.columns for batch in merge_counts(partial_counts).to_batches()
            )

    return map_partitions(
        rows, count_partition, f"label {rows.dtypes[0][1]}, unit {unit_type}, n long"
    )
