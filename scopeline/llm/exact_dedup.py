"""Exact deduplication using an extendible hash index on shared storage.

1. Estimate the data size per hash key, then double the directory until each bucket's distinct texts
   fit in one task.
2. Deduplicate within each input partition, choosing one leader per group of duplicates. Only leaders
   carry text through the shuffle, so even a very large group sends one entry per partition to its
   bucket. The remaining rows (followers) are distributed evenly.
3. Repartition by bucket range. Each task resolves hash collisions by chaining and byte comparison,
   then writes the results as index pages.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scopeline.llm.blocks import MEGABYTE, map_partitions
from scopeline.llm.corpus import filter_kept_documents, text_hash
from scopeline.operators.joins import join_on
from scopeline.scratch import materialize, scratch_folder, scratch_scope

# Cap the directory at about four million slots to limit its broadcast size to 16 MB.
MAX_DEPTH = 22

_NO_BUCKET = -1
_ENTRY_SCHEMA = "bucket int, text_hash long, digest binary, doc_id long, leader_id long, copies long"


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory with one slot per ``depth``-bit key prefix.

    A bucket's prefix length is its local depth. If that is below ``depth``, it spans several adjacent slots.
    """

    local_depths: np.ndarray

    @classmethod
    def grown(cls, prefix_sizes: np.ndarray, capacity: int) -> "Directory":
        """Build a directory by doubling until all buckets fit ``capacity``, up to ``len(prefix_sizes)`` slots."""
        directory = cls(np.zeros(1, np.int32))
        while (num_slots := len(directory.local_depths)) < len(prefix_sizes):
            over_capacity = prefix_sizes.reshape(num_slots, -1).sum(axis=1) > capacity
            if not over_capacity.any():
                break
            directory = cls(np.repeat(directory.local_depths + over_capacity, 2))
        return directory

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket ID of each slot, numbered in key order."""
        is_first_slot = (
            np.arange(len(self.local_depths)) % (1 << (self.depth - self.local_depths))
            == 0
        )
        return np.cumsum(is_first_slot, dtype=np.int32) - 1


def _hash_prefix(num_bits: int) -> Column:
    return (
        F.shiftrightunsigned("text_hash", 64 - num_bits)
        if num_bits
        else F.lit(0).cast("long")
    )


def _build_directory(
    texts_df: DataFrame, bucket_bytes: int, key_bits: int
) -> Directory:
    """Build the directory, increasing the key prefix length until no splittable bucket exceeds capacity."""
    spark = texts_df.sparkSession
    max_depth = min(key_bits, MAX_DEPTH)
    depth = 0
    with scratch_scope(spark):
        sizes_df = materialize(
            texts_df.groupBy("text_hash").agg(
                F.max(F.length("text") + 100).alias("bytes")
            )
        )
        while True:
            prefix_stats_df = sizes_df.groupBy(_hash_prefix(depth).alias("prefix")).agg(
                F.sum("bytes"), F.count("*")
            )
            prefixes, prefix_sizes, key_counts = (
                column.to_numpy() for column in prefix_stats_df.toArrow().columns
            )
            capacity = min(
                bucket_bytes,
                prefix_sizes.sum() // spark.sparkContext.defaultParallelism + 1,
            )
            load_factor = prefix_sizes[key_counts > 1].max(initial=0) / capacity
            if load_factor <= 1 or depth == max_depth:
                return Directory.grown(
                    np.bincount(prefixes, prefix_sizes, 1 << depth), capacity
                )
            depth = min(depth + math.ceil(math.log2(load_factor)) + 1, max_depth)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Convert rows to columnar batches of a few megabytes each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 400 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if buffer_bytes > 4 * MEGABYTE:
            yield list(zip(*buffer, strict=True))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def _group_by_text(entries: Iterable[tuple]) -> Iterator[tuple[bytes, list[list]]]:
    """Group ``(key, text, *fields)`` entries by text, resolving key collisions by chaining and byte comparison."""
    chains: dict[int, list[tuple[bytes, list]]] = {}
    for key, text, *fields in entries:
        chain = chains.setdefault(key, [])
        for group_text, members in chain:
            if group_text == text:
                members.append(fields)
                break
        else:
            chain.append((text, [fields]))
    for chain in chains.values():
        yield from chain


def _max_id(ids: Iterable[int | None]) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def _deduplicate_partition(
    rows: Iterable[tuple], buckets: np.ndarray
) -> Iterator[tuple]:
    for key, key_rows in groupby(rows, itemgetter(0)):
        for text, members in _group_by_text(key_rows):
            (leader_id, hash_value, slot), digest = (
                members[0],
                hashlib.sha256(text).digest(),
            )
            yield int(buckets[slot]), hash_value, digest, leader_id, leader_id, len(
                members
            ), key, text
            for doc_id, _, _ in members[1:]:
                yield _NO_BUCKET, hash_value, digest, doc_id, leader_id, None, key, None


def _resolve_leaders(entries: Iterable[tuple]) -> Iterator[tuple]:
    for bucket, bucket_entries in groupby(entries, itemgetter(2)):
        if bucket == _NO_BUCKET:
            yield from ((*follower[2:], None, None) for follower in bucket_entries)
            continue
        for _, leaders in _group_by_text(bucket_entries):
            *_, leader_ids, copy_counts = zip(*leaders, strict=True)
            keep_id, group_size = _max_id(leader_ids), sum(copy_counts)
            yield from ((*leader, keep_id, group_size) for leader in leaders)


def build_index(
    docs: DataFrame, path: str, bucket_bytes: int = 64 * MEGABYTE, key_bits: int = 64
) -> None:
    """Index ``docs`` and write the ``directory`` and ``pages`` datasets under a new shared ``path``.

    A bucket is over capacity when its distinct text exceeds ``bucket_bytes`` or one core's share of the
    corpus. Lowering ``key_bits`` lengthens collision chains but does not change the result.
    """
    spark = docs.sparkSession
    raw_text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_hash(), raw_text.alias("text")
    )
    directory = _build_directory(texts_df, bucket_bytes, key_bits)
    buckets_bc = spark.sparkContext.broadcast(directory.buckets)
    slots = {
        "slot": np.arange(len(buckets_bc.value)),
        "bucket": buckets_bc.value,
        "local_depth": directory.local_depths,
    }
    spark.createDataFrame(pa.table(slots)).write.parquet(f"{path}/directory")

    # Sorting also makes leader selection deterministic across task retries.
    keyed_df = texts_df.select(
        _hash_prefix(key_bits).alias("key"),
        "text",
        "doc_id",
        "text_hash",
        _hash_prefix(directory.depth),
    )
    entries_df = map_partitions(
        keyed_df.sortWithinPartitions("key", F.desc_nulls_last("doc_id")),
        lambda batches: _rows_to_column_batches(
            _deduplicate_partition(_batches_to_rows(batches), buckets_bc.value)
        ),
        f"{_ENTRY_SCHEMA}, key long, text binary",
    )

    num_buckets = int(buckets_bc.value[-1]) + 1
    num_partitions = min(
        num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    range_id = F.floor(F.col("bucket") / num_buckets * num_partitions)
    partition_id = F.when(
        F.col("bucket") == _NO_BUCKET, F.pmod(F.xxhash64("doc_id"), num_partitions)
    ).otherwise(range_id)
    partitioned_df = entries_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("bucket")
    pages_df = map_partitions(
        partitioned_df.select("key", "text", *entries_df.columns[:-2]),
        lambda batches: _rows_to_column_batches(
            _resolve_leaders(_batches_to_rows(batches))
        ),
        f"{_ENTRY_SCHEMA}, keep_id long, group_size long",
    )
    pages_df.write.parquet(f"{path}/pages")


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's duplicate group from the index. See ``exact_duplicate_groups`` for the schema."""
    pages_df = spark.read.parquet(f"{path}/pages")
    leaders_df = pages_df.filter(F.col("bucket") != _NO_BUCKET)
    result_cols = ["keep_id", "group_size"]
    # A leader's followers all come from one input partition, so this join has no hot keys.
    leader_lookup_df = (
        leaders_df.filter("copies > 1")
        .select("leader_id", "digest", *result_cols)
        .distinct()
    )
    followers_df = pages_df.filter(F.col("bucket") == _NO_BUCKET).drop(*result_cols)
    groups_df = leaders_df.unionByName(
        join_on(followers_df, leader_lookup_df, ["leader_id", "digest"], null_safe=True)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return groups_df.select(
        "doc_id", *result_cols, is_kept.alias("kept"), "digest", "text_hash"
    )


def exact_duplicate_groups(docs: DataFrame, **index_options: int) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (SHA-256) and ``text_hash`` per row.

    Texts are compared byte for byte, with null treated as empty. Each group keeps its highest ID, and
    null IDs rank lowest. Repeated rows each count toward the group size and get the same result.
    """
    path = scratch_folder(docs.sparkSession, "hash-index")
    build_index(docs, path, **index_options)
    return read_groups(docs.sparkSession, path)


def drop_exact_duplicates(docs: DataFrame, **index_options: int) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ``doc_id``."""
    return filter_kept_documents(docs, exact_duplicate_groups(docs, **index_options))
