"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into maximum-length chunks, and the remainder is split by the binary
representation of its length. Each chunk becomes one sequence, bucketed by length. This needs no
padding or shuffle, and no sequence crosses a document boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_strings,
    segment_ids,
    concat_ranges,
)
from scopeline.llm.blocks import (
    MEGABYTE,
    map_partitions,
    rebatch_by_bytes,
    sanitize_text,
)
from scopeline.llm.vocabularies import TokenizerFile, Vocabulary
from scopeline.llm.words import wrap_strings

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, bucket int, ids binary"
)
# Bit offset of the bucket in a sequence id. The lower bits hold the partition id and row number.
_BUCKET_SHIFT = 58
# Per-task size limit for the cache of pre-tokens and their ids. Uncached ones are re-encoded in each block.
_MEMO_BYTES = 8 * MEGABYTE


class _Encoder:
    """Per-task block encoder that caches the first pre-tokens it sees, which include the frequent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def _ids_of(self, pre_tokens: pa.Array) -> pa.LargeBinaryArray:
        indices = np.array(pc.index_in(pre_tokens, self._known).fill_null(-1))
        uncached = pre_tokens.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        ids, offsets = self._vocabulary.encode(uncached)
        encoded = pa.concat_arrays(
            [
                self._known_ids,
                to_binary_array(ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize),
            ]
        )
        if self._known.nbytes + uncached.nbytes + encoded.nbytes <= _MEMO_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                encoded,
            )
        return encoded.take(indices)

    def token_ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, appending ``end_id`` to each. Return the ids as bytes and per-text offsets in tokens."""
        pre_tokens, text_offsets = self._vocabulary.pre_tokens(texts)
        data, offsets = flatten_strings(
            self._ids_of(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        end_bytes = np.array(end_id, ID_TYPE).tobytes()
        data, offsets = flatten_strings(
            wrap_strings(to_binary_array(data, offsets[text_offsets]), b"", end_bytes)
        )
        return data, offsets // ID_TYPE.itemsize


def _pieces(
    sizes: np.ndarray, length: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start of each chunk of ``length``. A document's longer chunks come first."""
    counts = sizes // length if length == max_length else sizes // length % 2
    first_index = 0 if length == max_length else sizes // length - 1
    return (
        segment_ids(sizes_to_offsets(counts)),
        concat_ranges(first_index, counts) * length,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    max_length: int = 1024,
    block_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    Output columns: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``bucket``, ``ids``, ``sequence_id``.
    ``length`` is ``2 ** bucket``, and ``ids`` can be decoded with ``np.frombuffer(ids, ID_TYPE)``.
    ``end_id`` is appended to every document, so null or empty text produces one sequence of length 1.
    Duplicate rows are packed separately. Sequence ids are unique and sort by bucket, but they are not
    consecutive and depend on the input partitioning.
    """
    if max_length.bit_count() != 1 or not 0 < max_length <= 1 << 28:
        raise ValueError("max_length must be a power of two, at most 2 ** 28")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = None
        for block in rebatch_by_bytes(batches, block_bytes):
            encoder = encoder or _Encoder(tokenizer.load())
            data, offsets = encoder.token_ids(block["text"], end_id)
            sizes = np.diff(offsets)
            for bucket in range(max_length.bit_length()):
                rows, starts = _pieces(sizes, length := 1 << bucket, max_length)
                if count := len(rows):
                    byte_offsets = (
                        np.add.outer(offsets[rows] + starts, [0, length]).ravel()
                        * ID_TYPE.itemsize
                    )
                    ids = to_binary_array(data, byte_offsets).take(np.arange(count) * 2)
                    doc_ids = block["doc_id"].take(rows)
                    yield [
                        doc_ids,
                        starts,
                        np.full(count, length),
                        sizes[rows],
                        np.full(count, bucket),
                        ids,
                    ]

    chunks = map_partitions(
        docs.select(F.col("doc_id").cast("long"), sanitize_text()),
        pack_partition,
        _CHUNK_SCHEMA,
    )
    return chunks.withColumn(
        "sequence_id",
        F.col("bucket") * 2**_BUCKET_SHIFT + F.monotonically_increasing_id(),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by length for sampling training batches."""
    sequences.write.partitionBy("length").parquet(path)
