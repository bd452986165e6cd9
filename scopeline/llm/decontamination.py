"""Benchmark decontamination of training text, using one FM-index per shard.

Each task indexes its documents one shard at a time, locates benchmark phrases by backward search
and merges the matches into spans. The corpus is never shuffled. The benchmark is broadcast in
blocks of bounded size, and each additional block costs one more pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopeline.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    concat_ranges,
    segment_sum,
)
from scopeline.llm.blocks import (
    MEGABYTE,
    map_partitions,
    rebatch_by_bytes,
    sanitize_text,
)
from scopeline.llm.fm_index import FmIndex
from scopeline.llm.words import ASCII_PUNCTUATION_SPLIT_TABLE, Words
from scopeline.operators.ordering import with_window_columns
from scopeline.scratch import materialize

_SPANS_TYPE = (
    "array<struct<first_word long, end_word long, start_byte long, end_byte long>>"
)
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
# Separator symbol appended to each document in a shard. Word symbols start at _BOUNDARY + 1.
_BOUNDARY = 1


@dataclass(frozen=True)
class _Phrases:
    """The distinct phrases (word n-grams) in a block of benchmark items.

    ``by_length`` holds one matrix of ``vocabulary`` indices per phrase length. The rows of all matrices,
    taken in order, align with the lists in ``items``, which hold indices into ``item_ids``.
    """

    vocabulary: pa.Array
    by_length: list[np.ndarray]
    items: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "_Phrases":
        words = Words.split(
            benchmark["text"].combine_chunks(), ASCII_PUNCTUATION_SPLIT_TABLE
        )
        encoded = words.strings().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        matrices = []
        item_lists = [pa.array([], pa.list_(pa.int64()))]
        for length in distinct(lengths[lengths > 0]):
            items = np.flatnonzero(lengths == length)
            n_windows = words.counts[items] - length + 1
            windows = sliding_window_view(encoded.indices.to_numpy(), length)[
                concat_ranges(words.bounds[items], n_windows)
            ]
            matrix, inverse, counts = np.unique(
                windows, axis=0, return_inverse=True, return_counts=True
            )
            matrices.append(matrix)
            item_lists.append(
                to_list_array(
                    np.repeat(items, n_windows)[np.argsort(inverse.ravel())],
                    sizes_to_offsets(counts),
                )
            )
        return cls(
            encoded.dictionary,
            matrices,
            pa.concat_arrays(item_lists),
            benchmark["item_id"].combine_chunks(),
        )


def _find_occurrences(words: Words, phrases: _Phrases) -> np.ndarray:
    """Index and search a shard, returning three rows: each match's phrase index, start word and end word."""
    encoded = words.strings().dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _BOUNDARY + 1, words.bounds[1:], _BOUNDARY
        )
    )
    boundaries = words.bounds[1:] + np.arange(len(words.counts))
    vocab_idx = pc.index_in(encoded.dictionary, phrases.vocabulary)
    symbols = np.zeros(len(phrases.vocabulary), np.int64)
    symbols[vocab_idx.drop_null().to_numpy()] = (
        pc.indices_nonzero(vocab_idx.is_valid()).to_numpy() + _BOUNDARY + 1
    )

    matches = [np.zeros((3, 0), np.int64)]
    phrase_offset = 0
    for matrix in phrases.by_length:
        patterns = symbols[matrix]
        candidates = np.flatnonzero(patterns.all(axis=1))
        candidate_idx, positions = index.occurrences(patterns[candidates])
        starts = positions - np.searchsorted(boundaries, positions)
        matches.append(
            [
                phrase_offset + candidates[candidate_idx],
                starts,
                starts + matrix.shape[1],
            ]
        )
        phrase_offset += len(matrix)
    return np.concatenate(matches, axis=1)


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent word ranges in each document, returning its matched word count and spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    fields = {
        "first_word": starts - words.bounds[doc_idx],
        "end_word": ends - words.bounds[doc_idx],
        "start_byte": words.starts[starts] - words.text_starts[doc_idx],
        "end_byte": words.ends[ends - 1] - words.text_starts[doc_idx],
    }
    offsets = np.searchsorted(doc_idx, np.arange(len(words.bounds)))
    return segment_sum(ends - starts, offsets), to_list_array(
        pa.record_batch(fields).to_struct_array(), offsets
    )


def _collect_item_ids(
    words: Words, phrases: _Phrases, phrase_idx: np.ndarray, starts: np.ndarray
) -> pa.ListArray:
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    doc_idx, phrase_idx = np.divmod(distinct(doc_idx << 32 | phrase_idx), 1 << 32)
    items = phrases.items.take(phrase_idx)
    doc_idx = np.repeat(doc_idx, items.value_lengths().to_numpy())
    doc_idx, items = np.divmod(
        distinct(doc_idx << 32 | items.flatten().to_numpy()), 1 << 32
    )
    return to_list_array(
        phrases.item_ids.take(items),
        np.searchsorted(doc_idx, np.arange(len(words.bounds))),
    )


def _search_benchmark_block(
    rows: DataFrame, phrases: _Phrases, shard_bytes: int
) -> DataFrame:
    """Merge the matches from one benchmark block into each ``row``'s ``item_ids`` and ``spans``."""
    phrases_broadcast = rows.sparkSession.sparkContext.broadcast(vars(phrases))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in rebatch_by_bytes(batches, shard_bytes):
            words = Words.split(shard["text"], ASCII_PUNCTUATION_SPLIT_TABLE)
            local_phrases = _Phrases(**phrases_broadcast.value)
            phrase_idx, starts, ends = _find_occurrences(words, local_phrases)
            item_ids = _collect_item_ids(words, local_phrases, phrase_idx, starts)
            previous_spans = shard["spans"].flatten()
            doc_offsets = np.repeat(
                words.bounds[:-1], shard["spans"].value_lengths().to_numpy()
            )
            starts = np.append(
                starts, previous_spans.field("first_word").to_numpy() + doc_offsets
            )
            ends = np.append(
                ends, previous_spans.field("end_word").to_numpy() + doc_offsets
            )
            n_hit, spans = _merge_spans(words, starts, ends)
            yield [
                shard["row"],
                shard["earlier_ids"],
                words.counts,
                n_hit,
                item_ids,
                spans,
            ]

    inputs = rows.select("row", F.col("item_ids").alias("earlier_ids"), "spans", "text")
    overlaps = map_partitions(
        inputs,
        search_partition,
        StructType([*inputs.schema.fields[:2], *StructType.fromDDL(_OVERLAP_SCHEMA)]),
    )
    item_ids = F.sort_array(F.array_compact(F.array_union("earlier_ids", "item_ids")))
    return overlaps.withColumn("item_ids", item_ids).drop("earlier_ids")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed ``block_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text()
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("long") + 1
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    if n_blocks == 1:
        return [items]
    with_offsets = materialize(
        with_window_columns(
            items, [], ["item_id", "text"], running={"reached": item_bytes}
        )
    )
    return [
        with_offsets.filter(F.floor(F.col("reached") / block_bytes) == block_idx)
        for block_idx in range(n_blocks)
    ]


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: Column,
    window: int = 10,
    shard_bytes: int = 2 * MEGABYTE,
    benchmark_block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    *leading_blocks, last_block = _split_benchmark(benchmark, benchmark_block_bytes)
    empty_match_cols = {
        "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(_SPANS_TYPE),
    }
    rows = docs.select(carry.alias("row"), sanitize_text()).withColumns(
        empty_match_cols
    )
    for block in leading_blocks:
        with_text = rows.withColumn("row", F.struct("row", "text"))
        overlaps = _search_benchmark_block(
            with_text, _Phrases.of(block.toArrow(), window), shard_bytes
        )
        rows = materialize(overlaps.select("row.*", *empty_match_cols))
    return _search_benchmark_block(
        rows, _Phrases.of(last_block.toArrow(), window), shard_bytes
    )


def find_overlaps(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and merged ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A phrase is ``window`` (default 10) consecutive words of an item, or the
    entire item if it is shorter. ``n_hit`` counts the words covered by a match. Spans are zero-based,
    end-exclusive offsets in words and UTF-8 bytes. Null text has no words. Items with a null id are matched
    but omitted from ``item_ids``, and duplicate ids are listed once. ``shard_bytes`` and
    ``benchmark_block_bytes`` limit memory usage and never affect the result.
    """
    return _compute_overlaps(
        docs, benchmark, F.col("doc_id"), **options
    ).withColumnRenamed("row", "doc_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that contain any benchmark phrase."""
    return (
        _compute_overlaps(docs, benchmark, F.struct("*"), **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Remove matched spans from each text, keeping all rows. Texts without a match are unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, F.struct("*"), **options)
    overlaps = overlaps.withColumn("bytes", sanitize_text("row.text").cast("binary"))
    clean_starts = F.array_prepend("spans.end_byte", 0)
    clean_ends = F.array_append("spans.start_byte", F.length("bytes").cast("long"))
    clean_segments = F.zip_with(
        clean_starts,
        clean_ends,
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    text = F.when(F.col("n_hit") > 0, F.array_join(clean_segments, "")).otherwise(
        F.col("row.text")
    )
    return overlaps.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
