"""Language identification using bit-sliced Bloom filters of character n-grams.

All language filters use the same hash functions, and each cell stores one bit per language. The
bitwise AND of an n-gram's cells gives a bitmask of the languages that contain it. Each document is
assigned the language with the highest n-gram hit rate, after correcting for the expected false
positive rate.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.llm.arrays import sizes_to_offsets, flatten_strings, segment_sum
from scopeline.llm.blocks import map_partitions, map_texts, count_units_per_partition
from scopeline.llm.words import SPACE, wrap_strings
from scopeline.scratch import materialize

UNDETERMINED = "und"
# With at most 2 ** 21 cells, this limits the broadcast filters to 128 MB.
MAX_LANGUAGES = 512

_CELL_BITS = 21
# Odd multipliers: one for the rolling n-gram hash, the others for the Bloom filter hash functions.
_ROLL = 0x01000193
_PROBES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
_ORDERS = (3, 5)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit i of ``cells[plane]`` holds the filter for ``languages[8 * plane + i]``."""

    languages: list[str]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = [
            np.count_nonzero(self.cells[i // 8] & 1 << i % 8)
            for i in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / (self.cells.shape[1] + 1)) ** len(_PROBES)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps everything else to a space.

    Code points beyond the table also map to a space when lookups are clipped.
    """
    characters = map(chr, range(0x40000))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )


def _hash_ngrams(
    texts: pa.Array, fold_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and per-text offsets for each order. N-grams may include but not cross word boundaries."""
    padded = wrap_strings(texts, b" " * max(_ORDERS), b" " * max(_ORDERS))
    code_points = np.frombuffer(
        flatten_strings(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_points = fold_table.take(code_points, mode="clip")
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 2 * max(_ORDERS))
    hashes = code_points
    inside_word = np.ones(len(code_points), bool)
    for order in range(2, max(_ORDERS) + 1):
        hashes = hashes[:-1] * _ROLL + code_points[order - 1 :]
        inside_word = inside_word[:-1] & (
            order == 2 or code_points[order - 2 : -1] != SPACE
        )
        if order in _ORDERS:
            starts = np.flatnonzero(inside_word)
            yield hashes[starts], np.searchsorted(starts, offsets)


def _bloom_indices(hashes: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    mixed_hashes = hashes ^ hashes >> 15
    return [
        (mixed_hashes * multiplier >> 32 - cell_bits).astype(np.intp)
        for multiplier in _PROBES
    ]


def _select_distinctive_ngrams(
    labelled_df: DataFrame, min_frequency: float, min_frequency_ratio: float
) -> DataFrame:
    fold_table = _build_case_fold_table()

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([hashes for hashes, _ in _hash_ngrams(texts, fold_table)])
        )

    partial_counts_df = count_units_per_partition(
        labelled_df, F.col("language"), extract_ngrams, "long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("label", "unit").agg(F.sum("n").alias("n"))
    )
    # The broadcast totals and each n-gram's window partition are small: at most one row per language.
    totals_df = F.broadcast(counts_df.groupBy("label").agg(F.sum("n").alias("total")))
    frequencies_df = counts_df.join(totals_df, "label").withColumn(
        "share", F.col("n") / F.col("total")
    )
    frequent_df = frequencies_df.filter(F.col("share") >= min_frequency)
    with_max_df = frequent_df.withColumn(
        "best", F.max("share").over(Window.partitionBy("unit"))
    )
    return with_max_df.filter(
        F.col("share") >= min_frequency_ratio * F.col("best")
    ).select("label", "unit")


def learn_languages(
    docs: DataFrame,
    min_frequency: float = 2e-6,
    min_frequency_ratio: float = 0.25,
    cell_bits: int = _CELL_BITS,
) -> LanguageFilters:
    """Build filters from the ``text`` and ``lang`` of all rows whose ``lang`` is not null.

    In a large corpus, almost every n-gram occurs in every language. An n-gram is therefore added to a
    language's filter only if its relative frequency is at least ``min_frequency``, which bounds the
    filter's load, and at least ``min_frequency_ratio`` times its highest relative frequency in any language.
    """
    doc_counts = (
        docs.dropna(subset="lang")
        .groupBy(F.col("lang").cast("string"))
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES or cell_bits > _CELL_BITS:
        raise ValueError(
            f"the filters hold at most {MAX_LANGUAGES} languages and 2 ** {_CELL_BITS} cells"
        )
    languages = [
        name for name, _ in sorted(doc_counts, key=lambda row: (-row[1], row[0]))
    ]
    cells = np.zeros((-(-len(languages) // 8), 1 << cell_bits), np.uint8)
    if not languages:
        return LanguageFilters(languages, cells)

    def build_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            plane, bit = np.divmod(batch["label"].to_numpy(), 8)
            for cell in _bloom_indices(
                batch["unit"].to_numpy().astype(np.uint32), cell_bits
            ):
                word, byte = np.divmod(plane << cell_bits | cell, 8)
                yield [word, 1 << 8 * byte + bit]

    language_id = F.array_position(F.lit(languages), F.col("lang").cast("string")) - 1
    ngrams_df = _select_distinctive_ngrams(
        docs.select(language_id.alias("language"), "text"),
        min_frequency,
        min_frequency_ratio,
    )
    # Pack eight cells into each integer so the driver collects at most twice the size of the filters.
    merged = (
        map_partitions(ngrams_df, build_bitmasks, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    cells.reshape(-1).view("<i8")[merged[0].to_numpy()] = merged[1].to_numpy()
    return LanguageFilters(languages, cells)


def _predict_languages(
    docs: DataFrame, filters: LanguageFilters, passthrough_cols: Sequence[str | Column]
) -> DataFrame:
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (filters.cells, _build_case_fold_table())
    )
    labels = pa.array([*filters.languages, UNDETERMINED])
    fp_rates = filters.false_positive_rates()

    def predict_batch(texts: pa.Array) -> Sequence:
        (planes, fold_table), num_languages = tables_bc.value, len(fp_rates)
        hits = np.zeros((len(texts), num_languages))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, offsets in _hash_ngrams(texts, fold_table):
            ngram_counts[:, 0] += np.diff(offsets)
            probes = _bloom_indices(hashes, planes.shape[1].bit_length() - 1)
            for first_id, plane in zip(range(0, num_languages, 8), planes, strict=True):
                masks = np.bitwise_and.reduce(
                    [plane.take(indices) for indices in probes]
                )
                for language_id in range(first_id, min(first_id + 8, num_languages)):
                    hits[:, language_id] += segment_sum(
                        (masks & 1 << language_id % 8) != 0, offsets
                    )
        scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack([scores.clip(0, 1), np.zeros(len(texts))])
        return (
            labels.take(np.where(has_letter, scores.argmax(axis=1), num_languages)),
            scores.max(axis=1) * has_letter,
        )

    return map_texts(
        docs, predict_batch, "lang_pred string, score double", passthrough_cols
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the predicted language's n-gram hit rate) per row.

    Predictions depend only on the text. Ties go to the language with more training documents, then by
    name. The result is ``und`` with score 0 if the text is null or has no letters, or if no languages
    were learned.
    """
    return _predict_languages(docs, filters, ["doc_id"])


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any learned one) that score at least ``min_score``."""
    wanted = [
        name
        for name in (filters.languages if wanted is None else wanted)
        if name != UNDETERMINED
    ]
    predictions_df = _predict_languages(docs, filters, [F.struct("*").alias("row")])
    return predictions_df.filter(
        F.col("lang_pred").isin(wanted) & (F.col("score") >= min_score)
    ).select("row.*")
