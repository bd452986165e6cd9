"""Score documents with a context-tree model and a word unigram baseline.

Both models are built from counts over all training documents and stored as log probability tables,
with one row per unit (word or byte n-gram) in the corpus. These tables grow with the corpus and stay
distributed. Only the head of each table, a bounded set of its most frequent units, is broadcast. The
long tail is scored with a join, which avoids hot keys because the frequent units are already handled.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.llm.arrays import (
    to_list_array,
    to_binary_array,
    sizes_to_offsets,
    byte_windows,
    flatten_strings,
    segment_sum,
)
from scopeline.llm.blocks import map_texts, count_units_per_partition
from scopeline.llm.context_tree import DEPTHS, score_ngrams
from scopeline.llm.words import SPACE, Words, wrap_strings
from scopeline.scratch import materialize

# Sentinel bytes that cannot occur in a word. START pads the context at the beginning of a text.
START, END = b"\t", b"\n"

# A long word counts as one extra entry toward the head size limit per this many bytes.
_BYTES_PER_POSITION = 64


def _extract_byte_ngrams(words: Words, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per byte of normalized text, along with per-text offsets.

    A normalized text consists of its words, each followed by a space, and then ``END``.
    """
    inside_word = words.folded != SPACE
    normalized = words.folded[1:][inside_word[1:] | inside_word[:-1]]
    sizes = segment_sum(words.ends - words.starts + 1, words.bounds)
    stream, _ = flatten_strings(
        wrap_strings(
            to_binary_array(normalized, sizes_to_offsets(sizes)), START * depth, END
        )
    )
    windows = byte_windows(np.append(stream, np.zeros(8, np.uint8)))[
        : len(stream) - depth
    ]
    ngrams = (windows & (1 << 8 * (depth + 1)) - 1).view(np.int64)
    return pa.array(ngrams).filter(stream[depth:] != ord(START)), sizes_to_offsets(
        sizes + 1
    )


def _count_units(
    docs: DataFrame,
    held_out: Column,
    tokenize: Callable[[pa.Array], pa.Array],
    unit_type: str,
) -> DataFrame:
    """Count occurrences of each ``unit`` in the training documents (``count``) and the full corpus (``uses``)."""
    train_count = F.when(F.col("label"), 0).otherwise(F.col("n"))
    partial_counts_df = count_units_per_partition(docs, held_out, tokenize, unit_type)
    return materialize(
        partial_counts_df.groupBy("unit").agg(
            F.sum(train_count).alias("count"), F.sum("n").alias("uses")
        )
    )


def _build_head_lookup(
    log_probs_df: DataFrame, max_size: int, key_func: Callable[[pa.Array], np.ndarray]
) -> dict:
    """Build a lookup of up to ``max_size`` of the most frequent units, using a histogram to avoid a global sort.

    Units are indexed by an integer key. The value arrays end with a default entry for lookup misses.
    """
    frequency_bin = F.floor(4 * F.log2("uses"))
    bin_size = F.sum(F.floor(F.length("unit") / _BYTES_PER_POSITION) + 1)
    histogram = sorted(
        log_probs_df.groupBy(frequency_bin).agg(bin_size).collect(), reverse=True
    )
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    head_bins = [
        row[0]
        for row, total in zip(histogram, cumulative_sizes, strict=True)
        if total <= max_size
    ]
    head = (
        log_probs_df.where(frequency_bin.isin(head_bins))
        .select("unit", "log10", "count")
        .toArrow()
    )
    keys, first_indices = np.unique(
        key_func(head["unit"].combine_chunks()), return_index=True
    )
    head = head.take(first_indices)
    return {
        "index": pd.Index(keys),
        "units": head["unit"].combine_chunks(),
        "log10": np.append(head["log10"].to_numpy(), 0.0),
        "known": np.append(head["count"].to_numpy() > 0, False),
    }


def _score_head_units(
    units: pa.Array, keys: np.ndarray, offsets: np.ndarray, head: dict
) -> pa.StructArray:
    """Sum each text's scores for units in the ``head`` lookup and return its unmatched units in ``rest``."""
    indices = head["index"].get_indexer(keys)
    is_match = pc.equal(
        units, head["units"].take(pa.array(indices, mask=indices < 0)).cast(units.type)
    )
    unmatched = (
        pc.indices_nonzero(pc.invert(is_match.fill_null(False)))
        .to_numpy()
        .view(np.int64)
    )
    indices[unmatched] = -1
    fields = {
        "units": np.diff(offsets),
        "log10": segment_sum(head["log10"][indices], offsets),
        "known": segment_sum(head["known"][indices], offsets),
        "rest": to_list_array(
            units.take(unmatched), np.searchsorted(unmatched, offsets)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _sum_model_scores(
    head_scores_df: DataFrame, model: str, log_probs_df: DataFrame
) -> DataFrame:
    """Score one model's tail units with a join and add them to the head scores for each ``row``."""
    tail_scores_df = head_scores_df.select(
        "row", F.explode(f"{model}.rest").alias("unit")
    ).join(log_probs_df, "unit")
    scores_df = head_scores_df.select("row", f"{model}.log10", f"{model}.known").union(
        tail_scores_df.select("row", "log10", (F.col("count") > 0).cast("long"))
    )
    sums = F.struct(F.sum("log10").alias("log10"), F.sum("known").alias("known"))
    return scores_df.groupBy("row").agg(sums.alias(f"all_{model}"))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    head_size: int = 500_000,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text has only the end token. The output contains ``doc_id``, ``held_out`` and:

    - ``n_tokens``: the number of tokens in the document.
    - ``n_known``: how many of those tokens were seen in training.
    - ``train_tokens``: the number of tokens in the training set.
    - ``base_score``: log10 probability under the unigram model with additive ``smoothing``.
    - ``score``: log10 probability under context-tree weighting with up to ``depth`` bytes of context.
    - ``bits_per_byte``: ``score`` as a code length per byte, comparable across texts of any length.

    With no training rows, every byte costs eight bits. ``head_size`` limits the size of the broadcast
    lookups (about 80 bytes per unit) and does not affect the result.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    held_out = F.coalesce(held_out, F.lit(False))
    ngram_counts_df = _count_units(
        docs,
        held_out,
        lambda texts: _extract_byte_ngrams(Words.split(texts), depth)[0],
        "long",
    )
    ngram_log_probs_df = materialize(score_ngrams(ngram_counts_df, depth))

    vocabulary_df = _count_units(
        docs, held_out, lambda texts: Words.split(texts).strings(), "binary"
    )
    end_token_count = docs.where(~held_out).count()
    word_count, distinct_words = vocabulary_df.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    train_tokens = (word_count or 0) + end_token_count
    distinct_tokens = distinct_words + (end_token_count > 0)

    def unigram_log_prob(count: Column) -> Column:
        return F.log10(
            (count + smoothing) / (train_tokens + smoothing * (distinct_tokens + 1))
        )

    word_log_probs_df = vocabulary_df.withColumn(
        "log10", unigram_log_prob(F.col("count"))
    )
    word_head = _build_head_lookup(
        word_log_probs_df, head_size, lambda units: Words.split(units).hashes()
    )
    heads_bc = docs.sparkSession.sparkContext.broadcast(
        (
            word_head,
            _build_head_lookup(ngram_log_probs_df, head_size, pa.Array.to_numpy),
        )
    )

    def score_batch(texts: pa.Array) -> Sequence:
        words = Words.split(texts)
        byte_ngrams, offsets = _extract_byte_ngrams(words, depth)
        word_scores = _score_head_units(
            words.strings(), words.hashes(), words.bounds, heads_bc.value[0]
        )
        return word_scores, _score_head_units(
            byte_ngrams, byte_ngrams.to_numpy(), offsets, heads_bc.value[1]
        )

    format_struct = (
        "struct<units long, log10 double, known long, rest array<{}>>".format
    )
    schema = f"words {format_struct('binary')}, grams {format_struct('long')}"
    passthrough_cols = ["doc_id", held_out.alias("held_out")]
    head_scores_df = map_texts(docs, score_batch, schema, passthrough_cols)
    head_scores_df = materialize(
        head_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    totals_df = _sum_model_scores(head_scores_df, "words", word_log_probs_df).join(
        _sum_model_scores(head_scores_df, "grams", ngram_log_probs_df), "row"
    )
    return head_scores_df.join(totals_df, "row").select(
        "doc_id",
        "held_out",
        (F.col("words.units") + 1).alias("n_tokens"),
        (F.col("all_words.known") + int(end_token_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("all_words.log10") + unigram_log_prob(F.lit(end_token_count))).alias(
            "base_score"
        ),
        F.col("all_grams.log10").alias("score"),
        (-F.col("all_grams.log10") / np.log10(2).item() / F.col("grams.units")).alias(
            "bits_per_byte"
        ),
    )
