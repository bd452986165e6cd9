"""Exact token counting with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because the BPE merges may not produce it.
Each entry is therefore encoded once before the job. Pre-tokens verified to be a single token are
counted by lookup, and only the remaining distinct pre-tokens in each block go through BPE.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.llm.arrays import segment_sum
from scopeline.llm.blocks import (
    MEGABYTE,
    map_partitions,
    rebatch_by_bytes,
    sanitize_text,
)
from scopeline.llm.vocabularies import TokenizerFile, Vocabulary


def single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    strings = pa.array(vocabulary.strings(), pa.large_binary()).unique()
    _, offsets = vocabulary.encode(strings)
    return strings.filter(np.diff(offsets) == 1)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, block_bytes: int = 16 * MEGABYTE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens counted by lookup) for each row.

    No special tokens are added, and nothing is truncated. All counts are 0 for null or empty text.
    """
    single_tokens = single_token_strings(tokenizer.load())

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = None
        for block in rebatch_by_bytes(batches, block_bytes):
            vocabulary = vocabulary or tokenizer.load()
            pre_tokens, offsets = vocabulary.pre_tokens(block["text"])
            is_single_token = pc.is_in(pre_tokens.dictionary, single_tokens).to_numpy(
                zero_copy_only=False
            )
            counts = np.ones(len(is_single_token), np.int32)
            counts[~is_single_token] = np.diff(
                vocabulary.encode(pre_tokens.dictionary.filter(~is_single_token))[1]
            )
            totals = (
                segment_sum(values[pre_tokens.indices.to_numpy()], offsets)
                for values in (counts, is_single_token)
            )
            yield [block["doc_id"], pc.binary_length(block["text"]), *totals]

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_partitions(
        texts,
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_whole long",
    )
