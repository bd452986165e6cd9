import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scopeline.llm import blocks
from scopeline.llm.arrays import concat_ranges, segment_sum
from scopeline.llm.blocks import (
    ARROW_BATCH_BYTES,
    MEGABYTE,
    map_partitions,
    map_texts,
    count_units_per_partition,
    rebatch_by_bytes,
    rebatch_by_key,
)
from scopeline.llm.corpus import in_fold
from scopeline.llm.words import (
    ASCII_PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    Words,
)
from tests.llm.samples import make_documents
from tests.support import make_df, collect_tuples

TEXTS = st.lists(st.text("aZ9é\0 \n\x1c.😀", max_size=30), min_size=1, max_size=6)


@pytest.mark.parametrize(
    "folding, pattern",
    [
        (WHITESPACE_SPLIT_TABLE, rb"[^ \t-\r]+"),
        (ASCII_PUNCTUATION_SPLIT_TABLE, rb"[0-9a-z\x80-\xff]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_word_splitting_and_hashing(folding, pattern, texts):
    words = Words.split(pa.array(["skipped", *texts])[1:], folding)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert strings == [word for text in expected for word in text]
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


def test_array_helpers_handle_empty_segments():
    assert segment_sum(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 1])).tolist() == [5, 6, 2]


def test_rebatch_by_bytes_bounds_batch_size_and_preserves_rows():
    texts = ["x" * size for size in (0, 900, 10, 5000, 0, 0, 700, 700, 3)]
    batches = [
        pa.record_batch({"text": texts[:3]}),
        pa.record_batch({"text": texts[3:]}),
    ]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 1000)]
    assert [text for batch in rebatched for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) < 1000 for batch in rebatched)


@pytest.mark.parametrize("chosen, limit", [(None, MEGABYTE), ("3m", 3 * MEGABYTE)])
def test_arrow_batch_size_uses_default_or_session_override(spark, chosen, limit):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES, chosen)
    texts_df = session.range(800, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    batch_sizes_df = map_partitions(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "rows long"
    )
    sizes = [row_count for (row_count,) in batch_sizes_df.collect()]
    assert sum(sizes) == 800
    assert max(sizes) == pytest.approx(limit / 10_000, abs=2)


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]


def test_partial_counts_are_preserved_when_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_TALLY_KEYS", 2)
    docs = make_documents(spark, ["a b a", "b c", None, "a d"], partitions=1)
    partial_counts_df = count_units_per_partition(
        docs, F.col("doc_id") % 2, lambda texts: Words.split(texts).strings(), "string"
    )
    totals_df = partial_counts_df.groupBy("label", "unit").sum("n")
    assert sorted(collect_tuples(totals_df)) == [
        (0, "a", 2),
        (0, "b", 1),
        (1, "a", 1),
        (1, "b", 1),
        (1, "c", 1),
        (1, "d", 1),
    ]


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert collect_tuples(
        map_texts(docs, lambda texts: [texts.to_pylist()], "seen string")
    ) == [(0, "a�b")]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids_df = make_df(spark, "doc_id bigint", [(0,), (1,), (None,)])
    # The CRC-32 of "0" is 4108050209, and that of "1" is 2212294583.
    assert collect_tuples(ids_df.select(in_fold(10, 9))) == [
        (True,),
        (False,),
        (False,),
    ]
