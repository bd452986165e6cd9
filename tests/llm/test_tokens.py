import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from scopeline.llm import packing
from scopeline.llm.packing import ID_TYPE, pack_sequences, write_buckets
from scopeline.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, read_corpus
from scopeline.llm.token_counts import count_tokens, single_token_strings
from scopeline.llm.vocabularies import TokenizerFile
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    random_words,
)
from tests.support import assert_same_rows, physical_plan, collect_tuples

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [PACKING_TOKENIZER, COUNTING_TOKENIZER]
)
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "▁",
    "'s",
    "'",
    "ll",
    "the",
    "The",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "à",
    "1",
    "23",
    ".",
    ",",
    ");",
    "<|endoftext|>",
    "<",
    "|",
    "<s>",
    "<0x0A>",
    "<unk>",
    "😀",
    "漢",
    "\0",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def library_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def vocabulary_of(name):
    return TokenizerFile.read(name).load()


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    pre_tokens, text_offsets = vocabulary_of(name).pre_tokens(pa.array(texts))
    ids, id_offsets = vocabulary_of(name).encode(pre_tokens.dictionary)
    encoded = np.split(ids, id_offsets[1:-1])
    for text, indices in zip(
        texts, np.split(pre_tokens.indices.to_numpy(), text_offsets[1:-1]), strict=True
    ):
        assert [
            token_id for index in indices for token_id in encoded[index]
        ] == library_encoder(name)(text)


def test_single_token_strings_excludes_tokens_unreachable_by_merges(tmp_path):
    # "abc" can only be made from "a" and "bc", but "ab" is merged first.
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.save(str(tmp_path / "tiny.json"))
    single_tokens = single_token_strings(
        TokenizerFile.read("tiny.json", str(tmp_path)).load()
    )
    assert single_tokens.to_pylist() == [b"a", b"b", b"c", b"ab", b"bc"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.tiktoken"])
def test_unsupported_tokenizers_are_rejected(name):
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read(name)


@PARAMETRIZE_TOKENIZERS
def test_token_counts_match_reference_library(spark, sample_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "of the",
        *(text for (text,) in collect_tuples(read_corpus(spark, sample_dir), "text")),
    ]
    counts = collect_sorted_by_id(
        count_tokens(
            make_documents(spark, texts), TokenizerFile.read(name), block_bytes=300_000
        )
    )
    expected = [
        (len((text or "").encode()), len(library_encoder(name)(text or "")))
        for text in texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in counts] == expected
    assert counts[len(EDGE_CASE_TEXTS)].n_whole == 2


@pytest.mark.parametrize(
    "name, max_length", [(PACKING_TOKENIZER, 1024), (COUNTING_TOKENIZER, 16)]
)
def test_packed_sequences_reconstruct_each_document(spark, name, max_length):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        *(" ".join(random_words(rng, n)) for n in range(0, 900, 7)),
    ]
    sequences_df = pack_sequences(
        make_documents(spark, texts),
        TokenizerFile.read(name),
        7,
        max_length,
        block_bytes=50_000,
    )
    assert "Exchange" not in physical_plan(sequences_df).split("MapInArrow")[0]
    rows = sequences_df.coalesce(2).collect()
    sequences_by_doc = defaultdict(list)
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.length == 2**row.bucket <= max_length
        assert row.start == sum(
            sequence.length for sequence in sequences_by_doc[row.doc_id]
        )
        sequences_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        ids = [*library_encoder(name)(text or ""), 7]
        assert (
            np.frombuffer(
                b"".join(sequence.ids for sequence in sequences_by_doc[doc_id]), ID_TYPE
            ).tolist()
            == ids
        )
        assert {sequence.doc_tokens for sequence in sequences_by_doc[doc_id]} == {
            len(ids)
        }
        assert (
            len(sequences_by_doc[doc_id])
            == len(ids) // max_length + (len(ids) % max_length).bit_count()
        )


@PARAMETRIZE_TOKENIZERS
@pytest.mark.parametrize(
    "memo_bytes", [0, 5_000, 1 << 23], ids=["nothing", "some", "everything"]
)
def test_token_ids_do_not_depend_on_cache_size(monkeypatch, name, memo_bytes):
    monkeypatch.setattr(packing, "_MEMO_BYTES", memo_bytes)
    rng = random.Random(11)
    encoder = packing._Encoder(TokenizerFile.read(name).load())
    words = random_words(rng, 300)
    texts = [" ".join(rng.choices(words, k=count)) for count in (0, 40, 0, 200, 3, 200)]
    for text in texts * 2:
        data, _ = encoder.token_ids(pa.array([text]), 7)
        assert data.view(ID_TYPE).tolist() == [*library_encoder(name)(text), 7]


def test_buckets_are_partitioned_by_length(spark, tmp_path):
    docs = make_documents_with_conflicts(spark, [(1, "a b"), (1, "a b"), (None, None)])
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER)
    write_buckets(pack_sequences(docs, tokenizer, 0), f"{tmp_path}/packed")
    assert sorted(path.name for path in (tmp_path / "packed").glob("length=*")) == [
        "length=1",
        "length=2",
    ]
    stored = collect_tuples(
        spark.read.parquet(f"{tmp_path}/packed"), "doc_id", "start", "length"
    )
    assert_same_rows(stored, [(1, 0, 2), (1, 0, 2), (1, 2, 1), (1, 2, 1), (None, 0, 1)])
    assert_same_rows(
        collect_tuples(count_tokens(docs, tokenizer), "doc_id", "n_tokens"),
        [(1, 2), (1, 2), (None, 0)],
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(docs, tokenizer, 0, max_length=1000)
