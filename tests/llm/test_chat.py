"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scopeline.llm.chat import audit_chats, format_chats
from scopeline.llm.chat_grammar import (
    CLOSE,
    OPEN,
    ChatSyntaxError,
    parse,
    render,
    unescape,
)
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, assert_scalable, make_df, collect_tuples

ADVERSARIAL_FRAGMENTS = [
    OPEN,
    CLOSE,
    "<",
    "\\",
    "|im_end|>",
    "|im_start|>",
    "\n",
    "%0A",
    "%",
    "assistant",
    "é😀",
    " ",
]
STRINGS = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map("".join)


def make_conversations(spark, rows):
    return make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)


@settings(max_examples=500)
@given(st.lists(st.tuples(STRINGS, STRINGS), max_size=4))
def test_render_parse_round_trip(turns):
    chat, rendered_turns = render(turns)
    assert [(turn.role, turn.text) for turn in parse(chat)] == turns
    assert [unescape(chat[turn.start : turn.end]) for turn in rendered_turns] == [
        text for _, text in turns
    ]
    assert chat.count(OPEN) == chat.count(CLOSE) == len(turns)


@pytest.mark.parametrize(
    "chat",
    [
        "hello",
        f"{OPEN}user\nhi",
        f"{OPEN}user{CLOSE}\n",
        f"{OPEN}user\nhi{CLOSE}",
        f"{OPEN}a\n{OPEN}{CLOSE}\n",
    ],
)
def test_parse_rejects_malformed_chats(chat):
    with pytest.raises(ChatSyntaxError):
        parse(chat)


def test_only_conflicting_content_is_escaped(spark):
    turns = make_conversations(
        spark, [(1, 1, "assistant", f"a{CLOSE}"), (1, 0, "user", "1 < 2 \\ 50%")]
    )
    ((text, spans),) = collect_tuples(format_chats(turns), "text", "loss_spans")
    assert (
        text
        == "<|im_start|>user\n1 < 2 \\ 50%<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["a<\\|im_end|>"]


@pytest.mark.parametrize("part_bytes", [10**7, 2000], ids=["whole", "cut"])
def test_formatted_chats_match_source_turns(spark, part_bytes):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=6)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "odd\nrole"]
    conv_ids = [0] * 20 + [None, *range(20)]
    turn_numbers = [None, *range(9)]
    rows = [(*map(rng.choice, (conv_ids, turn_numbers, roles)), text) for text in texts]
    rows += rows[-30:]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )

    conflicting_columns = dict.fromkeys(
        ["part", "whole", "size", "reached", "turns"], F.lit("extra")
    )
    chats = format_chats(
        make_conversations(spark, rows).withColumns(conflicting_columns),
        part_bytes=part_bytes,
    )
    assert_scalable(chats)
    assert (chats.filter("conv_id = 0").count() > 5) == (part_bytes == 2000)
    assert_same_rows(audit_chats(chats).drop("formatted_chars"), expected)


def test_empty_input_returns_no_chats(spark):
    assert audit_chats(format_chats(make_conversations(spark, []))).collect() == []
