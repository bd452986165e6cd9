import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopeline.llm.decontamination import (
    remove_overlaps,
    drop_contaminated,
    find_overlaps,
)
from scopeline.llm.fm_index import FmIndex, suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    collect_retained_documents,
)
from tests.support import make_df, collect_tuples

SYMBOLS = st.lists(st.integers(1, 5), max_size=200)


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@settings(deadline=None)
@given(SYMBOLS, st.sampled_from([1, 2**28]))
def test_suffixes_are_sorted(symbols, scale):
    text = [*symbols, 0]
    assert suffix_array(np.array(text) * scale).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 4))
def test_fm_index_finds_all_occurrences(symbols, length):
    text = [*symbols, 1, 2, 3, 4, 5]
    patterns = np.random.default_rng(0).integers(1, 6, (30, length))
    windows = list(
        enumerate(text[start : start + length] for start in range(len(text)))
    )
    expected = [
        (n, start)
        for n, pattern in enumerate(patterns.tolist())
        for start, window in windows
        if window == pattern
    ]
    assert (
        sorted(zip(*FmIndex(np.array(text)).occurrences(patterns), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 1, "benchmark_block_bytes": 150}],
    ids=["whole", "in_blocks"],
)
def test_overlaps_match_brute_force(spark, options):
    rng = random.Random(12)

    def random_text(count):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(count)
        )

    def split_words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    items = [(n, random_text(rng.randint(3, 9))) for n in range(5, 17)]
    items += [
        (5, random_text(6)),
        (None, random_text(4)),
        (20, None),
        (21, "..."),
        (22, "two one"),
        (22, "two one"),
        (23, "x"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randrange(60)) for _ in range(60))]
    overlaps = collect_sorted_by_id(
        find_overlaps(
            make_documents(spark, texts),
            make_benchmark(spark, items),
            window=4,
            **options
        )
    )
    for words, row in zip(map(split_words, texts), overlaps, strict=True):
        hit_positions, item_ids = set(), set()
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items if split_words(text)
        ):
            width = min(4, len(item_words))
            ngrams = {
                tuple(item_words[start : start + width])
                for start in range(len(item_words) - width + 1)
            }
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + width]) in ngrams
            ):
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == sorted(hit_positions)
        assert len(row.spans) == sum(
            pos - 1 not in hit_positions for pos in hit_positions
        )


def test_overlap_requires_ten_words_within_one_document(spark):
    docs = (
        make_documents(
            spark, ["1 2 3 4 5 6 7 8 9", "10 11", "0 2 3 4 5 6 7 8 9 10 11 0"]
        )
        .coalesce(1)
        .sort("doc_id")
    )
    overlaps = find_overlaps(
        docs.coalesce(1), make_benchmark(spark, [(1, "1 2 3 4 5 6 7 8 9 10 11")])
    )
    assert sorted(collect_tuples(overlaps, "doc_id", "n_hit")) == [
        (0, 0),
        (1, 0),
        (2, 10),
    ]


def test_drop_contaminated_and_remove_overlaps(spark):
    contaminated = "Één: Red fox! Blue sky; red FOX, red fox."
    docs = make_documents_with_conflicts(
        spark,
        [
            (1, contaminated),
            (1, contaminated),
            (2, None),
            (3, "a red hen"),
            (None, "red fox"),
        ],
    )
    benchmark = make_benchmark(spark, [(1, "red fox")])
    assert collect_retained_documents(drop_contaminated(docs, benchmark)) == [
        (2, None),
        (3, "a red hen"),
    ]
    cleaned = "Één: ! Blue sky; ."
    assert collect_retained_documents(remove_overlaps(docs, benchmark)) == [
        (1, cleaned),
        (1, cleaned),
        (2, None),
        (3, "a red hen"),
        (None, ""),
    ]
    assert collect_retained_documents(
        drop_contaminated(docs, make_benchmark(spark, []))
    ) == collect_retained_documents(docs)
