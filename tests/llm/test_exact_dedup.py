import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from scopeline.llm.exact_dedup import (
    Directory,
    build_index,
    drop_exact_duplicates,
    exact_duplicate_groups,
    read_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_with_conflicts,
    make_documents,
    collect_retained_documents,
)
from tests.support import large_input_settings, assert_same_rows, collect_tuples


def test_splits_only_buckets_over_capacity():
    directory = Directory.grown(np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=8)
    assert directory.depth == 3
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert Directory.grown(np.ones(8), capacity=8).buckets.tolist() == [0]


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 500}, {"key_bits": 2}],
    ids=["plain", "deep", "colliding"],
)
def test_groups_match_brute_force(spark, options):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x ",
        "é",
        "é",
        *(f"text {rng.randrange(60)}" for _ in range(200)),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode()].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], hashlib.sha256(text).digest())
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert sorted(
        collect_tuples(
            exact_duplicate_groups(make_documents(spark, texts), **options).drop(
                "text_hash"
            )
        )
    ) == sorted(expected)


def test_hot_key_writes_one_bucket_entry_per_task(spark, tmp_path):
    build_index(
        make_documents(spark, ["hot"] * 3000 + list(map(str, range(50))), partitions=4),
        str(tmp_path),
    )
    pages = spark.read.parquet(f"{tmp_path}/pages").selectExpr(
        "*", "_metadata.file_name"
    )
    assert pages.filter("bucket >= 0 AND group_size = 3000").count() == 4
    assert (
        max(count for _, count in collect_tuples(pages.groupBy("file_name").count()))
        < 1000
    )
    assert read_groups(spark, str(tmp_path)).filter("keep_id = 2999").count() == 3000


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (2, "d"),
        (3, "d"),
        (4, None),
    ]
    docs = make_documents_with_conflicts(spark, rows)
    assert_same_rows(
        collect_tuples(exact_duplicate_groups(docs), "doc_id", "keep_id", "group_size"),
        [
            (1, 1, 3),
            (1, 1, 3),
            (None, 1, 3),
            *[(None, None, 2)] * 2,
            (2, 2, 1),
            (2, 3, 2),
            (3, 3, 2),
            (4, 4, 1),
        ],
    )
    expected = [(1, "a"), (2, "c"), (3, "d"), (4, None), (None, "b")]
    assert collect_retained_documents(drop_exact_duplicates(docs)) == expected
    with large_input_settings(spark, rows_per_task=1):
        assert collect_retained_documents(drop_exact_duplicates(docs)) == expected
