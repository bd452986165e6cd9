import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from scopeline.llm import near_dedup
from scopeline.llm.components import connected_components
from scopeline.llm.minhash import MinHash
from scopeline.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_with_conflicts,
    make_documents,
    random_words,
    collect_retained_documents,
)
from tests.support import large_input_settings, make_df, collect_tuples


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_groups(texts) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b) > 0]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def collect_duplicate_groups(spark, texts) -> list[tuple]:
    return sorted(
        collect_tuples(
            near_duplicate_groups(make_documents(spark, texts)).drop("text_hash")
        )
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_words(rng, 1)[0]
    return words


def test_signatures_estimate_jaccard_similarity_even_for_small_sets():
    rng, minhash = random.Random(2), MinHash()
    for num_shared, num_unique in ((3, 1), (30, 10), (600, 200)):
        estimates = []
        for _ in range(150):
            words = random_words(rng, num_shared + num_unique + 4)
            shingle_sets = minhash.shingle_sets(
                pa.array([" ".join(words), " ".join(words[:-num_unique])])
            )
            estimates.append(
                np.mean(
                    minhash.signature(shingle_sets[0])
                    == minhash.signature(shingle_sets[1])
                )
            )
            assert np.equal(*minhash.buckets(shingle_sets)).any()
        assert np.mean(estimates) == pytest.approx(0.75, abs=0.02)


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    nodes = random.Random(3).sample(range(-500, 500), 200)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:198]),
        (nodes[198], nodes[199]),
    ]
    with large_input_settings(spark, rows_per_task=50):
        actual = collect_tuples(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
    assert sorted(actual) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_groups_match_brute_force_near_threshold(spark):
    rng = random.Random(4)
    corpus = [random_words(rng, 120) for _ in range(6)]
    for _ in range(250):
        corpus.append(apply_random_edits(rng, rng.choice(corpus), rng.randint(0, 5)))
    passage = random_words(rng, 60)
    corpus += [passage + random_words(rng, rng.randint(5, 30)) for _ in range(60)]
    # A Jaccard similarity of 3/4 exactly meets the threshold; 2/3 falls below it.
    edge_cases = ["a b c d e f g h", "A\tb c d e\nf g", "p q r s t u v", "p q r s t u"]
    edge_cases += ["Hi there", "hi  THERE", "É", "é"]
    texts = [*map(" ".join, corpus), *edge_cases, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)


def test_finds_edges_between_leaves_of_star_graph(spark):
    # Every text is built from shared passages, so count-based pruning removes no candidates and few pairs match.
    rng = random.Random(5)
    passages = [" ".join(random_words(rng, 40)) for _ in range(14)]
    texts = [
        " ".join(passages[n] for n in sorted(rng.sample(range(14), 8)))
        for _ in range(90)
    ]
    expected = brute_force_groups(texts)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 80
    with large_input_settings(spark, rows_per_task=1000):
        assert collect_duplicate_groups(spark, texts) == expected


@pytest.fixture
def tried(monkeypatch):
    """Record how many candidate edges each pass verifies against the full shingle sets."""
    edge_counts = []
    verify_edges = near_dedup._confirmed

    def count_and_verify(edges, *args):
        edge_counts.append(edges.count())
        return verify_edges(edges, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify)
    return edge_counts


def test_below_threshold_documents_are_not_compared_with_entire_group(spark, tried):
    # Replacements come from a small vocabulary, so copies just below the threshold share edits with other copies.
    rng = random.Random(19)
    original = random_words(rng, 150)
    texts = [" ".join(original)]
    for num_edits in [3] * 300 + [5] * 100:
        positions = rng.sample(range(4, 146), num_edits)
        texts.append(
            " ".join(
                rng.choice("abcdefgh") if n in positions else word
                for n, word in enumerate(original)
            )
        )
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)
    assert sum(tried) < 5 * len(texts)


def test_candidate_edges_scale_linearly_with_group_size(spark, tried):
    rng = random.Random(6)
    original = random_words(rng, 200)
    passage = random_words(rng, 60)
    near_duplicates = [original] + [
        apply_random_edits(rng, original, 3) for _ in range(600)
    ]
    partial_overlaps = [passage + random_words(rng, 25) for _ in range(600)]
    result = collect_duplicate_groups(
        spark, list(map(" ".join, near_duplicates + partial_overlaps))
    )
    assert [component for _, _, component, _ in result] == [0] * 601 + list(
        range(601, 1201)
    )
    assert sum(tried) < 2 * len(result)


def test_handles_null_ids_and_duplicate_rows(spark):
    text = " ".join(random_words(random.Random(7), 50))
    rows = [
        (5, text),
        (5, text),
        (None, text + " more"),
        (7, text.upper()),
        (7, "other"),
        (None, "alone"),
        (8, None),
    ]
    expected = [(5, text), (7, "other"), (8, None), (9, None), (None, "alone")]
    assert (
        collect_retained_documents(
            drop_near_duplicates(
                make_documents_with_conflicts(spark, [*rows, (9, None)])
            )
        )
        == expected
    )
