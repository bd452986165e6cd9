import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopeline.llm.context_tree import score_ngrams
from scopeline.llm.lm_scoring import END, START, score_documents
from scopeline.llm.queries import read_corpus
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    random_words,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def split_words(text) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_context_bits(text, depth) -> Counter:
    """Count (bit prefix, context, next bit) occurrences, with each context ordered most recent byte first."""
    stream = START * depth + b"".join(word + b" " for word in split_words(text)) + END
    counts = Counter()
    for ngram, count in Counter(
        stream[end - depth : end + 1] for end in range(depth, len(stream))
    ).items():
        bits = f"{ngram[-1]:08b}"
        for bit_index in range(8):
            counts[bits[:bit_index], ngram[-2::-1], int(bits[bit_index])] += count
    return counts


class ReferenceContextTree:
    """Textbook context tree weighting: a bit's probability is the ratio of the root weights with and without it."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.weight = cache(self.weight)
        for (prefix, context, bit), count in sum(
            (count_context_bits(text, depth) for text in texts), Counter()
        ).items():
            for length in range(depth + 1):
                self.counts[prefix, context[:length]][bit] += count
                self.children[prefix, context[:length]].add(context[: length + 1])

    def weight(self, prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value)
            for value, count in enumerate(self.counts[prefix, node])
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == self.depth:
            return kt_log_prob
        on_path = {context[: len(node) + 1]} if context else set()
        children_log_prob = sum(
            self.weight(prefix, child)
            for child in self.children[prefix, node] - on_path
        )
        children_log_prob += sum(
            self.weight(prefix, child, context, bit) for child in on_path
        )
        return np.logaddexp(kt_log_prob, children_log_prob) - math.log(2)

    def log10(self, text):
        bit_counts = count_context_bits(text, self.depth).items()
        log_probs = (
            n * (self.weight(prefix, b"", *rest) - self.weight(prefix, b""))
            for (prefix, *rest), n in bit_counts
        )
        return sum(log_probs) / math.log(10)


@pytest.mark.parametrize("depth, head_size", [(4, 500_000), (2, 20)])
def test_scores_match_reference_implementation(spark, depth, head_size):
    rng = random.Random(11)
    vocabulary = random_words(rng, 40, "abcDé")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(40)),
        "zzz unseen",
    ]
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    tree = ReferenceContextTree(training_texts, depth)
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), END]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    scores = collect_sorted_by_id(
        score_documents(
            make_documents(spark, texts),
            F.col("doc_id") % 5 == 0,
            depth,
            head_size=head_size,
        )
    )
    for text, row in zip(texts, scores, strict=True):
        tokens = [*split_words(text), END]
        assert row[1:5] == (
            row.doc_id % 5 == 0,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert row.score == pytest.approx(tree.log10(text), rel=1e-5)


def test_next_byte_probabilities_sum_to_one(spark):
    contexts = [
        int.from_bytes(context, "little") for context in (b"abcd", b"zbcd", b"wxyz")
    ]
    training_counts = {
        (contexts[0], 101): 900,
        (contexts[0], 32): 70,
        (contexts[1], 101): 3,
    }
    ngrams = [
        (byte << 32 | context, training_counts.get((context, byte), 0), 1)
        for context in contexts
        for byte in range(256)
    ]
    log_probs = score_ngrams(
        make_df(spark, "unit bigint, count bigint, uses bigint", ngrams), depth=4
    )
    totals = log_probs.groupBy(F.col("unit") % 2**32).agg(
        F.sum(F.pow(F.lit(10.0), "log10"))
    )
    assert [total for _, total in collect_tuples(totals)] == pytest.approx([1, 1, 1])


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark, sample_dir):
    docs = read_corpus(spark, sample_dir).select("doc_id", "text")
    held_out_docs = docs.filter("doc_id % 10 = 1 AND length(text) > 200")
    reversed_docs = held_out_docs.select(-F.col("doc_id"), F.reverse("text"))
    bits_per_byte = dict(
        collect_tuples(
            score_documents(docs.union(reversed_docs), F.abs("doc_id") % 10 == 1),
            "doc_id",
            "bits_per_byte",
        )
    )
    assert (
        np.mean(
            [
                bits_per_byte[-doc_id] < bits_per_byte[doc_id]
                for doc_id in bits_per_byte
                if doc_id < 0
            ]
        )
        > 0.97
    )


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scores = score_documents(
        make_documents_with_conflicts(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        F.lit(True),
    )
    actual = collect_tuples(
        scores,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
    )
    assert_same_rows(
        actual,
        [(1, 3, 0, 0, 0.0, 8.0), (1, 3, 0, 0, 0.0, 8.0), (None, 1, 0, 0, 0.0, 8.0)],
    )
