import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scopeline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from scopeline.llm.queries import read_corpus
from scopeline.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    Traits,
    apply_labelling_functions,
    estimate_accuracies,
    posterior,
)
from scopeline.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    collect_retained_documents,
)

# Synthetic examples: one high-quality text and several deliberately low-quality ones.
PROSE = "The river rose in the night. By morning the lower road was closed, and the ferry had stopped."
JUNK = [
    "buy " * 60,
    "BUY!! NOW!! CHEAP!! DEALS!! HERE!! TODAY!!",
    "win$$$ big### cash*** now%%% fast&&& easy$$$",
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Fit a quality model on the documents that have no manual label."""
    docs, labels = (
        read_corpus(spark, sample_dir, table) for table in ("documents", "labels")
    )
    return fit_quality_model(docs.join(labels, "doc_id", "left_anti"))


def test_estimates_accuracies_from_vote_agreement():
    rng = np.random.default_rng(14)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((len(true_labels), 5)) < true_accuracies, true_labels, -true_labels
    ) * (rng.random((len(true_labels), 5)) < 0.7)
    accuracies = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)
    model_preds = posterior(votes, accuracies) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (true_labels[:, 0] > 0))
        > np.mean(majority_preds == (true_labels[:, 0] > 0)) + 0.03
    )


def test_labelling_functions_vote_only_on_matching_texts():
    words = Words.split(pa.array([PROSE, JUNK[0], JUNK[2]]))
    voting_functions = [
        np.array(list(LABELLING_FUNCTIONS))[row != 0].tolist()
        for row in apply_labelling_functions(Traits.of(words, words.hashes()))
    ]
    assert voting_functions == [
        ["plain_prose", "flowing_words", "sentences"],
        ["stutter", "repetition"],
        ["symbol_noise", "broken_words"],
    ]


def test_predictions_match_held_out_labels(spark, sample_dir, model):
    docs, labels = (
        read_corpus(spark, sample_dir, table) for table in ("documents", "labels")
    )
    predictions = score_quality(docs, model).join(labels, "doc_id")
    retention_by_label = dict(
        predictions.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.97 and retention_by_label[0] < 0.1


def test_scores_edge_case_texts(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, PROSE, *JUNK])
    scores = collect_sorted_by_id(
        score_quality(docs, fit_quality_model(docs, sample_rows=10))
    )
    assert [(row.score, row.kept) for row in scores[:3]] == [(0.0, False)] * 3
    assert len(scores) == docs.count() and all(
        0 <= row.score <= 1 and 0 <= row.weak_label <= 1 for row in scores
    )


def test_drop_low_quality_preserves_high_quality_rows(spark, model):
    docs = make_documents_with_conflicts(
        spark,
        [(1, PROSE), (1, PROSE), (None, PROSE), (2, None), *enumerate(JUNK, start=3)],
    )
    assert collect_retained_documents(drop_low_quality(docs, model)) == [
        (1, PROSE),
        (1, PROSE),
        (None, PROSE),
    ]
