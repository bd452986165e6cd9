"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document, and their accuracies are estimated from vote
pattern counts. The posterior labels are used to train a linear model over hashed words and word
shapes, which can also score texts on which the labelling functions abstain or disagree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.llm.arrays import splitmix64, segment_ids, segment_sum
from scopeline.llm.blocks import (
    MEGABYTE,
    map_partitions,
    map_texts,
    rebatch_by_bytes,
    sanitize_text,
)
from scopeline.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    Traits,
    apply_labelling_functions,
    estimate_accuracies,
    logistic,
    posterior,
    lag_within_text,
)
from scopeline.llm.words import Words

FEATURE_BITS = 18

_SHARD_ROWS = 2_000
_STEPS, _STEP_SIZE, _PENALTY = 80, 1.0, 1e-5
# Word shape lookup table: letters and digits map to their character class; other bytes map to themselves.
_SHAPES = np.arange(256)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """The estimated accuracy of each labelling function and the weight of each hashed feature."""

    accuracies: dict[str, float]
    weights: np.ndarray


def _extract_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return three feature rows: word hash, shape hash, and whether the word repeats either of the previous two."""
    shape = np.zeros(len(hashes), np.int64)
    last_positions = words.ends - 1
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, last_positions),
        last_positions,
    ):
        shape = shape << 8 | _SHAPES[words.raw[positions]]
    prev_hashes = lag_within_text(hashes, words.bounds)
    repeats = (hashes == prev_hashes) + 2 * (
        hashes == lag_within_text(prev_hashes, words.bounds)
    )
    hashed_features = (np.stack([hashes, splitmix64(shape)]) >> 64 - FEATURE_BITS).view(
        np.int64
    )
    return np.vstack([hashed_features, repeats])


def _fit_block(
    texts: pa.Array, accuracies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit logistic regression on soft labels with AdaGrad.

    Return the observed features, their weights, and the total label confidence.
    """
    words = Words.split(texts)
    hashes = words.hashes()
    targets = posterior(apply_labelling_functions(Traits.of(words, hashes)), accuracies)
    confidence = np.abs(2 * targets - 1) * (words.counts > 0)
    flat_indices, counts = np.unique(
        segment_ids(words.bounds) << FEATURE_BITS | _extract_features(words, hashes),
        return_counts=True,
    )
    rows, features = np.divmod(flat_indices, 1 << FEATURE_BITS)
    features, columns = np.unique(features, return_inverse=True)
    values = counts / words.counts[rows]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    weights = np.zeros(len(features))
    squared_grad_sum = np.full(len(features), 1e-6)
    for _ in range(_STEPS):
        errors = (
            (logistic(segment_sum(weights[columns] * values, offsets)) - targets)
            * confidence
            / len(texts)
        )
        gradient = (
            np.bincount(columns, errors[rows] * values, len(features))
            + _PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return features, weights, confidence.sum()


def fit_quality_model(docs: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Estimate labelling function accuracies on all rows, and fit the model on about ``sample_rows`` of them.

    Rows are sampled by a hash of id and text. Each task fits a model on a random shard of the sample,
    and the weights are averaged. Only the weights and the vote patterns (at most ``2 ** n`` for ``n``
    labelling functions) are collected to the driver. For empty input, all weights are 0.
    """

    def compute_votes(texts: pa.Array) -> Sequence:
        words = Words.split(texts)
        return [
            [
                row.tobytes()
                for row in apply_labelling_functions(Traits.of(words, words.hashes()))
            ]
        ]

    pattern_counts = sorted(
        map_texts(docs, compute_votes, "votes binary", carry=[])
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.frombuffer(
        b"".join(votes for votes, _ in pattern_counts), np.int8
    ).reshape(-1, len(LABELLING_FUNCTIONS))
    counts = np.array([count for _, count in pattern_counts], float)
    accuracies = estimate_accuracies(patterns, counts)
    n_rows = max(int(counts.sum()), 1)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in rebatch_by_bytes(batches, 8 * MEGABYTE):
            features, weights, total_confidence = _fit_block(block["text"], accuracies)
            # An extra index after the features accumulates confidence, the denominator of the weighted average.
            yield [
                np.append(features, 1 << FEATURE_BITS),
                np.append(weights, 1.0) * total_confidence,
            ]

    hashed_docs = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), n_rows).alias("draw"), sanitize_text()
    )
    n_shards = math.ceil(min(n_rows, sample_rows) / _SHARD_ROWS)
    sample = hashed_docs.filter(F.col("draw") < sample_rows).repartitionById(
        n_shards, (F.col("draw") % n_shards).cast("int")
    )
    block_weights = map_partitions(
        sample.sortWithinPartitions("draw", "text"),
        fit_partition,
        "feature long, weight double",
    )
    features, sums = (
        column.to_numpy()
        for column in block_weights.groupBy("feature").sum("weight").toArrow().columns
    )
    sums = np.bincount(features, sums, (1 << FEATURE_BITS) + 1)
    return QualityModel(
        dict(zip(LABELLING_FUNCTIONS, accuracies.tolist(), strict=True)),
        sums[:-1] / (sums[-1] or 1),
    )


def _predict_quality(
    docs: DataFrame, model: QualityModel, threshold: float, passthrough: str | Column
) -> DataFrame:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    accuracies = np.array([model.accuracies[name] for name in LABELLING_FUNCTIONS])

    def score_batch(texts: pa.Array) -> Sequence:
        words = Words.split(texts)
        hashes = words.hashes()
        votes = apply_labelling_functions(Traits.of(words, hashes))
        weight_sums = segment_sum(
            weights.value[_extract_features(words, hashes)].sum(axis=0), words.bounds
        )
        scores = logistic(weight_sums / np.maximum(words.counts, 1)) * (
            words.counts > 0
        )
        return (
            scores,
            scores >= threshold,
            posterior(votes, accuracies),
            np.count_nonzero(votes, axis=1),
        )

    return map_texts(
        docs,
        score_batch,
        "score double, kept boolean, weak_label double, n_votes long",
        [passthrough],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``kept``, ``weak_label`` and ``n_votes`` for each row.

    ``kept`` is true when the score is at least ``threshold``. Text that is null or has no words scores 0.
    """
    return _predict_quality(docs, model, threshold, "doc_id")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``."""
    return (
        _predict_quality(docs, model, threshold, F.struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )
