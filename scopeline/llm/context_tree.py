"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), trained on n-gram counts.

A byte is modelled as eight binary decisions, and each bit prefix has a context tree over the preceding bytes.
Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's probabilities.
This mixes all depths, weighting each by how well it explains the training counts.

N-grams are packed into integers: the most significant byte is the target, followed by its context
from the nearest byte to the farthest. Subtrees below two context bytes are independent and are
processed in parallel; each has at most 2 ** 24 n-grams regardless of corpus size. Only the top tree
above them, with 2 ** 16 bigrams, is collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.llm.arrays import run_starts
from scopeline.llm.blocks import map_partitions, rebatch_by_key

DEPTHS = range(2, 5)

_BITS = range(8)
_TOP_TREE_DEPTH = 2
_SMALL_LOG_GAMMAS = np.array(
    [math.lgamma(max(twice_x, 1) / 2) for twice_x in range(256)]
)


def _log_gamma(twice_x: np.ndarray) -> np.ndarray:
    """Compute log-gamma at ``twice_x / 2``, using a lookup table for small values and Stirling's series otherwise."""
    values = _SMALL_LOG_GAMMAS.take(twice_x, mode="clip")
    large_idx = np.flatnonzero(twice_x >= len(_SMALL_LOG_GAMMAS))
    x = twice_x[large_idx] / 2
    values[large_idx] = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(math.tau) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return values


def _log_kt(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence of ``total`` bits, of which ``ones`` are set."""
    return (
        _log_gamma(2 * ones + 1)
        + _log_gamma(2 * (total - ones) + 1)
        - _log_gamma(2 * total + 2)
        - math.log(math.pi)
    )


def _sweep_depths(
    ngrams: np.ndarray,
    counts: np.ndarray,
    bit: int,
    depths: range,
    evidence: np.ndarray | None = None,
) -> np.ndarray:
    """Apply context-tree weighting to one ``bit`` of each n-gram's target byte, bottom-up over ``depths``.

    Returns three rows: partial probability, residual weight and log evidence. The bit's probability is the
    partial probability plus the residual weight times the prediction from deeper nodes. Summing the evidence
    over a node's n-grams gives its weighted log probability. Without ``evidence`` from deeper levels, the
    deepest nodes are treated as leaves.
    """
    context_bits = 8 * depths[-1]
    keys = (ngrams >> context_bits + 8 - bit) << context_bits | ngrams & (
        1 << context_bits
    ) - 1
    order = np.argsort(keys)
    keys = keys[order]
    counts = counts[order]
    is_set = ngrams[order] >> context_bits + 7 - bit & 1
    child_evidence = None if evidence is None else evidence[order]
    partial_prob = np.zeros(len(keys))
    residual_weight = np.ones(len(keys))
    for level in range(len(depths)):
        is_node_start = run_starts(keys >> 8 * level)
        node_starts = np.flatnonzero(is_node_start)
        node_idx = np.cumsum(is_node_start) - 1
        ones = np.add.reduceat(counts * is_set, node_starts)
        total = np.add.reduceat(counts, node_starts)
        log_prob, stop_prob = _log_kt(ones, total), 1.0
        if child_evidence is not None:
            log_sum = np.logaddexp(
                log_prob, np.add.reduceat(child_evidence, node_starts)
            )
            log_prob, stop_prob = (
                log_sum - math.log(2),
                np.exp(log_prob - log_sum)[node_idx],
            )
        estimate = (
            np.where(is_set, ones[node_idx], (total - ones)[node_idx]) + 0.5
        ) / (total[node_idx] + 1)
        partial_prob = stop_prob * estimate + (1 - stop_prob) * partial_prob
        residual_weight = (1 - stop_prob) * residual_weight
        child_evidence = np.zeros(len(keys))
        child_evidence[node_starts] = log_prob
    result = np.empty((3, len(keys)))
    result[:, order] = partial_prob, residual_weight, child_evidence
    return result


def _sweep_top_tree(subtrees: DataFrame, depths: range) -> np.ndarray:
    """Return the top tree's partial probability and residual weight for each bit and byte bigram."""

    def aggregate_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "subtree"):
            ngrams, counts = batch["unit"].to_numpy(), batch["count"].to_numpy()
            bigrams, bigram_idx = np.unique(
                ngrams >> 8 * (depths[-1] - 1), return_inverse=True
            )
            evidence_sums = (
                np.bincount(bigram_idx, _sweep_depths(ngrams, counts, bit, depths)[2])
                for bit in _BITS
            )
            yield [
                bigrams,
                np.bincount(bigram_idx, counts).astype(np.int64),
                *evidence_sums,
            ]

    evidence_cols = [f"evidence{bit}" for bit in _BITS]
    partial_sums = map_partitions(
        subtrees,
        aggregate_subtrees,
        f"cell long, count long, {' double, '.join(evidence_cols)} double",
    )
    totals = partial_sums.groupBy("cell").sum("count", *evidence_cols).toArrow()
    bigrams, counts, *evidence = (column.to_numpy() for column in totals.columns)
    top_tree = np.zeros((len(_BITS), 2, 1 << 16))
    for bit in _BITS:
        top_tree[bit][:, bigrams] = _sweep_depths(
            bigrams, counts, bit, range(_TOP_TREE_DEPTH), evidence[bit]
        )[:2]
    return top_tree


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10``, the log probability of each n-gram's target byte given ``depth`` bytes of context.

    ``ngrams`` is a materialized table of distinct n-grams in ``unit``, with their training ``count``
    (which may be 0) and their ``uses``.
    """
    depths = range(_TOP_TREE_DEPTH, depth + 1)
    subtree_key = F.shiftright("unit", 8 * (depth - _TOP_TREE_DEPTH)).bitwiseAND(0xFFFF)
    subtrees = (
        ngrams.withColumn("subtree", subtree_key)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )
    top_tree_broadcast = ngrams.sparkSession.sparkContext.broadcast(
        _sweep_top_tree(subtrees, depths)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "subtree"):
            units = batch["unit"].to_numpy()
            counts = batch["count"].to_numpy()
            probability = np.ones(len(units))
            for bit in _BITS:
                partial_prob, residual_weight = top_tree_broadcast.value[bit][
                    :, units >> 8 * (depth - 1)
                ]
                probability *= (
                    partial_prob
                    + residual_weight * _sweep_depths(units, counts, bit, depths)[0]
                )
            yield [units, counts, batch["uses"], np.log10(probability)]

    return map_partitions(
        subtrees, score_partition, "unit long, count long, uses long, log10 double"
    )
