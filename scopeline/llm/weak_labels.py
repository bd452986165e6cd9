"""Heuristic labelling functions for text quality, and a label model that estimates their accuracies.

A labelling function votes good (1) or bad (-1), or abstains (0). Several measure the same property in different
ways, so expectation-maximisation can estimate their accuracies from their agreement alone.
"""

from dataclasses import dataclass

import numpy as np

from scopeline.llm.arrays import segment_ids, run_starts, segment_sum
from scopeline.llm.words import Words

GOOD, BAD = 1, -1


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_IS_UPPERCASE = _byte_class(_UPPERCASE)
_IS_LETTER = _byte_class(_UPPERCASE + _UPPERCASE.lower() + bytes(range(128, 256)))
_IS_SYMBOL = _byte_class(b"!#$%&*<=>\\^_`{|}~")
_IS_SENTENCE_END = _byte_class(b".?")


@dataclass(frozen=True)
class Traits:
    """Per-text features: the word count (``words``), fractions of non-whitespace bytes and fractions of words."""

    words: np.ndarray
    letters: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray
    opening_with_letter: np.ndarray
    ending_in_symbol: np.ndarray
    ending_sentence: np.ndarray
    echoes: np.ndarray
    fresh_pairs: np.ndarray

    @classmethod
    def of(cls, words: Words, hashes: np.ndarray) -> "Traits":
        raw = words.raw.tobytes()
        byte_offsets = np.append(words.text_starts - 1, len(words.raw))
        byte_counts = np.maximum(
            segment_sum(words.ends - words.starts, words.bounds), 1
        )
        is_letter, is_upper, is_symbol, is_sentence_end = (
            np.frombuffer(raw.translate(table), bool)
            for table in (_IS_LETTER, _IS_UPPERCASE, _IS_SYMBOL, _IS_SENTENCE_END)
        )
        prev_hashes = lag_within_text(hashes, words.bounds)
        bigrams = np.sort(
            segment_ids(words.bounds).view(np.uint64) << 40
            | (3 * hashes + prev_hashes) >> 24
        )
        last = words.ends - 1
        word_flags = (
            is_letter[words.starts],
            is_symbol[last],
            is_sentence_end[last],
            hashes == prev_hashes,
            run_starts(bigrams),
        )
        return cls(
            words.counts,
            *(
                segment_sum(flags, byte_offsets) / byte_counts
                for flags in (is_letter, is_upper, is_symbol)
            ),
            *(
                segment_sum(flags, words.bounds) / np.maximum(words.counts, 1)
                for flags in word_flags
            ),
        )


def lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous value within each text, or 0 at the start of a text."""
    lagged = np.append(np.zeros(1, values.dtype), values)
    lagged[offsets] = 0
    return lagged[:-1]


# Maps each labelling function's name to its vote and the predicate that triggers it.
LABELLING_FUNCTIONS = {
    "symbol_noise": (BAD, lambda traits: traits.symbols > 0.08),
    "broken_words": (BAD, lambda traits: traits.ending_in_symbol > 0.2),
    "few_letters": (BAD, lambda traits: (traits.letters < 0.75) & (traits.words >= 20)),
    "few_real_words": (BAD, lambda traits: traits.opening_with_letter < 0.7),
    "shouting": (BAD, lambda traits: (traits.capitals > 0.4) & (traits.words >= 3)),
    "stutter": (BAD, lambda traits: traits.echoes > 0.25),
    "repetition": (BAD, lambda traits: traits.fresh_pairs < 0.5),
    "plain_prose": (
        GOOD,
        lambda traits: (traits.letters > 0.8)
        & (traits.symbols < 0.02)
        & (traits.fresh_pairs > 0.7),
    ),
    "flowing_words": (
        GOOD,
        lambda traits: traits.opening_with_letter
        - traits.ending_in_symbol
        - traits.echoes
        > 0.8,
    ),
    "sentences": (
        GOOD,
        lambda traits: (traits.ending_sentence > 0.02)
        & (traits.ending_in_symbol < 0.1)
        & (traits.echoes < 0.1),
    ),
}


def apply_labelling_functions(traits: Traits) -> np.ndarray:
    """Return the label matrix: one row of votes per text, with columns in ``LABELLING_FUNCTIONS`` order."""
    return np.column_stack(
        [vote * predicate(traits) for vote, predicate in LABELLING_FUNCTIONS.values()]
    ).astype(np.int8)


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each text is good, assuming a uniform prior and independent labelling errors."""
    return logistic(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate accuracies by expectation-maximisation over distinct vote patterns and their counts.

    Each accuracy is initialised and smoothed with a prior of 7 correct votes out of 10. Accuracies are
    floored at 0.5, which rules out the symmetric solution with the good and bad labels swapped.
    """
    accuracies = np.full(patterns.shape[1], 0.7)
    for _ in range(1000):
        p_good = posterior(patterns, accuracies)[:, None]
        correct_votes = counts @ (
            (patterns == GOOD) * p_good + (patterns == BAD) * (1 - p_good)
        )
        previous = accuracies
        accuracies = np.clip(
            (correct_votes + 7) / (counts @ (patterns != 0) + 10), 0.5, 0.999
        )
        if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies
