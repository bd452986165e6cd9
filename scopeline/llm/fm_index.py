"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard.

Search and locate queries are vectorized with NumPy across all phrases and occurrences.
"""

import numpy as np

from scopeline.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)

# Suffix array sampling interval, in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 16


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    When a key and its index fit in one int64, sorting the packed values is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``symbols`` must end in a unique 0 sentinel."""
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    suffixes = np.empty(size, np.int64)
    tied = np.arange(size)
    rows = np.arange(size)
    prefix_length, base = 1, int(ranks.max()) + 1
    while len(tied):
        keys, order = _sort_with_indices(
            ranks[tied] * base + ranks.take(tied + prefix_length, mode="clip")
        )
        suffixes[rows] = tied = tied[order]
        is_run_start = run_starts(keys)
        ranks[tied] = np.maximum.accumulate(rows * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied, rows = tied[still_tied], rows[still_tied]
        prefix_length, base = prefix_length * 2, size
    return suffixes


class _RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        bit_offsets = (positions & 63).astype(np.uint64)
        words = self._words[word_indices]
        shifted = words >> bit_offsets
        return (shifted & 1).astype(bool), self._before[
            word_indices + 1
        ] - np.bitwise_count(shifted)


class _WaveletTree:
    """A wavelet tree in the wavelet matrix layout (Claude and Navarro), least significant bit first.

    The leaves are the symbols in stable sorted order. A position's leaf index is therefore the symbol's
    rank at that position plus the number of smaller symbols, which is the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``positions`` for ``symbols``, defaulting to the symbols stored there."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.read(positions)
            goes_right = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(
                goes_right, bit_vector.zeros + ranks, positions - ranks
            )
        return positions


class FmIndex:
    """An FM-index over positive integer symbols. Stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._size = len(text)
        self._preceding = _WaveletTree(text[suffixes - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match. Each phrase is one row of symbols."""
        active_ids = np.arange(len(phrases))
        intervals = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            intervals = self._preceding.descend(intervals, phrases[active_ids, column])
            has_match = intervals[0] < intervals[1]
            active_ids = active_ids[has_match]
            intervals = intervals[:, has_match]
            if not len(active_ids):
                break
        counts = intervals[1] - intervals[0]
        return active_ids[segment_ids(sizes_to_offsets(counts))], self._locate(
            concat_ranges(intervals[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sample is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            rows = self._preceding.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
