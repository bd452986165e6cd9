"""Word shingling and one-permutation MinHash signatures.

Each shingle is hashed once. The hash space is split into bins, and each bin keeps its minimum value
(Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each
copies the value of the first non-empty bin in its own random probe sequence.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from scopeline.llm.arrays import sizes_to_offsets, distinct, splitmix64, segment_ids
from scopeline.llm.words import Words

_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MinHash:
    """MinHash with banding for locality-sensitive hashing (LSH).

    Sets with Jaccard similarity s match in at least one band with probability
    ``1 - (1 - s ** band_width) ** bands``. With the defaults, the false negative rate is about
    1 in 50,000 at s = 0.75 and 1 in 8 million at s = 0.8.
    """

    shingle_words: int = 5
    bands: int = 40
    band_width: int = 5

    @property
    def bins(self) -> int:
        return self.bands * self.band_width

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = Words.split(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so its shingles do not cross into the next one.
        offsets = sizes_to_offsets(words.counts + padding)
        padded_hashes = np.zeros(offsets[-1] + padding, np.uint64)
        padded_hashes[
            np.arange(len(words.starts)) + padding * segment_ids(words.bounds)
        ] = words.hashes()
        window_hashes = np.zeros(offsets[-1], np.uint64)
        for position in range(self.shingle_words):
            window_hashes *= _MULTIPLIER
            window_hashes += padded_hashes[position : position + len(window_hashes)]
        shingles = splitmix64(window_hashes)
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(offsets[:-1], counts, strict=True)
        ]

    @cached_property
    def _bin_floors(self) -> np.ndarray:
        return np.arange(self.bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.bins
        )

    @cached_property
    def _probe_times(self) -> np.ndarray:
        """Matrix whose ``[source, bin]`` entry is the position of ``source`` in the probe sequence of ``bin``."""
        random_keys = splitmix64(np.arange(1, self.bins**2 + 1)).reshape(
            self.bins, self.bins
        )
        return random_keys.argsort(axis=0).astype(np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature (one value per bin) of a sorted, non-empty set of shingle hashes."""
        min_indices = shingles.searchsorted(self._bin_floors)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        if not is_filled.all():
            filled = is_filled.nonzero()[0]
            empty = (~is_filled).nonzero()[0]
            min_indices[empty] = min_indices[
                filled[self._probe_times[filled][:, empty].argmin(axis=0)]
            ]
        return shingles[min_indices]

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH bucket hashes, one row per set and one column per band, seeded with the band index."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(-1, self.bins)
        hashes = np.arange(self.bands, dtype=np.uint64)
        for start, end in pairwise(range(0, self.bins + 1, self.bands)):
            hashes = splitmix64(hashes + signatures[:, start:end])
        return hashes.view(np.int64)
