"""Vectorised tokenisation of a batch of texts, without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scopeline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_windows,
    flatten_strings,
    splitmix64,
    concat_ranges,
    segment_sum,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps ``separators`` to spaces."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
ASCII_PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def wrap_strings(
    strings: pa.Array, prefix: bytes, suffix: bytes
) -> pa.LargeBinaryArray:
    """Add ``prefix`` and ``suffix`` to each string."""
    prefix, suffix = (pa.scalar(affix, pa.large_binary()) for affix in (prefix, suffix))
    return pc.binary_join_element_wise(prefix, suffix, strings.cast(pa.large_binary()))


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word i is ``folded[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets.

    ``raw`` holds the same bytes before normalisation, and ``text_starts`` the byte offset of each text.
    """

    raw: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        raw, text_offsets = flatten_strings(wrap_strings(texts, b" ", b""))
        folded = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = folded != SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            raw,
            folded,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            text_offsets[:-1] + 1,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.LargeBinaryArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.folded))
        return to_binary_array(self.folded, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        windows = byte_windows(self.folded)
        lengths = self.ends - self.starts

        def read_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return windows[positions] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")

        hashes = splitmix64(read_chunks(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = read_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += segment_sum(
            splitmix64(tail_chunks ^ splitmix64(offsets)), sizes_to_offsets(tail_counts)
        )
        return hashes
