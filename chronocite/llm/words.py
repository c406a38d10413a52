"""Tokenize a batch of texts into a flat array of 64-bit word hashes."""

from dataclasses import dataclass

import numpy as np

from chronocite.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, mix, concat_ranges

# Lookup tables that mark which byte values are word characters.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], word_char_table: bytes = NON_WHITESPACE_TABLE
    ) -> "Words":
        """Tokenize and hash ``texts``. A word's hash is the sum of its 8-byte block hashes."""
        joined = b" ".join([*texts, b" " * 8])
        starts, ends = find_word_offsets(joined, word_char_table)
        block_counts = (ends - starts + 7) >> 3
        block_offsets = concat_ranges(starts, block_counts, step=8)
        remaining = np.repeat(ends, block_counts) - block_offsets
        uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        blocks = uint64_view[block_offsets] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        sums = _prefix_sums(mix(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64))
        text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        return cls(
            np.diff(sums[counts_to_offsets(block_counts)]),
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, word_indexes: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indexes, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window in a text."""
        counts = np.maximum(self.counts() - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def grams(self, length: int) -> np.ndarray:
        """Return a polynomial hash of each ``length``-word n-gram, including those across texts."""
        num_words = len(self.hashes)
        sums = _prefix_sums(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_RATIO_64, np.uint64))
        )
        window_sums = sums[length:] - sums[:-length]
        inverse = pow(GOLDEN_RATIO_64, -1, 2**64)
        return mix(
            window_sums * np.cumprod(np.full(len(window_sums), inverse, np.uint64))
        )


def find_word_offsets(
    text: bytes, word_char_table: bytes = NON_WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    is_word_char = np.frombuffer(text.translate(word_char_table), np.bool_)
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums
