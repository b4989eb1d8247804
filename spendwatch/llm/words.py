"""Tokenize batches of texts and compute 64-bit hashes of their words and word n-grams.

Words are delimited by ASCII whitespace: tab through carriage return, and space.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendwatch.llm import ragged

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The hash and byte length of each word, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, bounds = ragged.to_flat_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, bounds)
        )

    def windows(self, width: int, whole_if_short: bool = False) -> "Windows":
        """Hash every sliding window of ``width`` words.

        A shorter, non-empty text yields one window if ``whole_if_short`` is set, otherwise none.
        """
        n_words = np.diff(self.bounds)
        n_windows = np.maximum(
            n_words - width + 1, np.minimum(n_words, int(whole_if_short))
        )
        starts = ragged.concat_ranges(self.bounds[:-1], n_windows)
        text_ends = np.repeat(self.bounds[1:], n_windows)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            indices = starts + offset
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes.take(indices, mode="clip") * (indices < text_ends)
        return Windows(mix64(hashes), starts, ragged.lengths_to_bounds(n_windows))


@dataclass(frozen=True)
class Windows:
    """The hash and first word index of each window, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span by summing the hashes of its eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (lengths + 7) // 8
    offsets = 8 * ragged.concat_ranges(0, n_blocks)
    remaining = np.repeat(lengths, n_blocks) - offsets
    blocks = (
        uint64_view[np.repeat(starts, n_blocks) + offsets]
        & _LOW_BYTES[np.minimum(remaining, 8)]
    )
    block_hashes = mix64(mix64(blocks) + remaining.astype(np.uint64) * GOLDEN_GAMMA)
    return ragged.segment_sums(
        block_hashes.view(np.int64), ragged.lengths_to_bounds(n_blocks)
    ).view(np.uint64)
