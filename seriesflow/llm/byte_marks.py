"""Rank and select queries over unit boundaries in UTF-8 text, processed eight bytes at a time.

The text is viewed as 64-bit words, and SWAR (SIMD within a register) arithmetic sets the high bit
of every byte that ends a unit. A prefix sum of per-word population counts then gives the number of
units ending before any byte (rank) and the word in which any unit ends (select). See Vigna (2008).
"""

from __future__ import annotations

import numpy as np

from seriesflow.llm.batches import sizes_to_offsets

_ONES = np.uint64(0x0101_0101_0101_0101)
_HIGH_BITS = _ONES << 7
_LOW_BITS = ~_HIGH_BITS


def to_uint64_words(data: bytes) -> np.ndarray:
    """Convert `data` to little-endian 64-bit words, padded so offset `len(data)` is in bounds."""
    return np.frombuffer(data + bytes(8 - len(data) % 8), "<u8")


def _byte_eq_mask(words: np.ndarray, character: str) -> np.ndarray:
    diff_bits = words ^ _ONES * ord(character)
    # The addition sets a byte's high bit if any low bit is set, and never carries across bytes.
    return ~((diff_bits & _LOW_BITS) + _LOW_BITS | diff_bits) & _HIGH_BITS


def _byte_ge_mask(words: np.ndarray, threshold: int) -> np.ndarray:
    return ((words & _LOW_BITS) + _ONES * (0x80 - threshold) | words) & _HIGH_BITS


def _next_bytes(words: np.ndarray) -> np.ndarray:
    """Shift the array so that each byte position holds the following byte."""
    shifted = words >> 8
    shifted[:-1] |= words[1:] << 56
    return shifted


def line_ends(words: np.ndarray) -> np.ndarray:
    """Return a high-bit mask marking each line feed."""
    return _byte_eq_mask(words, "\n")


def word_ends(words: np.ndarray) -> np.ndarray:
    """Return a high-bit mask marking the last byte of each run of ASCII whitespace."""
    control_mask = _byte_ge_mask(words, ord("\t")) & ~_byte_ge_mask(
        words, ord("\r") + 1
    )
    whitespace_mask = _byte_eq_mask(words, " ") | control_mask
    return whitespace_mask & ~_next_bytes(whitespace_mask)


def character_ends(words: np.ndarray) -> np.ndarray:
    """Return a high-bit mask marking each byte not followed by a continuation byte (10xxxxxx)."""
    next_bytes = _next_bytes(words)
    return (~next_bytes | next_bytes << 1) & _HIGH_BITS


class UnitBoundaries:
    """Rank/select index of unit boundaries in concatenated texts.

    A unit ends at each byte marked in the mask and at the last byte of each text.
    """

    def __init__(self, end_mask: np.ndarray, text_offsets: np.ndarray) -> None:
        self._words = end_mask.astype("<u8")
        self._words.view(np.uint8)[text_offsets[text_offsets > 0] - 1] = 0x80
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def count_before(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of complete units before each byte offset (rank)."""
        word_idx, byte_idx = np.divmod(offsets, 8)
        prefix_mask = (1 << 8 * byte_idx.astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )

    def place_after(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset just past the first n units, for each n in `counts` (select)."""
        word_idx = np.maximum(self._before.searchsorted(counts) - 1, 0)
        target_rank = (counts - self._before[word_idx]).astype(np.uint64)
        # Each byte of the product holds the inclusive prefix count of marked bytes. Its high bit
        # stays set after the subtraction only if that count is at least the target rank.
        prefix_counts = (self._words[word_idx] >> 7) * _ONES
        byte_idx = np.bitwise_count(
            ~((prefix_counts | _HIGH_BITS) - target_rank * _ONES) & _HIGH_BITS
        )
        return np.where(counts > 0, 8 * word_idx + byte_idx + 1, 0)
