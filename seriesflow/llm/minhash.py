"""Compute word shingle sets and their MinHash signatures for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from seriesflow.llm.batches import (
    LOWERCASE_TABLE,
    Words,
    sizes_to_offsets,
    lists,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)

SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, sketch binary"
)
MAX_COORDINATES = 256


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    A text with at least one word but fewer than `size` yields a single shingle.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    padded_offsets = words.bounds + (size - 1) * np.arange(len(words.bounds))
    padded_hashes = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        shingles = _splitmix64_finalize(
            shingles + padded_hashes[shift : shift + padded_offsets[-1]]
        )

    shingles = shingles[concat_ranges(padded_offsets[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def shingle_lists(texts: pa.Array, size: int) -> pa.ListArray:
    """Return each text's distinct shingle hashes as an Arrow list array."""
    shingles, offsets = shingle_sets(Words.split(texts, LOWERCASE_TABLE), size)
    return lists(offsets, shingles.view(np.int64))


def sign(texts: pa.Array, size: int, n_coordinates: int) -> pa.StructArray:
    """Compute each text's shingle count, 128-bit set `digest`, MinHash `signature` and `sketch`.

    Each signature entry packs a coordinate-value pair into one integer: the minimum hash, with the
    coordinate in its lowest byte. The sketch keeps one byte of each value, so two sketches match
    wherever the signatures do, and possibly elsewhere.
    """
    shingles, offsets = shingle_sets(Words.split(texts, LOWERCASE_TABLE), size)
    counts = np.diff(offsets)
    coordinates = np.arange(n_coordinates, dtype=np.uint64)
    min_hashes = np.zeros((len(texts), n_coordinates), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(_splitmix64_finalize(coordinates + 1) | 1):
        np.multiply(shingles, multiplier, out=permuted)
        min_hashes[counts > 0, coordinate] = (
            np.minimum.reduceat(permuted, offsets[:-1][counts > 0]) >> 8
        )
    entries = (min_hashes << 8 | coordinates).view(np.int64).ravel()
    return make_struct_array(
        n_shingles=counts,
        digest=pa.array(
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ),
        signature=lists(n_coordinates * np.arange(len(offsets)), entries),
        sketch=pa.array(row.tobytes() for row in min_hashes.astype(np.uint8)),
    )
