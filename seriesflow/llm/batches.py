"""Helpers for processing Arrow text batches within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from seriesflow.llm.frames import null_to_empty

TEXT_BATCH_BYTES = 4 << 20

# Byte translation tables, applied before tokenizing on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slabs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices totalling at most `max_size` each. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the raw bytes and value offsets of a binary array, which must not contain nulls."""
    _, offset_buffer, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices that split a binary array into batches of about `batch_bytes` each."""
    return slabs(pc.binary_length(texts).to_numpy(), batch_bytes)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: DataType | str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply `function` to batches of complete UTF-8 encoded texts, about `batch_bytes` each."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_slices(texts, batch_bytes):
                yield function(texts[batch_slice])

    return map_batches(encode_utf8(text))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    `ids` indexes into `vocabulary`, and `bounds` holds each text's offsets into `ids`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Apply a byte translation table to `texts` and tokenize on ASCII whitespace."""
        data, offsets = get_bytes_and_offsets(texts)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(translation_table))
        trimmed = pc.ascii_trim_whitespace(
            pa.StringArray.from_buffers(len(texts), *buffers)
        )
        has_words = pc.binary_length(trimmed).to_numpy() > 0
        words = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words] = words.value_lengths()
        encoded = words.flatten().view(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words in each text. `values` is indexed by vocabulary ID."""
        padded_values = np.insert(values[self.ids], self.bounds[1:], 0)
        return np.add.reduceat(
            padded_values, self.bounds[:-1] + np.arange(len(self.counts))
        )


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
