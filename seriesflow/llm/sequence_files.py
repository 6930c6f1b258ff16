"""Read and write Arrow IPC files of fixed-length token sequences.

Each file is an uncompressed Arrow stream with a footer, so a data loader can memory-map it for
zero-copy random access to any sequence. Each row is one sequence:

    input_ids   fixed-size list of token ids; the file's last sequence is padded with 0
    mask        fixed-size list of booleans, false for padding
    doc_ids     ids of the documents that start in this sequence
    doc_starts  start offset of each of those documents within the sequence

Documents can span sequences, but not files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from seriesflow.llm.batches import sizes_to_offsets, lists

SEQUENCES_PER_BATCH = 256


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def write_sequences(
    uri: str,
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    seq_len: int,
) -> int:
    """Write documents as sequences of `seq_len` tokens and return the number of sequences.

    `token_ids` holds the concatenated documents, and `token_counts` gives the length of each.
    """
    doc_starts = sizes_to_offsets(token_counts)[:-1]
    n_sequences = -(-len(token_ids) // seq_len)
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(token_ids.dtype), seq_len),
            "mask": pa.list_(pa.bool_(), seq_len),
            "doc_ids": pa.list_(pa.int64()),
            "doc_starts": pa.list_(pa.int32()),
        }
    )
    file_system, path = _resolve_uri(uri)
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for start in range(0, n_sequences, SEQUENCES_PER_BATCH):
            seq_offsets = seq_len * np.arange(
                start, min(start + SEQUENCES_PER_BATCH, n_sequences) + 1
            )
            tokens, padded_len = (
                token_ids[seq_offsets[0] : seq_offsets[-1]],
                seq_offsets[-1] - seq_offsets[0],
            )
            doc_indices = np.searchsorted(doc_starts, seq_offsets)
            doc_slice = slice(doc_indices[0], doc_indices[-1])
            columns = [
                pa.FixedSizeListArray.from_arrays(
                    np.pad(tokens, (0, padded_len - len(tokens))), seq_len
                ),
                pa.FixedSizeListArray.from_arrays(
                    np.arange(padded_len) < len(tokens), seq_len
                ),
                lists(doc_indices - doc_indices[0], doc_ids[doc_slice]),
                lists(
                    doc_indices - doc_indices[0],
                    (doc_starts[doc_slice] % seq_len).astype(np.int32),
                ),
            ]
            writer.write_batch(pa.record_batch(columns, schema=schema))
    return n_sequences


class SequenceFile:
    """Random-access reader for a sequence file. Local files are memory-mapped."""

    def __init__(self, reader: pa.ipc.RecordBatchFileReader) -> None:
        self._reader = reader

    @classmethod
    @contextmanager
    def open(cls, uri: str) -> Iterator[SequenceFile]:
        """Open the file for the duration of a `with` block."""
        file_system, path = _resolve_uri(uri)
        with file_system.open_input_file(path) as source:
            yield cls(pa.ipc.open_file(source))

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of one sequence as zero-copy views."""
        batch_index, row = divmod(index, SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["mask"][row].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document ids, all non-padding token ids, and the document boundary offsets."""
        batch = self._reader.read_all().combine_chunks().to_batches()[0]
        token_ids = (
            batch["input_ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
        )
        starts = batch["doc_starts"]
        offsets = (
            starts.value_parent_indices().to_numpy() * batch["input_ids"].type.list_size
        )
        return (
            batch["doc_ids"].flatten(),
            token_ids,
            np.append(offsets + starts.flatten(), len(token_ids)),
        )
