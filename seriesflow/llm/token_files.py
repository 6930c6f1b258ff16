"""Write a tokenized corpus to Arrow files of fixed-length sequences, and read it back.

Texts are range-partitioned by id in a single shuffle. Each task encodes its partition and writes
files of bounded size (see `sequence_files`). Every task attempt uses unique file names, and the
manifest lists only files from the attempts that Spark accepts. A lost executor or a speculative
task can therefore leave behind only orphaned files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesflow.llm.batches import (
    TEXT_BATCH_BYTES,
    slabs,
    iter_text_slices,
    encode_utf8,
)
from seriesflow.llm.frames import setting, store
from seriesflow.llm.sequence_files import SequenceFile, write_sequences
from seriesflow.llm.tokenizing import Encoder, encodes_word_by_word
from seriesflow.sources.paths import SharedPath

SEQUENCE_LENGTH = 2_048
FILE_TOKENS = 8 << 20
TASK_BYTES = 128 << 20

_MANIFEST_SCHEMA = "task int, part int, file string, n_docs bigint, n_tokens bigint, n_sequences bigint"


def _iter_encoded_files(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, file_tokens: int
) -> Iterator[list[tuple[np.ndarray, pa.Array, np.ndarray]]]:
    """Yield a list of (token ids, document ids, document lengths) chunks for each output file."""
    encoded_chunks, n_tokens = [], 0
    for batch in batches:
        for chunk in iter_text_slices(
            batch["text"], min(TEXT_BATCH_BYTES, file_tokens)
        ):
            token_ids, counts = encoder.encode(batch["text"][chunk])
            # Copy the ids, since a slice would keep the whole batch in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][chunk]])
            encoded_chunks.append(
                (np.insert(token_ids, np.cumsum(counts), eos_id), doc_ids, counts + 1)
            )
            n_tokens += len(token_ids) + len(counts)
            if n_tokens >= file_tokens:
                yield encoded_chunks
                encoded_chunks, n_tokens = [], 0
    if encoded_chunks:
        yield encoded_chunks


def _read_documents(uri: str, file_start: int) -> Iterator[pa.RecordBatch]:
    with SequenceFile.open(uri) as file:
        doc_ids, token_ids, doc_offsets = file.documents()
        for chunk in slabs(np.diff(doc_offsets), TEXT_BATCH_BYTES // 4):
            offsets = doc_offsets[chunk.start : chunk.stop + 1]
            buffers = (4 * (offsets - offsets[0])).astype(np.int32), token_ids[
                offsets[0] : offsets[-1]
            ].astype("<u4")
            packed_ids = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
            )
            columns = [
                doc_ids[chunk],
                file_start + offsets[:-1],
                np.diff(offsets),
                packed_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


@dataclass(frozen=True)
class TokenFiles:
    """A `folder` of sequence files and their manifest, on a file system accessible to PyArrow."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_id: int,
        sequence_length: int = SEQUENCE_LENGTH,
        file_tokens: int = FILE_TOKENS,
    ) -> TokenFiles:
        """Tokenize each `text`, append `eos_id`, and write to a new `folder` in `doc_id` order.

        Null text produces only the EOS token. Null document ids sort first, and rows with duplicate
        ids are all written, ordered by a hash of their text. Token ids use 16 bits if the
        vocabulary fits, otherwise 32. A document is never split across files, even if it exceeds
        `file_tokens`. Other columns are ignored, and empty input produces an empty manifest.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        id_type = (
            np.uint16
            if max(eos_id, *tokenizer.get_vocab().values()) < 2**16
            else np.uint32
        )
        by_word = encodes_word_by_word(tokenizer)
        tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
        if (target := SharedPath(spark, folder)).children():
            raise FileExistsError(f"{folder} is not empty.")
        target.make_folder()
        # Without a scheme, PyArrow would resolve the path on each executor's local disk.
        folder = target.qualified()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = Encoder(tokenizer_bc.value, id_type, by_word)
            partition_id = TaskContext.get().partitionId()
            for part, chunks in enumerate(
                _iter_encoded_files(batches, encoder, eos_id, file_tokens)
            ):
                token_ids, doc_ids, counts = zip(*chunks)
                token_ids = np.concatenate(token_ids)
                counts = np.concatenate(counts)
                file_name = (
                    f"tokens-{partition_id:06}-{part:04}-{uuid.uuid4().hex[:12]}.arrow"
                )
                n_sequences = write_sequences(
                    f"{folder}/{file_name}",
                    token_ids,
                    pa.concat_arrays(doc_ids),
                    counts,
                    sequence_length,
                )
                row = (
                    np.int32(partition_id),
                    np.int32(part),
                    file_name,
                    len(counts),
                    len(token_ids),
                    n_sequences,
                )
                yield pa.record_batch(
                    [pa.array([value]) for value in row], _MANIFEST_SCHEMA.split()[::2]
                )

        texts = docs.select(
            F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
        )
        n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        n_partitions = max(n_bytes // TASK_BYTES, spark.sparkContext.defaultParallelism)
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_texts = texts.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        # Tasks encode one chunk at a time, so a larger batch would just be held in memory twice.
        with setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES)
        ):
            files = store(
                sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA),
                "token-files",
            )

        start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - F.col(
            "n_tokens"
        )
        files.withColumn("start", start).drop("task", "part").write.parquet(
            f"{folder}/manifest"
        )
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return each `file` with its `n_docs`, `n_tokens`, `n_sequences` and `start` in tokens."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read each `doc_id` with its `start` token offset, `n_tokens` and `ids`.

        Token ids are packed as little-endian unsigned 32-bit integers. Padding is excluded.
        """
        folder = SharedPath(self.spark, self.folder).qualified()
        files = self.manifest().select("file", "start")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from _read_documents(f"{folder}/{row['file']}", row["start"])

        return files.repartition(max(files.count(), 1), "file").mapInArrow(
            read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
