"""Corpus bigram counts, partitioned by unit ID into compressed blocks.

One row per bigram would shuffle several times the corpus size, and one row per text batch and block
would grow quadratically. Instead, counts are radix-partitioned in multiple steps: each step packs
its input into at most `FAN_OUT` rows, which the next step merges and splits further. The row count
therefore grows linearly with corpus size, and the number of steps grows logarithmically.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import run_start_mask
from seriesflow.llm.frames import store

FAN_OUT = 256
MIN_BLOCKS = 128
BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 4
# With n blocks, unit u maps to row u // n of block u % n. The `after` and `before` columns hold
# counts keyed by `row << 32 | neighbour`.
BLOCK_SCHEMA = "block int, after binary, before binary"
SIDES = ("after", "before")

_Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning plan for `n_units`. `steps` holds each step's block count, always even."""

    n_units: int
    steps: tuple[int, ...]

    @classmethod
    def plan(
        cls, n_units: int, n_tokens: int, n_blocks: int | None = None
    ) -> BlockLayout:
        """Plan at least `n_blocks` blocks, by default targeting `BLOCK_TOKENS` tokens per block."""
        target_blocks = n_blocks or max(MIN_BLOCKS, n_tokens // BLOCK_TOKENS)
        steps = [min(target_blocks + target_blocks % 2, FAN_OUT)]
        while steps[-1] < target_blocks:
            steps.append(steps[-1] * min(math.ceil(target_blocks / steps[-1]), FAN_OUT))
        return cls(n_units, tuple(steps))

    @property
    def n_blocks(self) -> int:
        """The final number of blocks."""
        return self.steps[-1]

    def units_of(self, block: int) -> np.ndarray:
        """Return the unit IDs of a final block in row order."""
        return np.arange(block, self.n_units, self.n_blocks)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with Zstandard after grouping their bytes by significance."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(data: pa.BinaryScalar) -> np.ndarray:
    """Decompress integers encoded by `compress_ints`."""
    byte_planes = np.frombuffer(zstandard.decompress(data.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(list(byte_planes), axis=1).view("<i8").ravel()


def _compress_counts(keys: np.ndarray, n: np.ndarray) -> bytes:
    return compress_ints(np.concatenate([keys[:1], np.diff(keys), n]))


def decompress_counts(data: pa.BinaryScalar) -> _Counts:
    key_deltas, counts = decompress_ints(data).reshape(2, -1)
    return key_deltas.cumsum(), counts


def _merge_counts(parts: list[_Counts]) -> _Counts:
    keys, counts = map(np.concatenate, zip(*parts))
    order = keys.argsort(kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield the rows of each batch without copying their values."""
    for batch in batches:
        yield from batch.to_struct_array()


def _split_block(
    side_counts: Iterable[_Counts], block: int, n_blocks: int, fan_out: int
) -> pa.RecordBatch:
    """Partition the sorted counts of one of `n_blocks` blocks into `fan_out` child blocks."""
    columns, is_nonempty = {}, np.zeros(fan_out, bool)
    for side, (keys, counts) in zip(SIDES, side_counts):
        rows, child_ids = np.divmod(keys >> 32, fan_out)
        sizes = np.bincount(child_ids, minlength=fan_out)
        indices_by_child = np.split(
            child_ids.astype(np.uint16).argsort(kind="stable"), sizes.cumsum()[:-1]
        )
        keys = rows << 32 | keys & 0xFFFFFFFF
        columns[side] = [
            _compress_counts(keys[idx], counts[idx]) for idx in indices_by_child
        ]
        is_nonempty |= sizes > 0
    block_ids = block + n_blocks * np.arange(fan_out, dtype=np.int32)
    return pa.record_batch({"block": block_ids, **columns}).filter(is_nonempty)


def count_bigrams(path: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """Count the bigrams in a unit sequence, returning a `BLOCK_SCHEMA` row per non-empty block."""
    pairs = (path[:-1], path[1:]), (path[1:], path[:-1])
    side_counts = (
        np.unique(units << 32 | neighbours, return_counts=True)
        for units, neighbours in pairs
    )
    return _split_block(side_counts, 0, 1, n_blocks)


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], n_blocks: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Merge each block's partial counts, then split the block into `fan_out` child blocks.

    Merging is incremental, so memory use scales with the number of distinct bigrams in a block.
    """
    for block, rows in groupby(iter_rows(batches), lambda row: row["block"].as_py()):
        parts_by_side = {side: [] for side in SIDES}
        n_pending = dict.fromkeys(SIDES, 0)
        for row in rows:
            for side, parts in parts_by_side.items():
                parts.append(decompress_counts(row[side]))
                n_pending[side] += len(parts[-1][0])
                if n_pending[side] > max(BLOCK_TOKENS, len(parts[0][0])):
                    parts[:], n_pending[side] = [_merge_counts(parts)], 0
        yield _split_block(
            map(_merge_counts, parts_by_side.values()), block, n_blocks, fan_out
        )


def aggregate_blocks(counts_df: DataFrame, layout: BlockLayout) -> DataFrame:
    """Aggregate partial counts and materialize one row per non-empty block.

    `counts_df` holds the output of `count_bigrams` for the first step of `layout`.
    """
    n_partitions = layout.n_blocks // BLOCKS_PER_TASK + 1

    def merge_and_split(df: DataFrame, n_blocks: int, n_next_blocks: int) -> DataFrame:
        # Salt blocks that still need splitting, using one salt value per final block they produce.
        salt = F.pmod(F.xxhash64(*SIDES), F.lit(layout.n_blocks // n_blocks))
        partitioned_df = df.repartition(
            n_partitions, "block", salt
        ).sortWithinPartitions("block")
        merge = partial(
            _merge_blocks, n_blocks=n_blocks, fan_out=n_next_blocks // n_blocks
        )
        return store(partitioned_df.mapInArrow(merge, BLOCK_SCHEMA), "bigrams")

    for n_blocks, n_next_blocks in pairwise([*layout.steps, layout.n_blocks]):
        counts_df = merge_and_split(counts_df, n_blocks, n_next_blocks)
    return counts_df
