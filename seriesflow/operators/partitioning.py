"""Repartitioning helpers for cases where Spark's defaults give too little parallelism."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_BYTES = 32 * 1024 * 1024
TASK_ROWS = 250_000
# Compressed documents of this size expand to a few hundred thousand rows.
UNFOLDING_BYTES = 4 * 1024 * 1024

_UNKNOWN_BYTES = 2**63 - 1


def _source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows`. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` across all cores if the source files are too small to use them.

    Spark sizes tasks by bytes, so it assigns a few megabytes of compressed documents to one task
    even if they expand to millions of rows. Larger inputs are returned unchanged, with no shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or _source_bytes(rows) > n_cores * SPLIT_BYTES:
        return rows
    return rows.repartition(n_cores, *keys)


def repartition_for_expansion(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition compressed input by `keys` so partitions are small enough to group once expanded.

    The partition count scales with the source file size, with at least one partition per core.
    Sources of unknown size are returned unchanged.
    """
    if rows.isStreaming or (size_bytes := _source_bytes(rows)) >= _UNKNOWN_BYTES:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(n_cores, math.ceil(size_bytes / UNFOLDING_BYTES)), *keys
    )


def estimate_task_count(n_rows: int) -> int:
    """Return the number of tasks needed to sort or group `n_rows` at about `TASK_ROWS` per task."""
    return math.ceil(n_rows / TASK_ROWS)


def divide(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about `n_rows` rows by `keys` so partition size does not grow with the table.

    Spark coalesces shuffle partitions by compressed size, down to one per core, which can leave a
    task sorting millions of rows. If one task per core is enough, `rows` is returned unchanged.
    """
    n_tasks = estimate_task_count(n_rows)
    if n_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(n_tasks, *keys)


def stable_salt(rows: DataFrame) -> Column:
    """Return a salt that distinguishes duplicate rows in a Parquet scan and is stable across retries.

    The salt is a hash of the file path and row index. Sources without this metadata get 0.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(0)
    if "row_index" not in rows.select(metadata).schema[0].dataType.names:
        return F.lit(0)
    return F.xxhash64(metadata["file_path"], metadata["row_index"])
