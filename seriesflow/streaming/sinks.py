"""Streaming sinks that write each row exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.sources.paths import SharedPath
from seriesflow.sources.warehouse import Partitioning, Warehouse
from seriesflow.workspace import cached, run_concurrently


def checkpoint_path(warehouse: Warehouse, table_name: str) -> SharedPath:
    """Return the checkpoint location (offsets and state) of the stream writing to `table_name`."""
    return warehouse.path(f"checkpoints/{table_name}")


def create_checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, table_name: str
) -> DataStreamWriter:
    """Create a writer that resumes from the checkpoint for `table_name`."""
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path(warehouse, table_name).uri
    )


def upsert_changes(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    partitioning: Partitioning | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Keep `table_name` in sync with a streaming aggregation by upserting the changed groups.

    The write is idempotent: a batch retried after a failure upserts the same rows.
    """
    table = warehouse.table(table_name, partitioning)

    def write_batch(changes_df: DataFrame, _: int) -> None:
        table.upsert(finish(changes_df), keys)

    return (
        create_checkpointed_writer(aggregates, warehouse, table_name)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def append_with_state(
    stream: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
    output_columns: Sequence[str],
    get_rejected: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Apply a batch transform to a stream, carrying a few rows of state between micro-batches.

    `transform` receives the state rows and the incoming rows, distinguished by `is_new`. In its
    result, the `output_columns` of rows flagged `is_due` are appended to `table_name`, and rows
    flagged `is_remembered` become the next state. `get_rejected(batch_df, result_df)` is appended
    to the table's quarantine.

    Unlike a per-key stateful function, the transform can pre-aggregate or split a hot key, shares
    its window expressions with the batch jobs, and runs no Python on the executors.
    """
    output_table = warehouse.table(table_name)
    quarantine = warehouse.quarantine(table_name)
    state_table = warehouse.table(f"state/{table_name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = state_table.manifest()
        progress = {"batch_id": batch_id}
        if manifest.progress == progress:
            return
        input_df = batch_df.withColumn("is_new", F.lit(True))
        if manifest.version:
            input_df = (
                state_table.read(manifest)
                .withColumn("is_new", F.lit(False))
                .union(input_df)
            )
        with cached(transform(input_df)) as result_df:
            state_df = result_df.filter("is_remembered").select(batch_df.columns)
            next_state = state_table.draft(state_df, progress)
            appends = [
                partial(
                    output_table.append,
                    result_df.filter("is_due").select(*output_columns),
                    batch_id,
                )
            ]
            if get_rejected:
                appends.append(
                    partial(
                        quarantine.append, get_rejected(batch_df, result_df), batch_id
                    )
                )
            run_concurrently(warehouse.spark, *appends)
        # Commit state last: a failed batch retries from the same state and skips completed appends.
        next_state.publish()

    return create_checkpointed_writer(stream, warehouse, table_name).foreachBatch(
        write_batch
    )
