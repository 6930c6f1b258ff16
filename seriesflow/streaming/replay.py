"""Backfill a table by replaying a landed feed's history through a streaming job.

The history is split into batches by arrival order. Each batch is moved into the stream's inbox as a
whole; the job then starts, processes the available data and stops, as in a scheduled run on live
data. The inbox is `deliveries/<table>/inbox` in the warehouse and can receive live data afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.operators.partitioning import spread, estimate_task_count
from seriesflow.sources.downloads import FILE_SCHEMA, file_id_from_path
from seriesflow.sources.paths import SharedPath
from seriesflow.sources.warehouse import Warehouse
from seriesflow.streaming.sinks import checkpoint_path

NUM_BATCHES = 3
# AQE tunes neither setting: by default a stream uses 200 state stores and one task per file.
PARALLELISM_SETTINGS = [
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
]

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def _with_batch_number(df: DataFrame, arrival_order: Column) -> DataFrame:
    """Add a `batch` column that splits the rows into roughly equal batches by `arrival_order`."""
    quantiles = [i / NUM_BATCHES for i in range(1, NUM_BATCHES + 1)]
    (upper_bounds,) = df.agg(
        F.percentile_approx(arrival_order, quantiles, 1000)
    ).first()
    bounds_exceeded = [
        F.when(arrival_order > bound, 1).otherwise(0)
        for bound in (upper_bounds or [])[:-1]
    ]
    return df.withColumn("batch", sum(bounds_exceeded, F.lit(0)))


@contextmanager
def _cluster_parallelism(spark: SparkSession, min_tasks: int) -> Iterator[None]:
    """Temporarily default unset `PARALLELISM_SETTINGS` to `max(defaultParallelism, min_tasks)`."""
    unset_keys = [
        key for key in PARALLELISM_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, max(spark.sparkContext.defaultParallelism, min_tasks))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _replay_staged_batches(
    staging_dir: SharedPath,
    inbox: SharedPath,
    writer: DataStreamWriter,
    min_tasks: int = 1,
) -> None:
    batch_numbers = [
        int(name.partition("=")[2]) for name in staging_dir.children() if "=" in name
    ]
    for batch_number in sorted(batch_numbers):
        (staging_dir / f"batch={batch_number}").move_to(inbox / f"batch-{batch_number}")
        with _cluster_parallelism(inbox.spark, min_tasks):
            writer.trigger(availableNow=True).start().awaitTermination()


def _get_staging_and_inbox_paths(
    warehouse: Warehouse, table_name: str
) -> tuple[SharedPath, SharedPath]:
    if checkpoint_path(warehouse, table_name).exists():
        raise FileExistsError(
            f"The stream into {table_name} has run before and would count rows twice."
        )
    deliveries_dir = warehouse.path(f"deliveries/{table_name}")
    (deliveries_dir / "inbox").make_folder()
    return deliveries_dir / f"staged-{uuid.uuid4().hex[:8]}", deliveries_dir / "inbox"


def replay_rows(
    df: DataFrame,
    arrival_order: Column,
    job: StreamingJob,
    table_name: str,
    warehouse: Warehouse | None,
) -> DataFrame:
    """Replay `df` through `job` by the integer `arrival_order`, and return the output table."""
    spark = df.sparkSession
    warehouse = warehouse or Warehouse.temporary(spark)
    staging_dir, inbox = _get_staging_and_inbox_paths(warehouse, table_name)
    _with_batch_number(df, arrival_order).write.partitionBy("batch").parquet(
        staging_dir.uri
    )
    if not (first_batch_dir := staging_dir / "batch=0").exists():
        # Replay an empty history as one empty batch, so the job still creates its tables.
        df.write.parquet(first_batch_dir.uri)
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    rows_per_batch = (
        spark.read.schema(df.schema).parquet(staging_dir.uri).count() // NUM_BATCHES
    )
    _replay_staged_batches(
        staging_dir,
        inbox,
        job(reader.parquet(inbox.uri), warehouse),
        estimate_task_count(rows_per_batch),
    )
    return warehouse.table(table_name).read()


def watch_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the `file_id` and `payload` of files that land anywhere under `inbox`.

    Each file must be named `<file_id>.<extension>` or be alone in a `file_id=<file_id>` directory.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    # By default Spark skips files last modified more than a week before the newest one.
    files = reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(inbox)
    return files.select(
        file_id_from_path().alias("file_id"), F.col("content").alias("payload")
    )


def replay_files(
    files: DataFrame, job: StreamingJob, table_name: str, warehouse: Warehouse | None
) -> DataFrame:
    """Like `replay_rows`, but for archived text files given as `file_id` and `payload`.

    The executors rewrite the files. This appends a trailing CRLF to each but adds no record.
    """
    spark = files.sparkSession
    warehouse = warehouse or Warehouse.temporary(spark)
    staging_dir, inbox = _get_staging_and_inbox_paths(warehouse, table_name)
    text_df = files.select("file_id", F.col("payload").cast("string"))
    batched_df = spread(_with_batch_number(text_df, F.col("file_id")), "file_id")
    batched_df.write.partitionBy("batch", "file_id").text(
        staging_dir.uri, lineSep="\r\n"
    )
    if not (first_batch_dir := staging_dir / "batch=0").exists():
        # Replay an empty history as one empty file, so the job still creates its tables.
        (first_batch_dir / "0.csv").create_text("")
    _replay_staged_batches(
        staging_dir, inbox, job(watch_files(spark, inbox.uri), warehouse)
    )
    return warehouse.table(table_name).read()
