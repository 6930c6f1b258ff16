"""Materialize and cache intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="seriesflow-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as the Python process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{_get_local_temp_dir().name}"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_dir(spark)}/seriesflow-{app_id}/{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics, so the result is
    broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, label: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count the rows that satisfy `where` in the same pass."""
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if where is None else where).alias("rows")
    return (
        materialize(rows.observe(observation, count_expr), label),
        observation.get["rows"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` while several outputs are derived from them, and unpersist on exit.

    The lineage stays intact, so a lost executor's blocks are recomputed. Populate the cache with
    one action before running others concurrently, or each will compute the rows separately.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently_as_futures(
    spark: SparkSession, *actions: Callable[[], T]
) -> list[Future[T]]:
    """Run independent Spark actions concurrently; return their futures once all finish or fail."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; return their results or raise the first error."""
    return [future.result() for future in run_concurrently_as_futures(spark, *actions)]
