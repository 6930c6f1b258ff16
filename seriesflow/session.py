"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a 1 MB document, so the default batch size of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders force a streaming query to recompile its plans on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("seriesflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
