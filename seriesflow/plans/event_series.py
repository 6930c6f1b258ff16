"""Interpolation, differencing and smoothing for a raw event feed with a few very large series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import finite
from seriesflow.operators.chunks import POSITION, ChunkedSeries
from seriesflow.operators.partitioning import stable_salt
from seriesflow.operators.series import Series
from seriesflow.sources.feeds import Feeds

SMOOTHING_WINDOW_SIZES = [3, 7, 12, 14]
# Duplicate rows are interchangeable; the salt only lets long runs of them be split across chunks.
EVENT_SERIES = Series(["event_type"], ["ts", "event_id", "reading", "salt"])


def _with_series_metrics(rows: DataFrame, series: Series) -> DataFrame:
    rolling_means = {
        f"change_mean{size}": series.rolling_mean("change", size)
        for size in SMOOTHING_WINDOW_SIZES
    }
    return (
        rows.withColumn("pos", F.col(POSITION))
        .withColumn("filled", series.interpolate("reading", POSITION))
        .withColumn("change", series.change(F.col("filled")))
        .withColumns(rolling_means)
    )


def compute_event_metrics(events: DataFrame) -> DataFrame:
    """Compute each event's position, interpolated reading, change and rolling means by type."""
    readings = events.filter(all_not_null("event_type", "ts")).select(
        "event_type",
        "ts",
        "event_id",
        finite(F.col("value")).alias("reading"),
        stable_salt(events).alias("salt"),
    )
    mean_columns = [f"change_mean{size}" for size in SMOOTHING_WINDOW_SIZES]
    return (
        ChunkedSeries.split(readings, EVENT_SERIES)
        .apply(
            _with_series_metrics, before=max(SMOOTHING_WINDOW_SIZES), sparse=["reading"]
        )
        .rows.select(
            "event_type",
            "pos",
            "event_id",
            "reading",
            "filled",
            "change",
            *mean_columns,
        )
    )


def event_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate, difference and smooth the values of each event type in parallel chunks."""
    return compute_event_metrics(Feeds(spark, data_dir).read("events"))
