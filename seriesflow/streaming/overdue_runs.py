"""Alerts for refreshes that started but did not finish in time.

A stream-stream join would match every start event with every finish event for the same site within
an hour. Instead, pending events are kept in a state table and each start is matched only with the
next finish.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.functions.dates import to_wall_clock_seconds, local_time_literal
from seriesflow.operators.chunks import ChunkedSeries
from seriesflow.operators.series import Series
from seriesflow.plans.operations.run_log import FINISHED, STARTED
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.streaming.replay import replay_rows
from seriesflow.streaming.sinks import append_with_state

RUN_TIMEOUT = timedelta(hours=1)
# How long to wait after a deadline for a late-arriving `finished` event.
GRACE_PERIOD = timedelta(hours=1)

# Starts sort before finishes on timestamp ties, so a finish in the same second matches the start.
SITE_LOG_SERIES = Series(["site_id"], ["last_update_time", "is_finish", "entry_id"])


def _flag_overdue_starts(entries: DataFrame) -> DataFrame:
    event_time = F.col("last_update_time")
    status = F.col("status")
    deadline = event_time + RUN_TIMEOUT
    (max_event_time,) = entries.agg(F.max(event_time)).first()
    is_expired = deadline + GRACE_PERIOD < local_time_literal(
        max_event_time or datetime.min
    )
    finished_on_time = F.coalesce(F.col("next_finish") <= deadline, F.lit(False))

    def with_next_finish(df: DataFrame, series: Series) -> DataFrame:
        return df.withColumn("next_finish", series.next_known("finished_at"))

    flagged_df = entries.withColumns(
        {
            "is_finish": status == FINISHED,
            "finished_at": F.when(status == FINISHED, event_time),
        }
    )
    matched_series = ChunkedSeries.split(flagged_df, SITE_LOG_SERIES).apply(
        with_next_finish, sparse=["finished_at"]
    )
    return matched_series.rows.withColumns(
        {
            "started_at": event_time,
            "deadline": deadline,
            "is_due": (status == STARTED) & is_expired & ~finished_on_time,
            "is_remembered": ~is_expired,
        }
    )


def overdue_runs_writer(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append an alert to `overdue_runs` once event time passes the deadline plus grace period."""
    columns = ["entry_id", "site_id", "started_at", "deadline"]
    return append_with_state(
        events, warehouse, "overdue_runs", _flag_overdue_starts, columns
    )


def stream_overdue_runs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Raise an alert for each refresh that started but did not finish within an hour."""
    events = Feeds(spark, data_dir).read("run_events")
    event_time = to_wall_clock_seconds(F.col("last_update_time"))
    return replay_rows(
        events, event_time, overdue_runs_writer, "overdue_runs", warehouse
    )
