"""Deduplicate resent reports in the report stream while keeping corrections.

`dropDuplicatesWithinWatermark` is unsuitable: it keeps an arbitrary duplicate and measures the
24-hour window from the first occurrence, whereas here each resend extends the window. Batches must
arrive in `report_id` order.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.operators.chunks import ChunkedSeries
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.series import Series
from seriesflow.plans.regional.readings import ALL_COUNTS, REGION_DAY_KEYS
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.streaming.replay import replay_rows
from seriesflow.streaming.sinks import create_checkpointed_writer

RESEND_WINDOW = timedelta(hours=24)
DUPLICATE_SERIES = Series([*REGION_DAY_KEYS, *ALL_COUNTS], ["report_id"])
COLUMNS = ["report_id", "received_at", *DUPLICATE_SERIES.keys]


def mark_resends(reports: DataFrame) -> DataFrame:
    """Add `is_resend`: whether the previous identical report is at most 24 hours older."""

    def add_resend_flag(df: DataFrame, series: Series) -> DataFrame:
        time_since_previous = series.difference(F.col("received_at"))
        return df.withColumn(
            "is_resend", F.coalesce(time_since_previous <= RESEND_WINDOW, F.lit(False))
        )

    chunked_reports = ChunkedSeries.split(reports, DUPLICATE_SERIES)
    return chunked_reports.apply(add_resend_flag, reads=["received_at"]).rows


def _filter_to_resend_window(history_df: DataFrame, day: date) -> DataFrame:
    """Trim `history_df` to start at the first report that could be resent on or after `day`.

    Both filters can skip older files using Parquet statistics. These do not cover timestamps
    without a time zone, which is why the reports also carry the date column `received_on`.
    """
    in_window_df = history_df.filter(F.col("received_on") >= day - RESEND_WINDOW)
    (first_id,) = in_window_df.agg(F.min("report_id")).first()
    return history_df.filter(F.col("report_id") >= first_id)


def report_journal_writer(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append every report exactly once to the `report_journal` table, flagged with `is_resend`.

    Each batch is compared with a state table of the last two days, so its cost does not grow with
    the journal. The journal is read only if the receiver's clock moves back to an earlier day.
    """
    journal = warehouse.table("report_journal")
    state_table = warehouse.table("state/report_journal")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = state_table.manifest()
        if manifest.progress.get("batch_id") == batch_id:
            return
        bounds = F.min("report_id"), F.min("received_on"), F.max("received_on")
        first_id, first_day, last_day = batch_df.agg(*bounds).first()
        input_df = batch_df.withColumn("is_new", F.lit(True))
        if manifest.version and first_day:
            source = (
                state_table
                if first_day.toordinal() >= manifest.progress["day"]
                else journal
            )
            history_df = (
                source.read()
                .filter(F.col("report_id") < first_id)
                .select(batch_df.columns)
            )
            input_df = union_tables(
                _filter_to_resend_window(history_df, first_day), input_df
            )
        journal.append(mark_resends(input_df).filter("is_new").drop("is_new"), batch_id)
        if last_day:
            progress = {"batch_id": batch_id, "day": last_day.toordinal()}
            state_table.replace(
                _filter_to_resend_window(input_df.drop("is_new"), last_day), progress
            )

    dated_reports = reports.select(
        *COLUMNS, F.col("received_at").cast("date").alias("received_on")
    )
    return create_checkpointed_writer(
        dated_reports, warehouse, "report_journal"
    ).foreachBatch(write_batch)


def drop_resends(journal: DataFrame) -> DataFrame:
    """Return the journal's reports, excluding resends."""
    return journal.filter(~F.col("is_resend")).select(COLUMNS)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate resent reports in the report stream while keeping corrections."""
    reports = Feeds(spark, data_dir).read("region_reports").select(COLUMNS)
    arrival_order = F.col("report_id")
    journal = replay_rows(
        reports, arrival_order, report_journal_writer, "report_journal", warehouse
    )
    return drop_resends(journal)
