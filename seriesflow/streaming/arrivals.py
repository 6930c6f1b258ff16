"""Daily report counts per region, used to detect stalled or lagging feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.functions.dates import to_wall_clock_seconds
from seriesflow.operators.partitioning import divide
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.series import Series
from seriesflow.plans.regional.readings import REGION_DAY_KEYS
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.streaming.replay import replay_rows
from seriesflow.streaming.sinks import create_checkpointed_writer
from seriesflow.workspace import cached

# Allowed lateness: how long a received report may take to reach the stream and count for its day.
TRANSIT_TIME = timedelta(hours=1)
LATE_AFTER_DAYS = 2

COUNT_COLUMNS = ["n_reports", "n_late"]
DAILY_SERIES = Series(["region_code"], ["received_on"])


def _to_arrival_counts(reports: DataFrame) -> DataFrame:
    is_late = F.datediff("received_on", "report_date") > LATE_AFTER_DAYS
    return reports.select(
        "region_code",
        "received_on",
        F.lit(1).alias("n_reports"),
        is_late.cast("int").alias("n_late"),
        F.col("report_date").alias("latest_day"),
    )


def _aggregate_daily_totals(counts_df: DataFrame, end_date: Column) -> DataFrame:
    """Sum counts by region and day, zero-filling gaps from each region's first day to `end_date`.

    Missing days are exploded from the preceding observed day, so they are never grouped or
    shuffled.
    """
    received_on = F.col("received_on")
    is_observed = F.col("day") == F.col("received_on")
    gap_end = F.least(F.date_sub(DAILY_SERIES.following(received_on), 1), end_date)
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS
    ]
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    return (
        counts_df.groupBy("region_code", "received_on")
        .agg(*sum_exprs, F.max("latest_day").alias("latest_day"))
        .repartition(num_partitions, "region_code")
        .transform(divide, counts_df.count(), "region_code")
        .withColumn("until", F.greatest(received_on, gap_end))
        .withColumn("day", F.explode(F.sequence(received_on, "until")))
        .select(
            "region_code",
            F.col("day").alias("received_on"),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in COUNT_COLUMNS
            ),
            F.when(is_observed, F.col("latest_day")).alias("latest_day"),
        )
    )


def daily_arrivals_writer(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append one row per known region to `daily_arrivals` when a daily window closes.

    Regions with no reports get zero counts, and reports that arrive after their window has closed
    are quarantined. Spark's built-in watermark supports neither, so open windows are kept in a
    small state table.
    """
    table = warehouse.table("daily_arrivals")
    quarantine = warehouse.quarantine("daily_arrivals")
    state_table = warehouse.table("state/daily_arrivals")
    received_on = F.col("received_on")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = state_table.manifest()
        if manifest.progress.get("batch_id") == batch_id:
            return
        (batch_watermark,) = batch_df.agg(
            (F.max("received_at") - TRANSIT_TIME).cast("date")
        ).first()
        prev_watermark_iso = manifest.progress.get(
            "first_open_day", date.min.isoformat()
        )
        watermark_iso = max(
            prev_watermark_iso, (batch_watermark or date.min).isoformat()
        )
        prev_watermark = F.lit(prev_watermark_iso).cast("date")
        watermark = F.lit(watermark_iso).cast("date")
        counts_df = _to_arrival_counts(batch_df.filter(received_on >= prev_watermark))
        if manifest.version:
            counts_df = union_tables(state_table.read(manifest), counts_df)
        with cached(_aggregate_daily_totals(counts_df, watermark)) as daily_df:
            progress = {"batch_id": batch_id, "first_open_day": watermark_iso}
            state_draft = state_table.draft(
                daily_df.filter(received_on >= watermark), progress
            )
            table.append(daily_df.filter(received_on < watermark), batch_id)
        rejected_df = batch_df.filter(
            F.isnull(received_on) | (received_on < prev_watermark)
        ).drop("received_on")
        quarantine.append(
            rejected_df.withColumn("reason", F.lit("no open day")), batch_id
        )
        # Commit state last so a failed batch retries from the same state, skipping completed appends.
        state_draft.publish()

    arrivals_df = reports.withColumn("received_on", F.col("received_at").cast("date"))
    return create_checkpointed_writer(
        arrivals_df, warehouse, "daily_arrivals"
    ).foreachBatch(process_batch)


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count received and late reports per region and day, emitting each day once it closes."""
    reports = (
        Feeds(spark, data_dir)
        .read("region_reports")
        .select("received_at", *REGION_DAY_KEYS)
    )
    arrival_time = to_wall_clock_seconds(F.col("received_at"))
    return replay_rows(
        reports, arrival_time, daily_arrivals_writer, "daily_arrivals", warehouse
    )
