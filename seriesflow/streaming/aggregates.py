"""Streaming aggregations whose results do not depend on arrival order.

Corrections arrive weeks late and must still be applied, so these streams have no watermark. State
size matches result size, and each task pre-aggregates its rows before the shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.functions.dates import to_wall_clock_seconds
from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import per_100k
from seriesflow.operators.joins import lookup
from seriesflow.plans.countries.tracker import is_successful_response
from seriesflow.plans.laboratory.outcomes import outcome_counts
from seriesflow.plans.regional.readings import REGION_DAY_KEYS, get_region_populations
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Partitioning, Warehouse
from seriesflow.streaming.replay import replay_rows
from seriesflow.streaming.sinks import upsert_changes


def latest_occupancy_writer(
    reports: DataFrame, warehouse: Warehouse, regions: DataFrame
) -> DataStreamWriter:
    """Upsert each region's occupancy for its latest report date into `latest_occupancy`."""
    latest_df = (
        reports.filter(all_not_null(*REGION_DAY_KEYS, "current_hosp"))
        .groupBy("region_code")
        .agg(
            F.max(F.struct("report_date", "report_id", "current_hosp")).alias("latest"),
            F.count("*").alias("n_reports"),
        )
        .select("region_code", "latest.*", "n_reports")
    )

    def with_rate(changes_df: DataFrame) -> DataFrame:
        rate = per_100k(F.col("current_hosp")).alias("hosp_per100k")
        enriched_df = lookup(changes_df, get_region_populations(regions), "region_code")
        return enriched_df.select(*changes_df.columns, rate)

    return upsert_changes(
        latest_df, warehouse, "latest_occupancy", ["region_code"], finish=with_rate
    )


def stream_latest_occupancy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each region's latest occupancy. Late reports for earlier dates do not overwrite it."""
    feeds = Feeds(spark, data_dir)
    reports = feeds.read("region_reports").select(
        "report_id", *REGION_DAY_KEYS, "current_hosp"
    )
    writer_fn = partial(latest_occupancy_writer, regions=feeds.read("regions"))
    return replay_rows(
        reports, F.col("report_id"), writer_fn, "latest_occupancy", warehouse
    )


def outcome_counts_writer(tests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert negative, positive and total test counts per region and day into `outcome_counts`."""
    keys = ["region_code", "date"]
    partitioning = Partitioning.by_month("date")
    return upsert_changes(
        outcome_counts(tests), warehouse, "outcome_counts", keys, partitioning
    )


def stream_test_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily test counts from a laboratory feed with late and duplicate records."""
    tests = Feeds(spark, data_dir).read("lab_tests")
    export_time = to_wall_clock_seconds(F.col("replikation_dt"))
    return replay_rows(
        tests, export_time, outcome_counts_writer, "outcome_counts", warehouse
    )


def mirror_health_writer(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert per-mirror response metrics into `mirror_health`, over 7-day windows sliding daily."""
    metrics_df = (
        responses.groupBy("mirror_host", F.window("polled_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(is_successful_response()).alias("n_ok"),
            F.count_if(F.isnull("status")).alias("n_timeouts"),
        )
        .select(
            "mirror_host",
            F.col("window.start").cast("date").alias("window_start"),
            "n_responses",
            "n_ok",
            "n_timeouts",
            (F.col("n_ok") / F.col("n_responses")).alias("availability"),
        )
    )
    return upsert_changes(
        metrics_df, warehouse, "mirror_health", ["mirror_host", "window_start"]
    )


def stream_mirror_health(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each mirror's availability over a 7-day sliding window of polls."""
    responses = Feeds(spark, data_dir).read("tracker_responses").drop("body")
    arrival_order = F.col("response_id")
    return replay_rows(
        responses, arrival_order, mirror_health_writer, "mirror_health", warehouse
    )
