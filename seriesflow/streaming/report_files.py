"""Incrementally load report files into the daily table as they land in a directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.functions.expressions import all_not_null
from seriesflow.plans.deliveries.report_files import (
    parse_keyed_records,
    get_rejected_records,
)
from seriesflow.plans.regional.readings import HOSPITAL_COUNTS, REGION_DAY_KEYS
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Partitioning, Warehouse
from seriesflow.streaming.replay import replay_files
from seriesflow.streaming.sinks import create_checkpointed_writer
from seriesflow.workspace import cached

ARRIVAL_ORDER = ["file_id", "record_no"]


def _merge_latest_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.union(incoming)
        .groupBy(REGION_DAY_KEYS)
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, *HOSPITAL_COUNTS)).alias("latest"),
            F.sum("n_records").alias("n_records"),
        )
        .select(*REGION_DAY_KEYS, "latest.*", "n_records")
    )


def delivered_days_writer(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the `delivered_days` table: the latest record and record count per region and day.

    `files` is a stream in the format of `watch_files`. The table tracks its last committed batch,
    so no file is counted twice after a restart.
    """
    table = warehouse.table("delivered_days", Partitioning.by_month("report_date"))
    quarantine = warehouse.quarantine("delivered_days")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"batch_id": batch_id}
        with cached(parse_keyed_records(batch_df)) as records:
            quarantine.append(get_rejected_records(records), batch_id)
            incoming = records.filter(F.isnull("reason")).select(
                *REGION_DAY_KEYS,
                *ARRIVAL_ORDER,
                *HOSPITAL_COUNTS,
                F.lit(1).cast("bigint").alias("n_records"),
            )
            if table.manifest().progress != progress:
                merge = partial(_merge_latest_records, incoming=incoming)
                table.rewrite(incoming, merge, incoming.schema, progress)

    return create_checkpointed_writer(files, warehouse, "delivered_days").foreachBatch(
        write_batch
    )


def stream_report_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each report file exactly once as it lands, keeping the daily table up to date."""
    files = (
        Feeds(spark, data_dir).files("regional_reports").filter(all_not_null("payload"))
    )
    return replay_files(files, delivered_days_writer, "delivered_days", warehouse).drop(
        "record_no"
    )
