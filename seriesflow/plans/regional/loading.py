"""Validate, merge, version, sort and export the raw regional reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import month_label
from seriesflow.functions.expressions import first_matching_label, all_not_null
from seriesflow.operators.chunks import POSITION, ChunkedSeries
from seriesflow.operators.joins import lookup
from seriesflow.operators.partitioning import spread
from seriesflow.operators.series import Series
from seriesflow.plans.regional.readings import (
    ALL_COUNTS,
    HOSPITAL_COUNTS,
    REGION_DAY_KEYS,
    REPORT_SERIES,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.paths import SharedPath
from seriesflow.sources.text_files import TextExport
from seriesflow.sources.warehouse import Partitioning, StoredTable, Warehouse
from seriesflow.workspace import new_shared_path, run_concurrently

VERSIONED_COUNTS = ["ncumul_conf", "current_hosp", "current_icu"]


def with_validation_verdicts(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Add a `verdict`: the first failed check, `superseded` by a later valid report, or `ok`."""
    error_rules = {
        "no_region": F.isnull("region_code"),
        "unknown_region": F.isnull("is_known"),
        "no_date": F.isnull("report_date"),
        "future_date": F.col("report_date") > F.col("received_at").cast("date"),
        "negative_count": F.least(*ALL_COUNTS) < 0,
    }
    known_regions = regions.select("region_code", F.lit(True).alias("is_known"))
    validated = lookup(reports, known_regions, "region_code").withColumn(
        "fault", first_matching_label(error_rules)
    )
    # Join back on the unique report ID to avoid skew from days with many reports.
    latest_valid_ids = (
        validated.filter(F.isnull("fault"))
        .groupBy(REGION_DAY_KEYS)
        .agg(F.max("report_id").alias("report_id"))
        .select("report_id", F.lit("ok").alias("approval"))
    )
    return validated.join(latest_valid_ids, "report_id", "left").select(
        *reports.columns,
        F.coalesce("fault", "approval", F.lit("superseded")).alias("verdict"),
    )


def validate_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the reports into clean and quarantine tables, and return each report's verdict.

    At most one report per region and day is `ok`. Neither table is published unless their combined
    row count matches the input.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    feeds = Feeds(spark, data_dir)
    reports = feeds.read("region_reports")
    validated = with_validation_verdicts(reports, feeds.read("regions"))
    draft = warehouse.split("clean_reports", validated, F.col("verdict") != "ok")

    written = draft.read().union(draft.quarantine.read())
    n_written = written.count()
    n_read = reports.count()
    if n_written != n_read:
        raise ValueError(f"{n_read} reports were read, but {n_written} were written.")
    draft.publish()
    return written.select("report_id", *REGION_DAY_KEYS, "verdict")


def merge_reports(warehouse: Warehouse, batch: DataFrame) -> StoredTable:
    """Upsert a batch into `daily_reports`, which holds the latest report per region and day.

    Only the affected monthly partitions are rewritten. The merge uses max and min aggregates, so it
    is idempotent and independent of batch order. Reports with a null key are quarantined.
    """
    table = warehouse.table("daily_reports", Partitioning.by_month("report_date"))
    quarantine = warehouse.quarantine(
        "daily_reports", Partitioning.by_month("received_at")
    )
    has_key = all_not_null(*REGION_DAY_KEYS)
    incoming = batch.filter(has_key).select(
        *REGION_DAY_KEYS,
        "report_id",
        F.col("received_at").alias("first_received_at"),
        *HOSPITAL_COUNTS,
    )

    def merge(existing: DataFrame) -> DataFrame:
        return (
            existing.union(incoming)
            .groupBy(REGION_DAY_KEYS)
            .agg(
                F.max("report_id").alias("report_id"),
                F.min("first_received_at").alias("first_received_at"),
                *(F.max_by(name, "report_id").alias(name) for name in HOSPITAL_COUNTS),
            )
        )

    rejected = batch.filter(~has_key).withColumn("reason", F.lit("no key"))
    run_concurrently(
        warehouse.spark,
        lambda: table.rewrite(incoming, merge, incoming.schema),
        lambda: quarantine.upsert(rejected, ["report_id"]),
    )
    return table


def arrival_quarter() -> Column:
    """Return the first day of the calendar quarter in which a report was received."""
    return F.trunc(F.col("received_at").cast("date"), "quarter")


def _split_into_quarterly_batches(reports: DataFrame) -> list[DataFrame]:
    """Split reports by arrival quarter, oldest first. Empty input yields one empty batch.

    The reports are written once, partitioned by quarter, so that no batch scans the whole feed.
    """
    spark = reports.sparkSession
    staging_dir = SharedPath(spark, new_shared_path(spark, "quarters"))
    reports_with_quarter = reports.withColumn("quarter", arrival_quarter())
    reports_with_quarter.write.partitionBy("quarter").parquet(staging_dir.uri)
    reader = spark.read.schema(reports.schema)
    batches = [
        reader.parquet((staging_dir / name).uri)
        for name in staging_dir.children()
        if "=" in name
    ]
    return batches or [reports]


def merge_report_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill `daily_reports` from the full feed, upserting one arrival quarter at a time."""
    warehouse = warehouse or Warehouse.temporary(spark)
    for batch in _split_into_quarterly_batches(
        Feeds(spark, data_dir).read("region_reports")
    ):
        merge_reports(warehouse, batch)
    return warehouse.table("daily_reports").read()


def build_report_versions(reports: DataFrame) -> DataFrame:
    """Collapse consecutive reports with equal `VERSIONED_COUNTS` for each region and day."""
    tracked_counts = F.struct(*VERSIONED_COUNTS)

    def filter_version_boundaries(df: DataFrame, series: Series) -> DataFrame:
        boundary_columns = {
            "opens": ~tracked_counts.eqNullSafe(series.previous(tracked_counts)),
            "is_last": F.isnull(series.following("report_id")),
            "report_no": F.col(POSITION),
        }
        return df.withColumns(boundary_columns).filter(
            F.col("opens") | F.col("is_last")
        )

    def close_versions(df: DataFrame, series: Series) -> DataFrame:
        # A version ends before the next version starts, or after the day's last duplicate report.
        boundary = F.col("report_no") + F.when(F.col("opens"), 0).otherwise(1)
        version_columns = {
            "version_no": F.col(POSITION) + 1,
            "valid_to": series.following(F.when(F.col("opens"), F.col("valid_from"))),
            "n_reports": F.coalesce(
                series.following(boundary) - F.col("report_no"), F.lit(1)
            ),
        }
        return df.withColumns(version_columns).filter("opens")

    keyed_reports = reports.filter(all_not_null(*REGION_DAY_KEYS)).select(
        *REGION_DAY_KEYS,
        "report_id",
        *VERSIONED_COUNTS,
        F.col("received_at").alias("valid_from"),
    )
    return (
        ChunkedSeries.split(keyed_reports, Series(REGION_DAY_KEYS, ["report_id"]))
        .apply(filter_version_boundaries, reads=VERSIONED_COUNTS, after=1)
        .apply(close_versions, reads=["opens", "report_no", "valid_from"], after=1)
        .rows.select(
            *REGION_DAY_KEYS,
            "version_no",
            *VERSIONED_COUNTS,
            "valid_from",
            "valid_to",
            "n_reports",
        )
    )


def report_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each region's daily counts, with validity intervals.

    This supports point-in-time queries. An unchanged report does not create a version, but
    reverting to earlier values does. `valid_to` is null for the current version.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    versions = build_report_versions(Feeds(spark, data_dir).read("region_reports"))
    return warehouse.store("report_version_history", versions)


def sort_and_index_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the full feed sorted by date and arrival order, with a contiguous row index."""
    warehouse = warehouse or Warehouse.temporary(spark)
    reports = Feeds(spark, data_dir).read("region_reports")
    chunked = ChunkedSeries.split(reports, Series([], REPORT_SERIES.order))
    stored = warehouse.store(
        "sorted_reports", chunked.number("row_index", in_order=True).rows
    )
    return stored.select("row_index", "report_id", *REGION_DAY_KEYS)


def export_reports_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the reports as semicolon-delimited CSV partitioned by month, and read them back.

    Each task writes its own rows for each month, so a large month does not cause write skew.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    month = month_label(F.col("report_date")).alias("report_month")
    reports = spread(Feeds(spark, data_dir).read("region_reports"), "report_id")
    export_df = reports.select(
        "report_id", month, *REGION_DAY_KEYS, *HOSPITAL_COUNTS, "remark"
    )
    partitioning = Partitioning.by_month("report_date", gathered=False)
    export = TextExport(warehouse.path("exports/reports"), partitioning)
    return export.replace(export_df).read()
