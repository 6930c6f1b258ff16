"""Regional reports delivered as CSV files, each with its own schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import parse_date
from seriesflow.functions.expressions import first_matching_label, all_not_null
from seriesflow.functions.numbers import parse_decimal, parse_integer
from seriesflow.operators.joins import lookup
from seriesflow.operators.partitioning import spread
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.selection import keep_first, reverse
from seriesflow.plans.regional.readings import (
    HOSPITAL_COUNTS,
    REGION_DAY_KEYS,
    daily_reports,
)
from seriesflow.sources.delimited import Field, explode_csv_fields, read_csv_payloads
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Partitioning, StoredTable, Warehouse
from seriesflow.workspace import cached, materialize, run_concurrently

REPORT_FIELDS = [
    Field("abbreviation_canton_and_fl", "region_code"),
    Field("date", "report_date", parse_date),
    *(Field(name, name, parse_integer) for name in HOSPITAL_COUNTS),
    Field("remark", "remark"),
]
# Candidate types for schema inference, narrowest first.
TYPE_PARSERS = {"bigint": parse_integer, "double": parse_decimal, "date": parse_date}


def read_report_files(feeds: Feeds) -> DataFrame:
    return spread(
        feeds.files("regional_reports").select("file_id", "payload"), "file_id"
    )


def report_records(files: DataFrame) -> DataFrame:
    """Parse report files into typed records; `reason` is null for valid records."""
    return read_csv_payloads(files, REPORT_FIELDS)


def parse_keyed_records(files: DataFrame) -> DataFrame:
    """Parse like `report_records`, but also set `reason` when the region or date is missing."""
    missing_key_reason = F.when(~all_not_null(*REGION_DAY_KEYS), "no key")
    return report_records(files).withColumn(
        "reason", F.coalesce("reason", missing_key_reason)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that have a rejection `reason`, with their raw text."""
    return records.filter(all_not_null("reason")).select(
        "file_id", "record_no", "record", "reason"
    )


def scan_report_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store all report file records in one typed table, with invalid ones flagged and nulled out.

    A record is invalid if it has malformed quoting, the wrong number of fields, or an unparseable
    date or count. Its raw text is quarantined.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    is_invalid = all_not_null("reason")
    value_columns = [
        F.when(~is_invalid, F.col(field.name)).alias(field.name)
        for field in REPORT_FIELDS
    ]
    with cached(report_records(read_report_files(Feeds(spark, data_dir)))) as records:
        flagged = records.select(
            "file_id", "record_no", is_invalid.alias("is_bad"), *value_columns
        )
        return warehouse.store("report_records", flagged, get_rejected_records(records))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's narrowest type per report file, and its most common type across files.

    A column whose `inferred_type` differs from its `usual_type` indicates schema drift or a
    malformed file.
    """
    text = F.when(F.col("record_no") > 0, F.col("field_text"))
    n_values = F.count(text)
    type_checks = {
        name: F.count(parse(text)) == n_values for name, parse in TYPE_PARSERS.items()
    }
    column_stats = materialize(
        explode_csv_fields(read_report_files(Feeds(spark, data_dir)))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            n_values.alias("n_values"),
            (F.count_if(F.col("record_no") > 0) - n_values).alias("n_nulls"),
            first_matching_label(
                {"empty": n_values == 0, **type_checks}, "string"
            ).alias("inferred_type"),
        ),
        "file-columns",
    )
    type_counts = column_stats.groupBy(
        "column_name", F.col("inferred_type").alias("usual_type")
    ).count()
    most_common_types = keep_first(
        type_counts, ["column_name"], [reverse("count"), "usual_type"]
    )
    type_lookup = materialize(most_common_types, "usual-types")
    return lookup(column_stats, type_lookup, "column_name").select(
        *column_stats.columns, "usual_type"
    )


def _get_daily_figures_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("daily_figures", Partitioning.by_month("report_date"))


def merge_records(warehouse: Warehouse, records: DataFrame) -> StoredTable:
    """Upsert valid records into `daily_figures` field by field; nulls never overwrite values.

    `action` records how the last merge into a row's month partition affected that row. Partitions
    without incoming records are not rewritten.
    """
    arrival_order = F.struct("file_id", "record_no")

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(all_not_null(name), arrival_order)).alias(name)

    incoming = records.groupBy(REGION_DAY_KEYS).agg(
        F.struct(*map(get_latest_non_null, HOSPITAL_COUNTS)).alias("new")
    )
    merged_columns = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in HOSPITAL_COUNTS
    ]
    actions = {
        "inserted": F.isnull("old"),
        "updated": F.struct(*merged_columns) != F.col("old"),
    }

    def upsert(existing: DataFrame) -> DataFrame:
        return (
            existing.select(*REGION_DAY_KEYS, F.struct(*HOSPITAL_COUNTS).alias("old"))
            .join(incoming, REGION_DAY_KEYS, "full")
            .select(
                *REGION_DAY_KEYS,
                *merged_columns,
                first_matching_label(actions, "unchanged").alias("action"),
            )
        )

    schema = records.select(
        *REGION_DAY_KEYS, *HOSPITAL_COUNTS, F.lit("").alias("action")
    ).schema
    return _get_daily_figures_table(warehouse).rewrite(records, upsert, schema)


def merge_report_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the feed's counts per region and day, then upsert the report files into that table.

    Files contain only some of the counts, so the latest value is resolved per column. Invalid
    records, and those without a region or date, are quarantined.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    feeds = Feeds(spark, data_dir)
    daily_counts = daily_reports(feeds.read("region_reports"), *HOSPITAL_COUNTS)
    initial_snapshot = daily_counts.withColumn("action", F.lit("unchanged"))
    with cached(parse_keyed_records(read_report_files(feeds))) as records:
        run_concurrently(
            spark,
            lambda: _get_daily_figures_table(warehouse).replace(initial_snapshot),
            lambda: warehouse.quarantine("daily_figures").replace(
                get_rejected_records(records)
            ),
        )
        return merge_records(warehouse, records.filter(F.isnull("reason"))).read()


def all_received_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed's reports with the valid file records, keeping each source's id columns."""
    feeds = Feeds(spark, data_dir)
    value_columns = [field.name for field in REPORT_FIELDS]
    valid_records = report_records(read_report_files(feeds)).filter(F.isnull("reason"))
    return union_tables(
        feeds.read("region_reports").select("report_id", *value_columns),
        valid_records.select("file_id", "record_no", *value_columns),
    )
