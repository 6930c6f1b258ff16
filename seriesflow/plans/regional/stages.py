"""Intermediate steps of the regional jobs, exposed as separate tables for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import truncate_to_second
from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import per_100k
from seriesflow.operators.chunks import ChunkedSeries
from seriesflow.operators.joins import lookup, require_unique
from seriesflow.operators.selection import keep_first
from seriesflow.operators.series import Series
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.plans.regional.readings import (
    ALL_COUNTS,
    REGION_DAY_KEYS,
    REPORT_SERIES,
    get_daily_readings,
    daily_reports,
    get_region_populations,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse


def _read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        Feeds(spark, data_dir)
        .read("region_reports")
        .select("report_id", *REGION_DAY_KEYS, *columns)
    )


def _read_report_series(
    spark: SparkSession, data_dir: str, *columns: str
) -> ChunkedSeries:
    reports = _read_reports(spark, data_dir, *columns).filter(
        all_not_null("region_code")
    )
    return ChunkedSeries.split(reports, REPORT_SERIES)


def report_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the reports within each region, ordered by date (nulls last) and then by arrival."""
    return _read_report_series(spark, data_dir).number("position").rows


def report_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's arrival time (truncated to seconds), arrival date and delay in days."""
    received_on = F.col("received_at").cast("date")
    return _read_reports(spark, data_dir, "received_at").select(
        "report_id",
        truncate_to_second(F.col("received_at")).alias("received_at"),
        received_on.alias("received_on"),
        F.datediff(received_on, "report_date").alias("days_late"),
    )


def report_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the population used for each report's rates; null for an unknown region."""
    regions = require_unique(Feeds(spark, data_dir).read("regions"), "region_code")
    return lookup(
        _read_reports(spark, data_dir), get_region_populations(regions), "region_code"
    )


def configured_region_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from regions in configured countries."""
    feeds = Feeds(spark, data_dir)
    countries = get_configured_countries(feeds.read("countries"))
    regions = feeds.read("regions").join(countries, "alpha2", "semi")
    return _read_reports(spark, data_dir).join(regions, "region_code", "semi")


def new_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new deaths since the region's previous report; 0 if either total is null."""

    def add_new_deaths(df: DataFrame, series: Series) -> DataFrame:
        return df.withColumn("new_deceased", series.change(F.col("ncumul_deceased")))

    totals = _read_report_series(spark, data_dir, "ncumul_deceased")
    return totals.apply(add_new_deaths, reads=["ncumul_deceased"]).rows


def admissions_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of admissions per region, including the current report."""
    return (
        _read_report_series(spark, data_dir, "new_hosp")
        .accumulate("total_hosp", "new_hosp")
        .rows
    )


def daily_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions per region and report date, filling nulls with 0 for bar charts."""
    daily_df = daily_reports(Feeds(spark, data_dir).read("region_reports"), "new_hosp")
    return daily_df.withColumn("is_reported", all_not_null("new_hosp")).fillna(
        0, "new_hosp"
    )


def overall_admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily admissions across all regions and add a 7-row rolling mean."""
    readings = get_daily_readings(
        Feeds(spark, data_dir).read("region_reports"), "new_hosp"
    )
    daily_totals = readings.groupBy("report_date").agg(
        F.sum("new_hosp").alias("new_hosp")
    )
    # An unpartitioned window is safe: there is one row per day regardless of the region count.
    global_series = Series([], ["report_date"])
    return daily_totals.withColumn(
        "new_hospfilt7d", global_series.rolling_mean("new_hosp", 7)
    )


def first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report for each region and day, before any corrections."""
    reports = _read_reports(spark, data_dir, *ALL_COUNTS).filter(
        all_not_null(*REGION_DAY_KEYS)
    )
    return keep_first(reports, REGION_DAY_KEYS, ["report_id"])


def final_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the `final_reports` table with the latest report for each region and day."""
    warehouse = warehouse or Warehouse.temporary(spark)
    daily_df = daily_reports(Feeds(spark, data_dir).read("region_reports"), *ALL_COUNTS)
    return warehouse.store("final_reports", daily_df)


def regional_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative deaths per 100,000 inhabitants by region and day."""
    feeds = Feeds(spark, data_dir)
    totals = get_daily_readings(feeds.read("region_reports"), "ncumul_deceased")
    return lookup(
        totals, get_region_populations(feeds.read("regions")), "region_code"
    ).select(
        *totals.columns, per_100k(F.col("ncumul_deceased")).alias("deceased_per100k")
    )


def care_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report's patients into disjoint groups: ward, unventilated ICU and ventilated."""
    count_cols = ["current_hosp", "current_icu", "current_vent"]
    in_hospital, in_icu, ventilated = map(F.col, count_cols)
    return _read_reports(spark, data_dir, *count_cols).select(
        "report_id",
        (in_hospital - in_icu).alias("on_ward"),
        (in_icu - ventilated).alias("icu_unventilated"),
        ventilated.alias("ventilated"),
    )
