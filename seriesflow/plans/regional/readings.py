"""Reduce the regional feed to one row per region and day or week.

A day can have many reports, and the feed can be skewed towards one region. These reductions
pre-aggregate before the shuffle and bound each series by the number of calendar days, so ordinary
window functions are safe to use on the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.dates import week_start
from seriesflow.functions.expressions import all_not_null
from seriesflow.operators.selection import keep_last
from seriesflow.operators.series import Series

REGION_DAY_KEYS = ["region_code", "report_date"]
HOSPITAL_COUNTS = [
    "ncumul_conf",
    "new_hosp",
    "current_hosp",
    "current_icu",
    "current_vent",
]
ALL_COUNTS = [*HOSPITAL_COUNTS, "ncumul_deceased"]

REPORT_SERIES = Series(["region_code"], ["report_date", "report_id"])
DAILY_SERIES = Series(["region_code"], ["report_date"])
WEEKLY_SERIES = Series(["region_code"], ["week_start"])


def get_region_populations(regions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each region's `population`, converted from thousands to people, and `extra_cols`."""
    population = (F.col("population_k") * 1000).alias("population")
    return regions.select("region_code", population, *extra_cols)


def filter_populated_regions(regions: DataFrame, *required_cols: str) -> DataFrame:
    """Return the regions with a positive population and no nulls in `required_cols`."""
    populated_regions = regions.filter(
        (F.col("population_k") > 0) & all_not_null(*required_cols)
    )
    return get_region_populations(populated_regions, *required_cols)


def daily_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the last report received per region and day, including null values."""
    valid_df = reports.filter(all_not_null(*REGION_DAY_KEYS)).select(
        *REGION_DAY_KEYS, "report_id", *columns
    )
    return keep_last(valid_df, REGION_DAY_KEYS, ["report_id"]).drop("report_id")


def get_daily_readings(reports: DataFrame, measure: str, *extra_cols: str) -> DataFrame:
    """Apply `daily_reports` to the reports in which `measure` is non-null."""
    return daily_reports(reports.filter(F.isnotnull(measure)), measure, *extra_cols)


def previous_week_value(column: str) -> Column:
    """Return `column` for the region's previous calendar week, or null if that week is missing."""
    is_consecutive_week = WEEKLY_SERIES.previous("week_start") == F.date_sub(
        "week_start", 7
    )
    return F.when(is_consecutive_week, WEEKLY_SERIES.previous(column))


def compute_weekly_cases(reports: DataFrame) -> DataFrame:
    """Compute the last cumulative `total` and week-over-week `new_cases` per region and week."""
    totals = (
        reports.filter(all_not_null(*REGION_DAY_KEYS, "ncumul_conf"))
        .groupBy("region_code", week_start("report_date").alias("week_start"))
        .agg(F.max_by("ncumul_conf", F.struct(*REPORT_SERIES.order)).alias("total"))
    )
    return totals.withColumn("new_cases", F.col("total") - previous_week_value("total"))


def max_report_date(reports: DataFrame) -> Column:
    """Return the latest `report_date` as a scalar subquery."""
    return reports.agg(F.max("report_date")).scalar()
