"""Daily hospital occupancy: latest status, gaps, date grids, national totals and downsampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import week_start
from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import per_100k, per_capita
from seriesflow.operators.reshape import every_day
from seriesflow.operators.selection import reverse
from seriesflow.operators.series import Series
from seriesflow.plans.regional.readings import (
    DAILY_SERIES,
    REGION_DAY_KEYS,
    REPORT_SERIES,
    get_daily_readings,
    max_report_date,
    filter_populated_regions,
    get_region_populations,
)
from seriesflow.sources.feeds import Feeds

MAX_READING_AGE_DAYS = 14
MIN_GAP_DAYS = 4


def latest_region_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest cases and occupancy, their dates, and days since its last report.

    Each measure comes from the latest report in which it is non-null. `days_silent` is relative to
    the latest report date in the feed. Regions that have never reported are included.
    """
    feeds = Feeds(spark, data_dir)
    reports = feeds.read("region_reports")

    def get_latest_value_and_date(measure: str, date_alias: str) -> list[Column]:
        has_value = F.isnotnull(measure)
        return [
            F.max_by(measure, F.when(has_value, F.struct(*REPORT_SERIES.order))).alias(
                measure
            ),
            F.max(F.when(has_value, F.col("report_date"))).alias(date_alias),
        ]

    latest_values = (
        reports.filter(all_not_null(*REGION_DAY_KEYS))
        .groupBy("region_code")
        .agg(
            *get_latest_value_and_date("ncumul_conf", "conf_date"),
            *get_latest_value_and_date("current_hosp", "hosp_date"),
            *get_latest_value_and_date("current_icu", "icu_date"),
            F.max("report_date").alias("last_date"),
        )
    )
    return (
        get_region_populations(feeds.read("regions"))
        .join(latest_values, "region_code", "left")
        .withColumn("hosp_per100k", per_100k(F.col("current_hosp")))
        .withColumn("days_silent", F.datediff(max_report_date(reports), "last_date"))
        .drop("population", "last_date")
    )


def daily_region_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each region's occupancy to daily frequency and add a 7-day rolling mean.

    Missing days between readings are filled by linear interpolation.
    """
    readings = get_daily_readings(
        Feeds(spark, data_dir).read("region_reports"), "current_hosp"
    )
    return (
        every_day(readings, DAILY_SERIES, ["current_hosp"])
        .withColumn("day_no", F.unix_date("report_date"))
        .withColumn("hosp", DAILY_SERIES.interpolate("current_hosp", "day_no"))
        .select(
            "region_code",
            F.col("report_date").alias("date"),
            F.isnotnull("current_hosp").alias("is_reported"),
            "hosp",
            DAILY_SERIES.rolling_mean("hosp", 7).alias("hosp_mean7"),
        )
    )


def country_hospital_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily national occupancy from regions that report on different days.

    Each reading is forward-filled until the region's next one and is valid for at most two weeks.
    The rate's denominator is the population of the regions included on that day.
    """
    feeds = Feeds(spark, data_dir)
    valid_until = F.least(
        F.date_add("report_date", MAX_READING_AGE_DAYS - 1),
        F.date_sub(DAILY_SERIES.following("report_date"), 1),
    )
    rate = per_capita(F.col("current_hosp"), F.col("covered_population"), 100_000)
    return (
        get_daily_readings(feeds.read("region_reports"), "current_hosp")
        .withColumn("holds_until", valid_until)
        .join(filter_populated_regions(feeds.read("regions"), "alpha2"), "region_code")
        .withColumn("date", F.explode(F.sequence("report_date", "holds_until")))
        .groupBy("alpha2", "date")
        .agg(
            F.count("*").alias("n_regions"),
            F.count_if(F.col("date") == F.col("report_date")).alias("n_fresh"),
            F.sum("current_hosp").alias("current_hosp"),
            F.sum("population").alias("covered_population"),
        )
        .withColumn("hosp_per100k", rate)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of four or more days without occupancy data, where charts rely on interpolation.

    `is_open` flags gaps that extend to the feed's latest date. `n_blank_reports` distinguishes
    regions that report null values from those that send no reports.
    """
    reports = Feeds(spark, data_dir).read("region_reports")
    coverage_series = Series(["region_code"], ["covered_on"])
    next_covered = coverage_series.following("covered_on")
    is_covered = F.col("is_covered")
    return (
        reports.filter(all_not_null(*REGION_DAY_KEYS))
        .groupBy(REGION_DAY_KEYS)
        .agg(
            (F.count("current_hosp") > 0).alias("is_covered"),
            F.count("*").alias("n_reports"),
        )
        .withColumn(
            "covered_on",
            DAILY_SERIES.last_known(F.when(is_covered, F.col("report_date"))),
        )
        .filter(F.isnotnull("covered_on"))
        .groupBy("region_code", "covered_on")
        .agg(
            F.sum(F.when(is_covered, 0).otherwise(F.col("n_reports"))).alias(
                "n_blank_reports"
            )
        )
        .withColumn("next_covered", next_covered)
        .withColumn(
            "gap_end",
            F.coalesce(F.date_sub("next_covered", 1), max_report_date(reports)),
        )
        .select(
            "region_code",
            F.date_add("covered_on", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "covered_on").alias("n_days"),
            F.isnull("next_covered").alias("is_open"),
            "n_blank_reports",
        )
        .filter(F.col("n_days") >= MIN_GAP_DAYS)
    )


def chart_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample occupancy to the first, last, minimum and maximum value per region and week.

    Unlike a weekly mean, this preserves peaks and troughs in long-range charts.
    """
    report_order = F.struct(*REPORT_SERIES.order)
    occupancy_desc = F.struct(reverse("current_hosp"), "report_date")
    return (
        Feeds(spark, data_dir)
        .read("region_reports")
        .filter(all_not_null(*REGION_DAY_KEYS, "current_hosp"))
        .groupBy("region_code", week_start("report_date").alias("week_start"))
        .agg(
            F.min_by("current_hosp", report_order).alias("first_hosp"),
            F.max_by("current_hosp", report_order).alias("last_hosp"),
            F.min("current_hosp").alias("min_hosp"),
            F.max("current_hosp").alias("max_hosp"),
            F.min_by("report_date", occupancy_desc).alias("max_date"),
            F.count("*").alias("n_reports"),
        )
    )
