"""Approximate quantiles and distinct counts across all regions using mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import to_wall_clock_seconds, week_start
from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import per_100k
from seriesflow.operators.joins import lookup
from seriesflow.operators.series import Series
from seriesflow.plans.regional.readings import (
    REGION_DAY_KEYS,
    get_daily_readings,
    filter_populated_regions,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse

# The rank error of a quantile is at most 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000
# 2^14 registers: 8 kB per sketch, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def _aggregate_quantiles(
    grouped: GroupedData,
    value_col: str,
    count_alias: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        grouped.agg(F.count("*").alias(count_alias), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def approx_occupancy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of occupancy per 100,000 as a cross-region baseline."""
    feeds = Feeds(spark, data_dir)
    rates_by_week = (
        get_daily_readings(feeds.read("region_reports"), "current_hosp")
        .join(filter_populated_regions(feeds.read("regions")), "region_code")
        .withColumn("rate", per_100k(F.col("current_hosp")))
        .groupBy(week_start("report_date").alias("week_start"))
    )
    return _aggregate_quantiles(
        rates_by_week, "rate", "n_values", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay percentiles per country and overall.

    The delay is measured in minutes from the start of `report_date` to `received_at`.
    """
    feeds = Feeds(spark, data_dir)
    delay_seconds = to_wall_clock_seconds(F.col("received_at")) - to_wall_clock_seconds(
        F.col("report_date")
    )
    delays = (
        feeds.read("region_reports")
        .filter(F.isnotnull("report_date"))
        .select("region_code", F.floor(delay_seconds / 60).alias("minutes"))
    )
    areas = F.array(F.coalesce("alpha2", F.lit("unknown")), F.lit("all"))
    delays_by_area = (
        lookup(delays, feeds.read("regions"), "region_code")
        .withColumn("area", F.explode(areas))
        .groupBy("area")
    )
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    return _aggregate_quantiles(delays_by_area, "minutes", "n_reports", quantiles)


def daily_region_sketches(reports: DataFrame) -> DataFrame:
    """Compute each day's report count and a HyperLogLog sketch of its reporting regions."""
    return (
        reports.filter(all_not_null(*REGION_DAY_KEYS))
        .groupBy("report_date")
        .agg(
            F.count("*").alias("n_reports"),
            # Hash first: sketches ignore the empty string, which is a valid region code here.
            F.hll_sketch_agg(F.xxhash64("region_code"), SKETCH_PRECISION).alias(
                "regions"
            ),
        )
    )


def approx_reporting_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily sketches and estimate daily, 7-day and cumulative distinct reporting regions."""
    warehouse = warehouse or Warehouse.temporary(spark)
    reports = Feeds(spark, data_dir).read("region_reports")
    # An unpartitioned window is safe: there is one row per day regardless of report volume.
    global_series = Series([], ["report_date"])
    windows = {
        "regions_7d": global_series.days(-6, 0),
        "regions_so_far": global_series.days(None, 0),
    }
    return warehouse.store(
        "daily_region_sketches", daily_region_sketches(reports)
    ).select(
        "report_date",
        "n_reports",
        F.hll_sketch_estimate("regions").alias("regions_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("regions").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )
