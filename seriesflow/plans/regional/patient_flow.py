"""Derive hospital departures and length of stay, which regions do not report directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_of
from seriesflow.functions.numbers import safe_ratio
from seriesflow.plans.regional.readings import DAILY_SERIES, get_daily_readings
from seriesflow.sources.feeds import Feeds


def compute_daily_flow(reports: DataFrame) -> DataFrame:
    """Compute daily `opening` occupancy, admissions and `departures` (discharges plus deaths).

    A day is included only if its admissions, its occupancy and the previous day's occupancy are all
    non-null and non-negative.
    """
    is_consecutive_day = (
        F.datediff("report_date", DAILY_SERIES.previous("report_date")) == 1
    )
    return (
        get_daily_readings(reports, "current_hosp", "new_hosp")
        .withColumn(
            "opening", F.when(is_consecutive_day, DAILY_SERIES.previous("current_hosp"))
        )
        .filter(
            all_of(F.col(name) >= 0 for name in ("opening", "new_hosp", "current_hosp"))
        )
        .withColumn(
            "departures", F.col("opening") - F.col("current_hosp") + F.col("new_hosp")
        )
    )


def hospital_patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly admissions, departures and mean length of stay per region.

    Departures are derived from occupancy changes, and `mean_stay` is bed-days per departure.
    `n_inconsistent` counts days on which occupancy rose by more than the admissions; their negative
    departures are still included in the sum.
    """
    return (
        compute_daily_flow(Feeds(spark, data_dir).read("region_reports"))
        .groupBy("region_code", F.trunc("report_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("new_hosp").alias("admissions"),
            F.sum("departures").alias("departures"),
            F.sum("opening").alias("bed_days"),
            F.count_if(F.col("departures") < 0).alias("n_inconsistent"),
        )
        .withColumn("mean_stay", safe_ratio(F.col("bed_days"), F.col("departures")))
    )
