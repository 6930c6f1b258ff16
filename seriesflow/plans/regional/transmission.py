"""Estimate the reproduction number and day-of-week reporting effects from case counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import clip_at_zero, safe_ratio
from seriesflow.operators.reshape import every_day
from seriesflow.plans.regional.readings import DAILY_SERIES, get_daily_readings
from seriesflow.sources.feeds import Feeds

# The serial interval, in days, follows a gamma distribution truncated at two weeks.
SERIAL_INTERVAL_MEAN = 4.8
SERIAL_INTERVAL_SD = 2.3
SERIAL_INTERVAL_MAX = 14
# Gamma prior and minimum case count recommended by Cori et al. (2013).
PRIOR_SHAPE, PRIOR_RATE, MIN_CASES = 1.0, 0.2, 12
ESTIMATION_WINDOW_DAYS = 7


def serial_interval_weights() -> dict[int, float]:
    """Return the discretized serial interval distribution, keyed by lag in days."""
    shape = (SERIAL_INTERVAL_MEAN / SERIAL_INTERVAL_SD) ** 2
    rate = SERIAL_INTERVAL_MEAN / SERIAL_INTERVAL_SD**2
    days = range(1, SERIAL_INTERVAL_MAX + 1)
    density = [day ** (shape - 1) * math.exp(-rate * day) for day in days]
    return {day: value / sum(density) for day, value in zip(days, density)}


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per region and day over a trailing 7-day window.

    Uses the estimator of Cori et al. (2013), which compares cases in the window with the total
    infectiousness of earlier cases. An increase spanning several days is spread evenly across them.
    `is_reliable` is false when the window has too few cases to outweigh the prior.
    """
    readings = get_daily_readings(
        Feeds(spark, data_dir).read("region_reports"), "ncumul_conf"
    )
    weighted_lags = (
        F.lag("cases", lag).over(DAILY_SERIES.window) * weight
        for lag, weight in serial_interval_weights().items()
    )
    cases = F.col("cases_7d")
    infectiousness = F.col("pressure_7d")
    rolling_sums = {
        f"{name}_7d": DAILY_SERIES.rolling_mean(name, ESTIMATION_WINDOW_DAYS)
        * ESTIMATION_WINDOW_DAYS
        for name in ("cases", "pressure")
    }
    return (
        every_day(readings, DAILY_SERIES, ["ncumul_conf"])
        .withColumn("day_no", F.unix_date("report_date"))
        .withColumn("total", DAILY_SERIES.interpolate("ncumul_conf", "day_no"))
        .withColumn("cases", clip_at_zero(DAILY_SERIES.difference(F.col("total"))))
        .withColumn("pressure", sum(weighted_lags))
        .withColumns(rolling_sums)
        .filter(infectiousness.isNotNull())
        .select(
            "region_code",
            F.col("report_date").alias("date"),
            cases,
            ((PRIOR_SHAPE + cases) / (PRIOR_RATE + infectiousness)).alias("r_mean"),
            (F.sqrt(PRIOR_SHAPE + cases) / (PRIOR_RATE + infectiousness)).alias("r_sd"),
            (F.round(cases, 6) >= MIN_CASES).alias("is_reliable"),
        )
    )


def weekday_reporting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate day-of-week reporting factors for each country's cases; Monday is weekday 1.

    Daily new cases are compared with a centered 7-day mean. Dividing a day's count by its factor
    removes the weekend dip without the lag of a rolling mean. Days without a report count as zero
    cases, so a region that skips weekends has weekend factors of 0 and a high Monday factor.
    """
    feeds = Feeds(spark, data_dir)
    totals = {
        offset: F.lead("total", offset).over(DAILY_SERIES.window)
        for offset in (-4, -1, 3)
    }
    deltas = {"cases": F.col("total") - totals[-1], "week": totals[3] - totals[-4]}
    return (
        get_daily_readings(feeds.read("region_reports"), "ncumul_conf")
        .transform(every_day, DAILY_SERIES, ["ncumul_conf"])
        .withColumn("total", DAILY_SERIES.last_known("ncumul_conf"))
        .withColumns(deltas)
        .filter(F.col("cases").between(0, F.col("week")))
        .join(feeds.read("regions").filter(all_not_null("alpha2")), "region_code")
        .groupBy("alpha2", (F.weekday("report_date") + 1).alias("weekday"))
        .agg(
            F.count("*").alias("n_days"),
            safe_ratio(7 * F.sum("cases"), F.sum("week")).alias("factor"),
        )
    )
