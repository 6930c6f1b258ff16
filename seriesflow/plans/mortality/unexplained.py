"""Measure how much excess mortality is explained by reported outbreak deaths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.series import Series
from seriesflow.plans.mortality.weekly import excess_mortality
from seriesflow.plans.regional.readings import get_daily_readings
from seriesflow.sources.feeds import Feeds

DAILY_SERIES = Series(["region_code"], ["endend"])


def _sum_excess_across_age_bands(excess_by_band: DataFrame) -> DataFrame:
    """Sum `excess` per region and week; null unless all the region's age bands have a value."""
    n_bands = F.size(F.collect_set("age_band").over(DAILY_SERIES.whole))
    return (
        excess_by_band.withColumn("n_bands", n_bands)
        .groupBy("region_code", "endend")
        .agg(
            F.when(F.count("excess") == F.max("n_bands"), F.sum("excess")).alias(
                "excess"
            )
        )
    )


def unexplained_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly excess deaths minus reported outbreak deaths per region, with running totals.

    A week's reported deaths are its last cumulative total minus that of the previous week. Only
    weeks that have both excess and reported deaths count towards `n_weeks` and the running totals.
    """
    weekly_excess = _sum_excess_across_age_bands(excess_mortality(spark, data_dir))
    cumulative_deaths = get_daily_readings(
        Feeds(spark, data_dir).read("region_reports"), "ncumul_deceased"
    )
    # Union weekly and daily rows into one series per region, so the lookback needs no range join.
    combined = union_tables(
        weekly_excess, cumulative_deaths.withColumnRenamed("report_date", "endend")
    )

    def get_last_total_in_week(days_ago: int) -> Column:
        week_window = DAILY_SERIES.days(-days_ago - 6, -days_ago)
        return F.last("ncumul_deceased", ignorenulls=True).over(week_window)

    reported = F.col("reported")
    return (
        combined.withColumn(
            "reported", get_last_total_in_week(0) - get_last_total_in_week(7)
        )
        .filter(F.isnull("ncumul_deceased"))
        .select(
            *weekly_excess.columns,
            reported,
            (F.col("excess") - reported).alias("unexplained"),
        )
        .withColumns(
            {
                "n_weeks": F.count("unexplained").over(DAILY_SERIES.so_far),
                "total_reported": DAILY_SERIES.running_total(
                    F.when(all_not_null("unexplained"), reported)
                ),
                "total_unexplained": DAILY_SERIES.running_total("unexplained"),
            }
        )
    )
