"""Two centuries of yearly mortality, extended into the outbreak years with weekly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import safe_ratio
from seriesflow.operators.partitioning import divide
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.series import Series
from seriesflow.plans.mortality.files import with_census, yearly_deaths
from seriesflow.plans.mortality.weekly import (
    AGE_BAND_KEYS,
    OUTBREAK_START,
    WEEKLY_SERIES,
    get_latest_deaths,
)
from seriesflow.sources.feeds import Feeds

BASELINE_YEARS = 5
# Rates within this tolerance are treated as equal, to allow for rounding error.
RATE_TOLERANCE = 1e-9

YEARLY_SERIES = Series(["region_code"], ["year"])


def _split_weeks_by_year(weeks: DataFrame) -> DataFrame:
    """Explode each week into one row per calendar year (`date`), with its `n_days` in that year.

    `n_new_days` counts those days that do not overlap an earlier week of the same age band.
    """
    week_start = F.date_sub("endend", 6)
    years = F.array_distinct(
        F.array(F.trunc(week_start, "year"), F.trunc("endend", "year"))
    )
    first_day = F.greatest(week_start, "date")
    first_new_day = F.greatest(first_day, F.date_add("covered_until", 1))
    last_day = F.least("endend", F.make_date(F.year("date"), F.lit(12), F.lit(31)))
    return (
        weeks.withColumn("covered_until", WEEKLY_SERIES.previous("endend"))
        .withColumn("date", F.explode(years))
        .withColumn("n_days", F.datediff(last_day, first_day) + 1)
        .withColumn(
            "n_new_days", F.greatest(F.datediff(last_day, first_new_day) + 1, F.lit(0))
        )
    )


def aggregate_complete_years(publications: DataFrame) -> DataFrame:
    """Aggregate the outbreak period's weekly `deaths` by region and calendar year (`date`).

    A week's deaths are prorated evenly over its seven days. A year is included only if each of the
    region's age bands covers every day of that year exactly once.
    """
    iso_year = F.extract(F.lit("YEAROFWEEK"), F.col("endend"))
    days_in_year = F.dayofyear(F.make_date(F.year("date"), F.lit(12), F.lit(31)))
    is_covered = (F.sum("n_days") == days_in_year) & (
        F.sum("n_new_days") == days_in_year
    )
    day_weighted_deaths = F.sum(F.col("deaths") * F.col("n_days"))
    band_series = Series(["region_code"], ["age_band"])
    recent_publications = publications.filter(iso_year >= OUTBREAK_START.year)
    return (
        get_latest_deaths(recent_publications)
        .repartition("region_code")
        .transform(divide, recent_publications.count(), "region_code")
        .transform(_split_weeks_by_year)
        .groupBy(*AGE_BAND_KEYS, "date")
        .agg(day_weighted_deaths.alias("sevenfold"), is_covered.alias("is_covered"))
        .withColumn("band_no", F.dense_rank().over(band_series.window))
        .withColumn("n_bands", F.max("band_no").over(band_series.whole))
        .groupBy("region_code", "date", "n_bands")
        .agg(
            (F.sum("sevenfold") / 7).alias("deaths"),
            F.count_if("is_covered").alias("n_covered"),
        )
        .filter("n_covered = n_bands")
        .select("region_code", "date", "deaths")
    )


def long_run_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's yearly deaths per 1,000 with its prior five years and full history.

    Yearly statistics are published years late, so missing years fall back to the weekly statistics.
    `last_higher_year` is the most recent earlier year with a higher mortality rate.
    """
    feeds = Feeds(spark, data_dir)
    annual = yearly_deaths(feeds).select(
        "region_code", "date", F.col("deaths").cast("double")
    )
    weekly = aggregate_complete_years(feeds.read("weekly_deaths"))
    sources = {"annual": annual, "weekly": weekly}
    yearly_totals = union_tables(
        *(df.withColumn("source", F.lit(name)) for name, df in sources.items())
    )

    rate = F.col("rate")
    year_window = Series(["region_code", "date"], []).whole
    baseline_window = YEARLY_SERIES.window.rangeBetween(-BASELINE_YEARS, -1)
    baseline_rate = F.when(
        F.count(rate).over(baseline_window) == BASELINE_YEARS,
        F.avg(rate).over(baseline_window),
    )
    # The collected list stays small because a region has only one row per year.
    history = F.collect_list(F.struct("year", rate)).over(YEARLY_SERIES.earlier)
    higher_rate_years = F.filter(
        "history", lambda entry: entry["rate"] - rate > RATE_TOLERANCE
    )
    return (
        with_census(yearly_totals, feeds)
        .withColumn("first_source", F.min("source").over(year_window))
        .filter("source = first_source")
        .withColumn("year", F.year("date"))
        .withColumn("rate", 1000.0 * F.col("deaths") / F.col("census.population"))
        .withColumns({"usual": baseline_rate, "history": history})
        .select(
            "region_code",
            "year",
            "source",
            "deaths",
            rate,
            safe_ratio(rate, F.col("usual")).alias("rate_ratio"),
            F.array_max(higher_rate_years["year"]).alias("last_higher_year"),
        )
    )
