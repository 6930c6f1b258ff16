"""Weekly mortality analysis: excess deaths, baseline models and nowcasts of provisional counts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.operators.regression import fit_per_group, predict
from seriesflow.operators.series import Series
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse

BASELINE_START = date(2015, 1, 1)
OUTBREAK_START = date(2020, 1, 1)
MIN_BASELINE_YEARS = 3
MIN_TRAINING_WEEKS = 104
FINAL_AFTER_DAYS = 35
DAYS_PER_YEAR = 365.25

AGE_BAND_KEYS = ["region_code", "age_band"]
WEEK_KEYS = [*AGE_BAND_KEYS, "endend"]
WEEKLY_SERIES = Series(AGE_BAND_KEYS, ["endend"])
SEASONAL_TERMS = ["trend", "sine", "cosine"]


def _filter_valid_publications(publications: DataFrame) -> DataFrame:
    return publications.filter(all_not_null("endend", "age_band", "anztf_hr"))


def get_latest_deaths(publications: DataFrame) -> DataFrame:
    """Return the latest `deaths` per region, age band and week, taking the maximum on ties."""
    latest_deaths = F.max(F.struct("published_on", "anztf_hr"))["anztf_hr"]
    return (
        _filter_valid_publications(publications)
        .groupBy(WEEK_KEYS)
        .agg(latest_deaths.alias("deaths"))
    )


def excess_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly deaths since 2020 with the 2015-2019 mean for the same ISO week.

    A baseline requires data from at least three of those years. `total_excess` is the cumulative
    excess per region and age band.
    """
    iso_year = F.extract(F.lit("YEAROFWEEK"), F.col("endend"))
    deaths = F.col("deaths")
    expected = F.col("expected")
    baseline_deaths = F.when(iso_year < OUTBREAK_START.year, deaths)
    # Few years have a week 53, so it is excluded from the baseline and compared with week 52.
    week_window = Series([*AGE_BAND_KEYS, "week"], []).whole
    has_baseline = F.count(baseline_deaths).over(week_window) >= MIN_BASELINE_YEARS
    return (
        get_latest_deaths(Feeds(spark, data_dir).read("weekly_deaths"))
        .filter(iso_year >= BASELINE_START.year)
        .filter((iso_year >= OUTBREAK_START.year) | (F.weekofyear("endend") <= 52))
        .repartition(*AGE_BAND_KEYS)
        .withColumn("week", F.least(F.weekofyear("endend"), F.lit(52)))
        .withColumn(
            "expected", F.when(has_baseline, F.avg(baseline_deaths).over(week_window))
        )
        .filter(iso_year >= OUTBREAK_START.year)
        .select(
            *WEEK_KEYS,
            deaths,
            expected,
            (deaths - expected).alias("excess"),
            F.try_divide(deaths, expected).alias("death_ratio"),
            WEEKLY_SERIES.running_total(deaths - expected).alias("total_excess"),
        )
    )


def _build_publication_history(publications: DataFrame) -> DataFrame:
    """Return the delay and death count per week and publication, plus the week's latest values."""
    delay = F.datediff("published_on", "endend").alias("delay_days")
    latest = F.max(F.struct("delay_days", "deaths")).over(Series(WEEK_KEYS, []).whole)
    counts = (
        _filter_valid_publications(publications)
        .groupBy(*WEEK_KEYS, delay)
        .agg(F.max("anztf_hr").alias("deaths"))
    )
    return counts.withColumn("latest", latest)


def completion_factors(publications: DataFrame) -> DataFrame:
    """Compute the ratio of final to reported deaths per age band and delay, for finalized weeks."""
    return (
        _build_publication_history(publications)
        .filter(F.col("latest.delay_days") >= FINAL_AFTER_DAYS)
        .groupBy("age_band", "delay_days")
        .agg(F.try_divide(F.sum("latest.deaths"), F.sum("deaths")).alias("factor"))
    )


def mortality_nowcast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate and store completion factors, then apply them to provisional weekly death counts.

    Deaths are registered late, so a week's count is final only once it has been published 35 days
    or more after the week ends. The factors are estimated from the revisions of finalized weeks.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    publications = Feeds(spark, data_dir).read("weekly_deaths")
    factors = warehouse.store(
        "models/completion_factors", completion_factors(publications)
    )
    publication = F.struct(
        F.datediff("published_on", "endend").alias("delay_days"), "anztf_hr"
    )
    provisional = (
        _filter_valid_publications(publications)
        .groupBy(WEEK_KEYS)
        .agg(F.max(publication).alias("latest"))
        .select(
            *WEEK_KEYS, "latest.delay_days", F.col("latest.anztf_hr").alias("deaths")
        )
        .filter(F.col("delay_days") < FINAL_AFTER_DAYS)
    )
    return provisional.join(factors, ["age_band", "delay_days"], "left").select(
        *provisional.columns,
        "factor",
        (F.col("deaths") * F.col("factor")).alias("nowcast"),
    )


def _with_seasonal_terms(weeks: DataFrame) -> DataFrame:
    elapsed_years = F.datediff("endend", F.lit(BASELINE_START)) / DAYS_PER_YEAR
    terms = [
        elapsed_years,
        F.sin(math.tau * elapsed_years),
        F.cos(math.tau * elapsed_years),
    ]
    return weeks.withColumns(dict(zip(SEASONAL_TERMS, terms)))


def mortality_baseline_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag weeks with excess deaths using a trend and seasonality model fitted on pre-2020 data.

    One model is stored per region and age band. The upper bound is two residual standard
    deviations above the predicted value.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    weeks = _with_seasonal_terms(
        get_latest_deaths(Feeds(spark, data_dir).read("weekly_deaths"))
    )
    is_training = F.col("endend") < OUTBREAK_START
    fits = fit_per_group(
        weeks.filter(is_training), AGE_BAND_KEYS, SEASONAL_TERMS, "deaths"
    )
    models = warehouse.store(
        "models/mortality_baselines", fits.filter(F.col("n_rows") >= MIN_TRAINING_WEEKS)
    )
    return (
        weeks.filter(~is_training)
        .join(models, AGE_BAND_KEYS)
        .withColumn("expected", predict(SEASONAL_TERMS))
        .withColumn("upper_bound", F.col("expected") + 2 * F.col("residual_sd"))
        .withColumn("is_excess", F.col("deaths") > F.col("upper_bound"))
        .select(*WEEK_KEYS, "deaths", "expected", "upper_bound", "is_excess")
    )
