"""Forecast hospital occupancy and impute missing ICU occupancy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.functions.numbers import clip_at_zero, safe_ratio
from seriesflow.operators.joins import lookup
from seriesflow.operators.regression import fit_per_group, predict
from seriesflow.plans.regional.readings import (
    DAILY_SERIES,
    REGION_DAY_KEYS,
    get_daily_readings,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse

TRAINING_END_DATE = date(2021, 9, 1)
FORECAST_DAYS = 7
# An example's influence on a least-squares fit is quadratic in its terms, so one mistyped count
# would distort the fit. Weights decay with the fourth power and equal 0.5 at this term magnitude.
HALF_WEIGHT_TERM = 15
# Coefficients are rounded to this many decimals so that they do not depend on summation order.
COEFFICIENT_DECIMALS = 8
# A region's own ICU share outweighs the overall share after this many patient days.
PRIOR_PATIENT_DAYS = 20

# Trailing means as (column, first day, last day), with days relative to the current row's date.
TRAILING_MEANS = {
    "level_now": ("level", -2, 0),
    "level_week": ("level", -6, 0),
    "level_last_week": ("level", -13, -7),
    "cases_week": ("cases", -6, 0),
    "cases_last_week": ("cases", -13, -7),
    "admissions_now": ("admissions", -2, 0),
    "admissions_week": ("admissions", -6, 0),
    "admissions_last_week": ("admissions", -13, -7),
}
# The longest lookback of those windows, plus up to a week needed to derive daily cases.
LOOKBACK_DAYS = 20


def _growth_term_sql(current: str, baseline: str) -> str:
    """Build SQL that scales current occupancy by the bounded relative change between two means."""
    return f"level_now * ({current} - {baseline}) / ({current} + {baseline} + 2)"


FORECAST_TERMS = {
    "above_last_days": "level - level_now",
    "above_last_week": "level - level_week",
    "weekly_slope": "level_week - level_last_week",
    "case_growth": _growth_term_sql("cases_week", "cases_last_week"),
    "admission_growth": _growth_term_sql("admissions_week", "admissions_last_week"),
    "admission_surge": _growth_term_sql("admissions_now", "admissions_week"),
}
FORECAST_FEATURES = list(FORECAST_TERMS)


def build_forecast_features(reports: DataFrame) -> DataFrame:
    """Build each reading's `FORECAST_FEATURES`, which use no future data, and its `actual` target.

    A count's standard deviation is roughly its square root, so all terms are scaled by that
    `spread`; otherwise the largest region would dominate the model.
    """
    daily_cases = DAILY_SERIES.difference(
        F.col("ncumul_conf")
    ) / DAILY_SERIES.difference(F.col("day_no"))
    has_recent_reading = DAILY_SERIES.difference(F.col("day_no")) <= 7
    trailing_means = {
        name: F.avg(column).over(DAILY_SERIES.days(start_offset, end_offset))
        for name, (column, start_offset, end_offset) in TRAILING_MEANS.items()
    }
    daily_metrics = (
        get_daily_readings(reports, "current_hosp", "ncumul_conf", "new_hosp")
        .withColumn("day_no", F.unix_date("report_date"))
        .withColumns(
            {
                "level": clip_at_zero(F.col("current_hosp")),
                "admissions": clip_at_zero(F.col("new_hosp")),
                "cases": F.when(has_recent_reading, daily_cases),
            }
        )
        .withColumn("cases", clip_at_zero(F.col("cases")))
        .withColumns(
            {
                **trailing_means,
                "actual": F.max("current_hosp").over(
                    DAILY_SERIES.days(FORECAST_DAYS, FORECAST_DAYS)
                ),
            }
        )
        .withColumn("spread", F.sqrt(F.col("level_week") + 5))
    )
    features = [
        F.coalesce(F.expr(term) / F.col("spread"), F.lit(0.0)).alias(name)
        for name, term in FORECAST_TERMS.items()
    ]
    return daily_metrics.select(
        *REGION_DAY_KEYS, "current_hosp", "actual", "level", "spread", *features
    )


def train_forecast(history: DataFrame) -> DataFrame:
    """Fit one linear model across all regions for the change in occupancy over the next week."""
    change = (F.col("actual") - F.col("level")) / F.col("spread")
    max_abs_term = F.greatest(*map(F.abs, [*FORECAST_FEATURES, "change"]))
    examples = (
        build_forecast_features(history)
        .filter(all_not_null("actual"))
        .withColumn("change", change)
    )
    weighted = examples.withColumn(
        "weight", 1 / (1 + (max_abs_term / HALF_WEIGHT_TERM) ** 4)
    )
    model = fit_per_group(weighted, [], FORECAST_FEATURES, "change", "weight")

    def round_coefficient(value: Column) -> Column:
        return F.round(value, COEFFICIENT_DECIMALS)

    return model.select(
        "n_rows",
        round_coefficient(F.col("intercept")).alias("intercept"),
        F.lit(FORECAST_FEATURES).alias("features"),
        F.transform("coefficients", round_coefficient).alias("coefficients"),
    )


def apply_forecast(reports: DataFrame, model: DataFrame) -> DataFrame:
    """Predict occupancy one week after each reading. An empty model predicts no change."""
    parameters = {
        name: model.select(name).scalar() for name in ("intercept", "coefficients")
    }
    change = F.coalesce(predict(FORECAST_FEATURES) * F.col("spread"), F.lit(0.0))
    predicted = clip_at_zero(F.col("level") + change).alias("predicted")
    model_inputs = build_forecast_features(reports).withColumns(parameters)
    return model_inputs.select(*REGION_DAY_KEYS, "current_hosp", "actual", predicted)


def hospital_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_end_date: date = TRAINING_END_DATE,
) -> DataFrame:
    """Train and store a one-week occupancy forecast, then score days after the training period."""
    warehouse = warehouse or Warehouse.temporary(spark)
    reports = Feeds(spark, data_dir).read("region_reports")
    is_training_row = F.col("report_date") < training_end_date
    model = warehouse.store(
        "models/hospital_forecast", train_forecast(reports.filter(is_training_row))
    )
    is_scoring_input = F.col("report_date") >= training_end_date - timedelta(
        days=LOOKBACK_DAYS
    )
    return apply_forecast(reports.filter(is_scoring_input), model).filter(
        ~is_training_row
    )


def train_icu_shares(history: DataFrame) -> DataFrame:
    """Estimate each region's `share` of hospital patients in the ICU, and the `overall_share`.

    Estimates for regions with few patient days are shrunk towards the overall share.
    """
    patients = clip_at_zero(F.col("current_hosp"))
    icu_patients = F.least(F.col("current_icu"), patients)
    region_totals = (
        get_daily_readings(history, "current_hosp", "current_icu")
        .filter(F.col("current_icu") >= 0)
        .groupBy("region_code")
        .agg(F.sum(patients).alias("patients"), F.sum(icu_patients).alias("in_care"))
    )
    overall_share = region_totals.agg(
        safe_ratio(F.sum("in_care"), F.sum("patients"))
    ).scalar()
    share = (F.col("in_care") + PRIOR_PATIENT_DAYS * F.col("overall_share")) / (
        F.col("patients") + PRIOR_PATIENT_DAYS
    )
    return region_totals.withColumn("overall_share", overall_share).select(
        "region_code", share.alias("share"), "overall_share"
    )


def impute_icu_occupancy(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_end_date: date = TRAINING_END_DATE,
) -> DataFrame:
    """Impute ICU occupancy from hospital occupancy, using stored per-region shares.

    Covers readings with no ICU count and, for evaluation, all readings after the training period.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    reports = Feeds(spark, data_dir).read("region_reports")
    is_training_row = F.col("report_date") < training_end_date
    model = warehouse.store(
        "models/icu_shares", train_icu_shares(reports.filter(is_training_row))
    )
    readings = get_daily_readings(reports, "current_hosp", "current_icu")
    share = F.coalesce("share", model.agg(F.max("overall_share")).scalar(), F.lit(0.0))
    estimate = F.least(share, F.lit(1.0)) * clip_at_zero(F.col("current_hosp"))
    readings_to_score = readings.filter(~is_training_row | F.isnull("current_icu"))
    return lookup(readings_to_score, model, "region_code").select(
        *readings.columns, estimate.alias("estimated_icu")
    )
